"""Tests for batter profiles and strike rate confidence intervals, validated against brute-force results."""

import numpy as np
import pandas as pd
import pytest

from scorebook.operators.models import intervals, profiles, queries
from scorebook.sources.tables import Tables
from tests.support import (
    assert_rows_equal,
    count_rows_by_value,
    deliveries,
    sql_to_pandas,
)


def compute_standardized_profiles(data_dir: str) -> pd.DataFrame:
    rates = sql_to_pandas(
        data_dir,
        """SELECT batter, count_if(batsman_runs = 0) / count(*), count_if(batsman_runs = 4) / count(*),
                  count_if(batsman_runs = 6) / count(*), count(*) FILTER (player_dismissed = batter) / count(*)
           FROM deliveries WHERE batter IS NOT NULL GROUP BY batter HAVING count(*) >= 300""",
    ).set_index("batter")
    return (rates - rates.mean()) / rates.std(ddof=0)


def test_similar_batters_are_exact_nearest_neighbours(spark, data_dir):
    features = compute_standardized_profiles(data_dir)
    distances = pd.DataFrame(
        np.linalg.norm(features.values[:, None] - features.values, axis=2),
        features.index,
        features.index,
    )
    actual = queries.similar_batters(spark, data_dir).collect()
    assert (
        len({(row.batter, row.neighbour) for row in actual})
        == len(actual)
        == 5 * len(features)
    )
    for batter, rank, neighbour, distance in actual:
        assert (
            distance
            == pytest.approx(np.sort(distances[batter])[rank])
            == distances[batter][neighbour]
        )


def test_style_clustering_converges_and_is_deterministic(spark, large_dir):
    clusters_df = queries.batter_style_clusters(spark, large_dir)
    actual = clusters_df.toPandas().set_index("batter")
    features = compute_standardized_profiles(large_dir)
    actual = actual.loc[features.index]
    centroids = features.groupby(actual["style"]).mean()
    distances = np.linalg.norm(features.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(features)), actual["style"]]
    )
    assert (distances.argmin(axis=1) == actual["style"]).mean() >= 0.98
    assert (actual.distance**2).sum() <= 0.65 * (features.values**2).sum()
    repartitioned_df = Tables(spark, large_dir).deliveries.repartition(3, "over_no")
    assert count_rows_by_value(
        profiles.batter_style_clusters(repartitioned_df).drop("distance")
    ) == count_rows_by_value(clusters_df.drop("distance"))


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_cluster_count_equals_distinct_profile_count(spark, distinct):
    scores = [0] * 30 * (distinct > 0) + [0, 1, 4, 6][:distinct]
    deliveries_df = deliveries(
        spark,
        *[{"batter": f"B{i}", "batsman_runs": runs} for i, runs in enumerate(scores)],
    )
    actual = profiles.batter_style_clusters(deliveries_df, min_balls=1).collect()
    assert len({row.style for row in actual}) == distinct
    assert [row.distance for row in actual] == pytest.approx(
        [0] * len(scores), abs=1e-9
    )


def assert_near_bootstrap(actual: pd.DataFrame, innings: pd.DataFrame) -> None:
    rng = np.random.default_rng(0)
    assert set(actual.batter) == {
        name
        for name, runs in innings.groupby("batter").runs.sum().items()
        if runs >= 1000
    }
    for row in actual.itertuples():
        runs, balls = (
            innings[innings.batter == row.batter][["runs", "balls"]].to_numpy(float).T
        )
        resample_counts = rng.multinomial(
            len(runs), np.full(len(runs), 1 / len(runs)), 20_000
        )
        bounds = (
            np.quantile(
                100 * (resample_counts @ runs) / (resample_counts @ balls),
                [0.005, 0.06, 0.94, 0.995],
            )
            + [-1e-6, 1e-6] * 2
        )
        assert (row.match_count, row.strike_rate) == pytest.approx(
            (len(runs), 100 * runs.sum() / balls.sum())
        )
        assert (
            bounds[0] <= row.rate_low <= bounds[1]
            and bounds[2] <= row.rate_high <= bounds[3]
        ), row


def test_strike_rate_intervals_match_reference_bootstrap(spark, data_dir):
    innings = sql_to_pandas(
        data_dir,
        """SELECT batter, sum(coalesce(batsman_runs, 0)) AS runs, count(*) AS balls
           FROM deliveries GROUP BY batter, match_id""",
    )
    assert_near_bootstrap(
        queries.strike_rate_intervals(spark, data_dir).toPandas(), innings
    )


def test_strike_rate_intervals_handle_small_constant_and_skewed_samples(spark):
    careers = {
        "one match": [(1200, 3)],
        "two matches": [(900, 1), (300, 3)],
        "a dozen": [(60 + 7 * i, 1 + i % 3) for i in range(12)],
        "never varies": [(30, 2)] * 50,
        "one freak score": [(5000, 2)] + [(10 + i % 7, 2) for i in range(60)],
        "one endless stay": [(0, 400)] + [(20 + i % 7, 2) for i in range(60)],
    }
    innings = [
        (name, match_id, *score)
        for name, scores in careers.items()
        for match_id, score in enumerate(scores)
    ]
    deliveries_df = deliveries(
        spark,
        *[
            {"batter": name, "match_id": match_id, "batsman_runs": 0 if ball else runs}
            for name, match_id, runs, balls_faced in innings
            for ball in range(balls_faced)
        ],
    )
    intervals_df = intervals.strike_rate_intervals(deliveries_df)
    assert_near_bootstrap(
        intervals_df.toPandas(),
        pd.DataFrame(innings, columns=["batter", "match_id", "runs", "balls"]),
    )
    assert sorted(
        intervals.strike_rate_intervals(deliveries_df.repartition(5)).collect()
    ) == sorted(intervals_df.collect())
    assert_rows_equal(intervals.strike_rate_intervals(deliveries(spark)))
