"""Tests for sketches, approximate quantiles and sampling, validated against exact results."""

import math

import numpy as np
import pytest

from scorebook.operators.dashboard import previews, queries
from scorebook.plans import queries as jobs
from scorebook.sources.tables import Tables
from tests.support import (
    assert_rows_equal,
    count_rows_by_value,
    deliveries,
    connect_duckdb,
    matches,
)

DISTINCT_COUNTS_SQL = """
    SELECT season, count(*), count(DISTINCT batter), count(DISTINCT bowler),
           count(DISTINCT (batter, bowler)) FILTER (batter IS NOT NULL AND bowler IS NOT NULL)
    FROM deliveries JOIN cricket_matches USING (match_id) WHERE {} GROUP BY ROLLUP (season)"""


def assert_close_counts(
    actual_df, data_dir: str, condition: str, only_overall: bool = False
) -> None:
    exact = {
        row[0]: row[1:]
        for row in connect_duckdb(data_dir)
        .sql(DISTINCT_COUNTS_SQL.format(condition))
        .fetchall()
    }
    estimates = {row[0]: row[1:] for row in actual_df.collect()}
    assert set(estimates) == ({None} if only_overall else set(exact))
    for season, counts in estimates.items():
        assert counts[0] == exact[season][0]
        assert counts == pytest.approx(exact[season], rel=0.05, abs=2)


def test_approx_distinct_players_per_season_and_overall(spark, data_dir):
    assert_close_counts(
        queries.approx_distinct_players(spark, data_dir), data_dir, "season IS NOT NULL"
    )


def test_combines_sketches_for_selected_seasons(spark, large_dir):
    combined_df = previews.combine_sketches(
        previews.build_season_sketches(*Tables(spark, large_dir).warehouse),
        ["2011", "2012", "2024"],
    )
    assert_close_counts(
        previews.estimate_distinct_players(combined_df),
        large_dir,
        "season IN ('2011', '2012', '2024')",
        True,
    )


def test_combining_empty_sketches_returns_zero_counts(spark):
    sketches_df = previews.build_season_sketches(matches(spark), deliveries(spark))
    assert_rows_equal(
        previews.estimate_distinct_players(previews.combine_sketches(sketches_df)),
        (None, 0, 0, 0, 0),
    )


def test_approx_score_quantiles_are_within_rank_tolerance(spark, data_dir):
    grouped_scores = connect_duckdb(data_dir).sql(
        """SELECT season, inning, list(score ORDER BY score)
           FROM (SELECT match_id, inning, sum(coalesce(total_runs, 0)) AS score FROM deliveries GROUP BY ALL)
           JOIN cricket_matches USING (match_id) WHERE inning IN (1, 2) GROUP BY season, inning"""
    )
    exact = {
        (season, inning): scores for season, inning, scores in grouped_scores.fetchall()
    }
    actual = queries.approx_score_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.innings_count for row in actual} == {
        key: len(scores) for key, scores in exact.items()
    }
    for row in actual:
        scores = np.array(exact[row[:2]])
        for name, quantile in previews.QUANTILES.items():
            ranks = np.flatnonzero(scores == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(scores)).min() <= 0.01 * len(scores) + 1
            )


def test_samples_ten_percent_of_matches_per_season_with_all_deliveries(spark, data_dir):
    connection = connect_duckdb(data_dir)
    match_counts = dict(
        connection.sql(
            "SELECT season, count(*) FROM cricket_matches GROUP BY ALL"
        ).fetchall()
    )
    delivery_counts = dict(
        connection.sql(
            "SELECT match_id, count(*) FROM deliveries GROUP BY ALL"
        ).fetchall()
    )
    sample_df = jobs.sample_matches(spark, data_dir)
    sample_sizes = {
        season: math.ceil(count / 10) for season, count in match_counts.items()
    }
    assert count_rows_by_value(sample_df.select("season", "weight")) == {
        (season, round(match_counts[season] / size, 9)): size
        for season, size in sample_sizes.items()
    }
    assert all(
        row.delivery_count == delivery_counts.get(row.match_id, 0)
        for row in sample_df.collect()
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    matches_df = Tables(spark, small_dir).matches
    baseline = count_rows_by_value(previews.sample_matches(matches_df, seed=7))
    assert baseline == count_rows_by_value(
        previews.sample_matches(matches_df.repartition(5, "venue"), seed=7)
    )
    assert baseline != count_rows_by_value(previews.sample_matches(matches_df, seed=8))
