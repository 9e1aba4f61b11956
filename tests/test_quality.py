"""Tests for data quality checks on small tables with injected errors. All names and errors are synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from scorebook.operators.quality import anomalies, identities, names
from scorebook.sources.tables import Tables
from tests.support import (
    assert_rows_equal,
    count_rows_by_value,
    deliveries,
    connect_duckdb,
    matches,
)


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_venue_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(8)
    venues = [
        "".join(rng.choices("abcdÉé𝒳7 ,.", k=rng.randint(5, 9))) for _ in range(300)
    ] + ["", ".", "ab", "ab"]
    normalized = {
        venue: "".join(filter(str.isalnum, venue.split(",")[0].lower()))
        for venue in venues
    }
    groups = {venue: {venue} for venue in normalized}
    for a in normalized:
        for b in normalized:
            if (
                normalized[a]
                and normalized[b]
                and b not in groups[a]
                and is_one_edit_apart(normalized[a], normalized[b])
            ):
                groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    expected = [
        (
            venue,
            venues.count(venue),
            min(group, key=lambda name: (-venues.count(name), name)),
            sum(map(venues.count, group)),
        )
        for venue, group in groups.items()
    ]
    assert_rows_equal(
        names.merge_venue_spellings(
            matches(spark, {}, *[{"venue": venue} for venue in venues])
        ),
        *expected,
    )


def test_identity_resolution_merges_name_variants_and_splits_namesakes(spark):
    matches_df = matches(
        spark,
        *[{"match_date": date(2020 + i // 10, 4, 1 + i % 10)} for i in range(1, 100)],
    )
    cases = [
        ("JP Rao", "Owls", [1, 2, 3], "jp rao", "JP Rao", "as_named"),
        ("J.P. RAO ", "Owls", [3], "jp rao", "JP Rao", "spelling"),
        ("J Rao", "Owls", [4, 5, 6, 7, 8, 9], "jp rao", "JP Rao", "abbreviation"),
        ("JP Rao", "Larks", [11, 12], "jp rao", "JP Rao", "as_named"),
        ("J Rao", "Wrens", [1], "j rao", "J Rao", "as_named"),
        ("TK Das", "Owls", [1, 2], "tk das", "TK Das", "as_named"),
        ("T Das", "Owls", [2], "t das", "T Das", "as_named"),
        ("MA Sen", "Owls", [1], "ma sen", "MA Sen", "as_named"),
        ("MB Sen", "Owls", [2], "mb sen", "MB Sen", "as_named"),
        ("M Sen", "Owls", [3], "m sen", "M Sen", "as_named"),
        ("RV Pai", "Owls", [1], "rv pai", "RV Pai", "as_named"),
        ("R Pai", "Owls", [51], "r pai", "R Pai", "as_named"),
        ("S Ali", "Owls", [1, 3, 5], "s ali", "S Ali", "as_named"),
        ("S Ali", "Larks", [2, 4], "s ali @ Larks", "S Ali", "namesake"),
        ("S Ali", "Wrens", [2], "s ali", "S Ali", "as_named"),
        ("K Roy", "Owls", [1], "k roy", "K Roy", "as_named"),
        ("K Roy", "Larks", [81], "k roy @ 2028", "K Roy", "namesake"),
        ("K Roy", "Wrens", [91], "k roy @ 2028", "K Roy", "namesake"),
    ]
    deliveries_df = deliveries(
        spark,
        *[
            {"match_id": match_id, "batter": name, "batting_team": team}
            for name, team, match_ids, *_ in cases
            for match_id in match_ids
        ],
    )
    identities_df = identities.resolve_player_identities(matches_df, deliveries_df)
    assert_rows_equal(
        identities_df.select(
            "player", "team", "match_count", "player_id", "canonical_name", "resolution"
        ),
        *[
            (name, team, len(match_ids), *expected_identity)
            for name, team, match_ids, *expected_identity in cases
        ],
    )


def test_each_player_team_pair_resolves_to_exactly_one_identity(spark, data_dir):
    identities_df = identities.resolve_player_identities(
        *Tables(spark, data_dir).warehouse
    ).dropna(subset=["player_id", "canonical_name"])
    expected = connect_duckdb(data_dir).sql(
        """SELECT player, team, count(DISTINCT match_id)
           FROM (SELECT match_id, unnest([batter, non_striker, bowler]) AS player,
                        unnest([batting_team, batting_team, bowling_team]) AS team FROM deliveries)
           WHERE player IS NOT NULL AND team IS NOT NULL GROUP BY ALL"""
    )
    assert count_rows_by_value(
        identities_df.select("player", "team", "match_count")
    ) == count_rows_by_value(expected.to_arrow_table())


def test_flags_duplicate_and_out_of_range_overs(spark):
    overs_by_match = {1: [19, None, None], 2: [20], 3: [-1], 4: [64, 64], 5: [3, 3]}
    deliveries_df = deliveries(
        spark,
        *[
            {"match_id": match_id, "over_no": over}
            for match_id, overs in overs_by_match.items()
            for over in overs
        ],
    )
    reasons = [
        "",
        "impossible_over",
        "impossible_over",
        "impossible_over,over_listed_twice",
        "over_listed_twice",
    ]
    actual_df = anomalies.flag_unusual_matches(matches(spark), deliveries_df)
    assert_rows_equal(
        actual_df.select("match_id", "reasons"), *zip(overs_by_match, reasons)
    )


def test_flags_injected_scoring_errors_with_few_false_positives(spark, small_dir):
    matches_df, deliveries_df = Tables(spark, small_dir).warehouse
    full_length_df = (
        deliveries_df.groupBy("match_id")
        .count()
        .filter("count > 230")
        .orderBy("match_id")
    )
    sixes_id, dot_balls_id, bad_total_id, duplicate_over_id = (
        row.match_id for row in full_length_df.collect()[::50][:4]
    )
    match_id_col = col("match_id")
    runs_col = col("batsman_runs")
    runs_delta = (
        when((match_id_col == sixes_id) & (runs_col == 1), 5)
        .when(match_id_col == dot_balls_id, -runs_col)
        .otherwise(0)
    )
    total_error = when(
        (match_id_col == bad_total_id) & (col("over_no") == 2), 1
    ).otherwise(0)
    corrupted_df = deliveries_df.withColumns(
        {
            "batsman_runs": runs_col + runs_delta,
            "total_runs": col("total_runs") + runs_delta + total_error,
        }
    )
    corrupted_df = corrupted_df.union(
        deliveries_df.filter(
            (match_id_col == duplicate_over_id) & (col("over_no") == 3)
        )
    )
    results = {
        row.match_id: row
        for row in anomalies.flag_unusual_matches(matches_df, corrupted_df).collect()
    }
    expected_reasons = {
        sixes_id: "many_sixes",
        dot_balls_id: "many_dot_balls",
        bad_total_id: "total_does_not_add_up",
        duplicate_over_id: "over_listed_twice",
    }
    assert len(results) == deliveries_df.select("match_id").distinct().count()
    assert all(
        results[match_id].flagged and reason in results[match_id].reasons
        for match_id, reason in expected_reasons.items()
    )
    assert set(
        sorted(results, key=lambda match_id: -results[match_id].anomaly_score)[:2]
    ) == {sixes_id, dot_balls_id}
    assert sum(row.flagged for row in results.values()) < 0.1 * len(results)


def test_edge_case_matches_have_finite_anomaly_scores(spark, odd_dir):
    matches_df, deliveries_df = Tables(spark, odd_dir).warehouse
    scored_df = anomalies.flag_unusual_matches(matches_df, deliveries_df).filter(
        col("anomaly_score").between(0, 1e6)
    )
    assert count_rows_by_value(
        scored_df.select("match_id", "delivery_count")
    ) == count_rows_by_value(deliveries_df.groupBy("match_id").count())
