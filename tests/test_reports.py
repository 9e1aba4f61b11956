"""Tests for reports and dashboard tables against manually calculated values, including non-obvious scoring rules."""

import math
from datetime import date
from fractions import Fraction

import pytest

from scorebook.functions.arithmetic import ratio
from scorebook.operators.dashboard import slicers, visuals
from scorebook.operators.documents import flatten, parsing
from scorebook.operators.documents.rules import CleaningRules
from scorebook.operators.reports import (
    finals,
    players,
    queries,
    results,
    scoring,
    teams,
    venues,
)
from scorebook.operators.reports.catalog import REPORT_VIEWS, build_report
from scorebook.sources.scratch import materialize
from scorebook.sources.tables import Tables
from tests.support import (
    assert_rows_equal,
    count_rows_by_value,
    deliveries,
    make_df,
    matches,
    get_executed_plan,
    make_raw_matches,
)
from tests.worked_example import FINAL_MATCH

KINGS = "Punjab Kings"
CAPITALS = "Delhi Capitals"
DAY = date(2008, 4, 20)
GROUND = ("Feroz Shah Kotla", "Delhi")


@pytest.fixture(scope="module")
def final(spark):
    raw_df = make_raw_matches(spark, {101: FINAL_MATCH})
    rules = CleaningRules.defaults(spark)
    matches_df = flatten.build_matches(parsing.scan_raw(raw_df), rules)
    return materialize(matches_df), materialize(
        flatten.build_deliveries(raw_df, rules.team_aliases)
    )


def test_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in [*range(-60, 61), 10**13 + 1]
        for denominator in (0, 3, 8, 160, 800, 4000)
    ]
    actual_df = make_df(spark, pairs, "top long, bottom long").withColumn(
        "ratio", ratio("top", "bottom", per=100)
    )
    for numerator, denominator, value in actual_df.collect():
        hundredths = denominator and math.floor(
            Fraction(10000 * abs(numerator), denominator) + Fraction(1, 2)
        )
        assert value == (
            pytest.approx(math.copysign(hundredths / 100, numerator), rel=1e-15)
            if denominator
            else None
        )


def test_team_and_toss_reports(final):
    expected = (KINGS, 1, 1, 0, 100.0), (CAPITALS, 1, 0, 1, 0.0)
    assert_rows_equal(teams.team_performance(final[0]), *expected)
    assert_rows_equal(finals.finals_summary(final[0]), *expected)
    assert_rows_equal(teams.toss_impact(final[0]), ("field", 1, 0, 0.0))
    assert_rows_equal(finals.champion_league_positions(final[0]))


def test_match_level_reports(final):
    assert_rows_equal(
        venues.venue_insights(*final, min_matches=0),
        (*GROUND, 1, 1, 0, 100.0, 0.0, 9.0, 6.0),
    )
    assert_rows_equal(scoring.season_trends(*final), ("2008", 1, 15, 1, 1, 15.0))
    assert_rows_equal(
        finals.finals_target_analysis(*final),
        ("2008", DAY, 9, 10, 6, KINGS, "runs", 3, "Defended"),
    )
    assert_rows_equal(
        scoring.highest_phase_scores(*final),
        ("2008", DAY, 101, 1, KINGS, CAPITALS, 9, 2, *GROUND),
    )


def test_batting_stats_count_wides_as_faced_and_exclude_non_striker_run_outs(final):
    zero_run_rows = [(name, 1, 0, 1, 0.0, 0, None) for name in "BC"]
    assert_rows_equal(
        players.orange_cap(final[1], 1),
        ("Y", 1, 6, 0, 1, 300.0),
        ("A", 1, 4, 1, 0, 100.0),
    )
    assert_rows_equal(
        players.powerplay_batting_stats(final[1], 0),
        ("A", 1, 4, 4, 100.0, 1, 4.0),
        *zero_run_rows
    )
    assert_rows_equal(
        players.death_overs_batting_stats(final[1], 0), ("Y", 1, 6, 2, 300.0, 1, 6.0)
    )
    assert_rows_equal(players.orange_cap_by_season(*final), ("2008", "Y", 6, 1, 300.0))


def test_wides_count_towards_phase_economy_but_not_career_economy(final):
    assert_rows_equal(
        players.purple_cap(final[1], 0), ("X", 1, 1, 6.0), ("A", 1, 1, 18.0)
    )
    assert_rows_equal(
        players.powerplay_bowling_stats(final[1], 0), ("X", 1, 1, 4, 7, 10.5, 7.0, 4.0)
    )
    assert_rows_equal(
        players.death_overs_bowling_stats(final[1], 0),
        ("A", 1, 1, 2, 6, 18.0, 6.0, 2.0),
    )
    assert_rows_equal(players.purple_cap_by_season(*final), ("2008", "X", 1, 1, 6.0))


def test_qualifying_threshold_is_inclusive(spark):
    deliveries_df = deliveries(
        spark,
        {"batter": "Short", "batsman_runs": 999},
        {"batter": None, "batsman_runs": 1000},
    )
    assert_rows_equal(players.orange_cap(deliveries_df).select("batter"), (None,))


def test_bowler_without_legal_deliveries_has_null_economy_and_ranks_last(spark):
    deliveries_df = deliveries(
        spark, {"bowler": "A", "extra_type": "wides"}, {"bowler": "B", "total_runs": 6}
    )
    assert_rows_equal(
        players.purple_cap_by_season(matches(spark, {}), deliveries_df),
        (None, "B", 0, 1, 36.0),
    )


def test_final_without_winner_counts_as_defended_and_loss_for_both_teams(spark):
    tied_final_df = matches(
        spark, {"stage": "Final", "team1": "A", "team2": "B", "result_type": "tie"}
    )
    assert_rows_equal(
        finals.finals_summary(tied_final_df), ("A", 1, 0, 1, 0.0), ("B", 1, 0, 1, 0.0)
    )
    analysis_df = finals.finals_target_analysis(
        tied_final_df, deliveries(spark, {"inning": 2})
    )
    assert_rows_equal(
        analysis_df.select("target_set", "chase_status"), (None, "Defended")
    )


def test_standings_break_ties_by_team_name_in_code_point_order_with_nulls_last(spark):
    names = ["", "A", "AB", "ABa", "ABb", "Z", "a", "é", "Ｘ", "𝒳", "𝒳𝒳𝒳", None]
    matches_df = matches(
        spark,
        *[
            {"team1": team1, "team2": team2}
            for team1, team2 in zip(names[::2], names[1::2])
        ]
    )
    assert_rows_equal(
        teams.league_standings(matches_df).select("league_position", "team"),
        *enumerate(names, 1)
    )


def test_null_margin_ranks_as_largest_win_and_is_excluded_from_close_finishes(spark):
    matches_df = matches(
        spark,
        *[
            {"result_type": "runs", "result_margin": margin}
            for margin in (3, 9, None, 9)
        ]
    )
    assert [
        row.match_id for row in results.largest_wins(matches_df, "runs", 3).collect()
    ] == [3, 2, 4]
    assert_rows_equal(results.close_finishes(matches_df), (None, "runs", 3, None))


@pytest.mark.parametrize(
    "name, column, descending",
    [
        ("team_performance", "win_percentage", True),
        ("orange_cap", "total_runs", True),
        ("season_trends", "season", False),
        ("orange_cap_by_season", "season", True),
        ("finals_target_analysis", "season", True),
        ("highest_powerplay_scores", "powerplay_runs", True),
    ],
)
def test_reports_sort_null_as_largest_value(spark, odd_dir, name, column, descending):
    values = [row[column] for row in getattr(queries, name)(spark, odd_dir).collect()]
    assert values == sorted(
        values, key=lambda value: (value is None, value), reverse=descending
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(queries.death_overs_batting_stats(spark, small_dir))
    assert "GreaterThanOrEqual(over_no,15)" in plan
    assert (
        "struct<match_id:bigint,over_no:int,batter:string,batsman_runs:int,player_dismissed:string>"
        in plan
    )


@pytest.mark.parametrize("view", REPORT_VIEWS)
def test_season_filter_matches_report_on_prefiltered_tables(spark, odd_dir, view):
    tables = Tables(spark, odd_dir).warehouse
    seasons = ["2019", "2021", "2022", "2023", "2023"]
    actual = count_rows_by_value(build_report(view, *tables, seasons))
    assert actual and actual == count_rows_by_value(
        build_report(view, *slicers.slice_seasons(*tables, seasons))
    )


def test_dashboard_totals_handle_empty_warehouse(spark):
    empty_tables = matches(spark), deliveries(spark)
    assert_rows_equal(
        visuals.tournament_totals(scoring.season_trends(*empty_tables)), (0, 0, 0, 0)
    )
    toss_split_df = visuals.toss_outcome_split(teams.toss_impact(empty_tables[0]))
    assert_rows_equal(
        toss_split_df,
        (visuals.TOSS_WINNER_WON, 0, None),
        (visuals.TOSS_WINNER_LOST, 0, None),
    )
    assert_rows_equal(visuals.batting_quadrants(players.orange_cap(empty_tables[1])))
    assert_rows_equal(slicers.slicer_totals(*empty_tables))


def test_search_is_case_insensitive_and_treats_wildcards_as_literals(spark):
    players_df = make_df(
        spark, [("Éva",), ("Eve",), ("50%",), (None,)], "player string"
    )
    assert_rows_equal(
        visuals.search_players(players_df, "player", ["éV", "%", "_", "%"]),
        ("éV", "Éva"),
        ("%", "50%"),
    )


def test_batting_quadrants_use_custom_thresholds(final):
    quadrants_df = visuals.batting_quadrants(
        players.orange_cap(final[1], 1), cuts=(4, 200.0)
    )
    assert_rows_equal(
        quadrants_df.select("batter", "quadrant"),
        ("Y", "high_runs_high_rate"),
        ("A", "high_runs_low_rate"),
    )
