"""Tests for dashboard tables and champions' league positions, using synthetic matches with hand-computed results."""

from scorebook.operators.dashboard import slicers, visuals
from scorebook.operators.reports import finals, scoring, teams, venues
from tests.support import assert_rows_equal, deliveries, matches, make_ball


def make_match(
    team1: str | None, team2: str | None, winner: str | None, **overrides
) -> dict:
    return {
        "season": "2020",
        "team1": team1,
        "team2": team2,
        "winner": winner,
        **overrides,
    }


def test_champions_are_ranked_by_points_then_wins_then_name(spark):
    league_matches = [
        make_match("Z", "E", "Z"),
        make_match("Y", "E", "Y"),
        make_match("A", None, None),
        make_match("A", None, "Q", result_type="tie"),
    ]
    final_matches = [
        make_match("A", "Z", winner, stage="Final")
        for winner in ("A", "Z", "Z", "E", "unlisted", None)
    ]
    other_matches = [
        make_match("A", "E", "A", stage="Eliminator"),
        make_match("A", "Z", "A", stage="Final", season="2021"),
    ]
    assert_rows_equal(
        finals.champion_league_positions(
            matches(spark, *league_matches, *final_matches, *other_matches)
        ),
        *[("2020", "Z", 2, 2, 1)] * 2,
        ("2020", "A", 3, 2, 0),
        ("2020", "E", 5, 0, 0),
    )


def test_slicer_totals_count_distinct_matches_and_separate_null_groups_from_subtotals(
    spark,
):
    delivery_rows = [
        make_ball(4, over_no=5),
        make_ball(6, over_no=6),
        make_ball(0, wides=1, over_no=20),
        make_ball(1, match_id=404),
    ]
    totals_df = slicers.slicer_totals(
        matches(spark, {"season": "2020"}), deliveries(spark, *delivery_rows)
    )
    phase_metrics = [
        ("powerplay", 1, 4, 1, 0, 0, 24.0),
        ("middle", 1, 6, 0, 1, 0, 36.0),
        (None, 1, 1, 0, 0, 0, None),
    ]
    grouping_levels = [(0, "2020"), (2, "2020"), (4, None), (6, None)]
    assert_rows_equal(
        totals_df,
        *[
            (level, season, None, *metrics)
            for level, season in grouping_levels
            for metrics in phase_metrics
        ],
        *[
            (level + 1, season, None, None, 1, 11, 1, 1, 0, 33.0)
            for level, season in grouping_levels
        ],
    )


def test_season_without_legal_balls_keeps_null_run_rate_row(spark):
    trends_df = scoring.season_trends(
        matches(spark, {}, {"season": "2021"}),
        deliveries(spark, make_ball(4, noballs=1)),
    )
    expected_metrics = {
        "total_runs": 5.0,
        "season_run_rate": None,
        "total_fours": 1.0,
        "total_sixes": 0.0,
    }
    assert_rows_equal(
        visuals.season_series(trends_df),
        *[(None, *pair) for pair in expected_metrics.items()],
    )


def test_win_loss_breakdown_counts_no_results_as_losses_and_keeps_zero_win_rows(spark):
    performance_df = teams.team_performance(
        matches(
            spark,
            make_match("A", "B", "A"),
            make_match("A", "B", "A"),
            make_match("B", "A", None),
        )
    )
    expected = [
        ("A", 66.67, "won", 2),
        ("A", 66.67, "lost", 1),
        ("B", 0.0, "won", 0),
        ("B", 0.0, "lost", 3),
    ]
    assert visuals.win_loss_breakdown(performance_df).collect() == expected


def test_venues_require_ten_matches_and_ties_share_rank(spark):
    results_by_venue = {
        "Oval": ["runs"] * 2 + ["wickets"] + ["tie"] * 8,
        "Green": ["runs"] + ["wickets"] * 7 + [None] * 3,
        None: ["no result"] * 10,
        "Park": ["runs"] * 9,
    }
    match_rows = [
        {"venue": venue, "result_type": result}
        for venue, results in results_by_venue.items()
        for result in results
    ]
    venue_results_df = venues.aggregate_venue_results(matches(spark, *match_rows))
    assert_rows_equal(
        visuals.venue_bias(venue_results_df).drop("city"),
        ("Oval", 66.67, 33.33, "defending"),
        ("Green", 12.5, 87.5, "chasing"),
        (None, None, None, "neutral"),
    )
    assert visuals.top_venues(venue_results_df).drop("city").collect() == [
        ("Green", 11, 1),
        ("Oval", 11, 1),
        (None, 10, 3),
    ]
