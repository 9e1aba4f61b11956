"""Tests for scorecards, careers and form, using synthetic matches with hand-computed expected values."""

from datetime import date, timedelta

from scorebook.operators.analysis import careers, form, innings
from tests.support import assert_rows_equal, deliveries, matches, make_ball


def date_at_offset(days: int) -> date:
    return date(2020, 1, 1) + timedelta(days)


def out(kind: str | None, player: str | None = None, **overrides) -> dict:
    return {
        "is_wicket": 1,
        "dismissal_kind": kind,
        "player_dismissed": player,
        **overrides,
    }


def make_player_fields(batter: str | None, non_striker: str | None) -> dict:
    return {"batter": batter, "non_striker": non_striker, "bowler": "X"}


OPENING_BALLS = [
    make_ball(4, **make_player_fields("B", "A")),
    make_ball(0, wides=1, **make_player_fields("B", "A")),
    make_ball(1, **make_player_fields("B", "A"), **out("run out", "A")),
    make_ball(6, **make_player_fields("C", "B")),
    out("lbw", "C", **make_player_fields("C", "B")),
    make_ball(2, **make_player_fields(None, "B")),
]


def test_batting_scorecard_lists_players_in_order_of_appearance(spark):
    assert_rows_equal(
        innings.batting_scorecards(deliveries(spark, *OPENING_BALLS)),
        (1, 1, "B", 1, 5, 3, 1, 0, False, None, None),
        (1, 1, "A", 2, 0, 0, 0, 0, True, "run out", None),
        (1, 1, "C", 3, 6, 2, 0, 1, True, "lbw", "X"),
    )


def test_partnership_includes_closing_wicket_delivery(spark):
    assert_rows_equal(
        innings.partnerships(deliveries(spark, *OPENING_BALLS)),
        (1, 1, 1, "B", "A", 6, 2, 6, True),
        (1, 1, 2, "C", "B", 6, 2, 12, True),
        (1, 1, 3, None, "B", 2, 1, 14, False),
    )


def test_maiden_requires_six_legal_balls_and_allows_byes_but_not_wides(spark):
    dot_balls = [{}] * 5
    overs = [
        [*dot_balls, make_ball(0, byes=4)],
        [*dot_balls[1:], out("bowled")],
        [*dot_balls, out("run out"), make_ball(0, wides=2)],
    ]
    delivery_rows = [
        {"bowler": "X", "over_no": over_no, **ball}
        for over_no, over in enumerate(overs)
        for ball in over
    ]
    scorecard_df = innings.bowling_scorecards(
        deliveries(
            spark, *delivery_rows, make_ball(1, noballs=1, bowler="Y"), make_ball(6)
        )
    )
    assert_rows_equal(
        scorecard_df, (1, 1, "X", 17, 1, 2, 1, 0.71), (1, 1, "Y", 0, 0, 2, 0, None)
    )


def test_chase_clamps_runs_required_and_balls_remaining_at_zero(spark):
    successful_chase = [
        make_ball(4),
        make_ball(0, wides=1, inning=2),
        out("bowled", inning=2),
        make_ball(6, inning=2),
    ]
    overlong_chase = [make_ball(6, match_id=2), *[{"match_id": 2, "inning": 2}] * 121]
    progress_df = innings.chase_progress(
        deliveries(
            spark, *successful_chase, *overlong_chase, {"match_id": 3, "inning": 2}
        )
    )
    assert_rows_equal(
        progress_df.filter("delivery_id NOT BETWEEN 5 AND 123"),
        (2, 1, 5, 1, 0, 120, 4, 0.2),
        (3, 1, 5, 1, 1, 119, 4, 0.2),
        (4, 1, 5, 7, 1, 118, 0, 0.0),
        (124, 2, 7, 0, 0, 1, 7, 42.0),
        (125, 2, 7, 0, 0, 0, 7, None),
        (126, 2, 7, 0, 0, 0, 7, None),
    )


def test_matchup_compares_strike_rate_against_other_non_null_bowlers(spark):
    deliveries_df = deliveries(
        spark,
        make_ball(4, batter="A", bowler="X"),
        out("caught", batter="A", bowler="X", match_id=2),
        out("run out", batter="A", bowler="X", match_id=2),
        make_ball(1, batter="A", bowler="Y"),
        make_ball(6, batter="A"),
        make_ball(2, batter="B", bowler="X"),
    )
    assert_rows_equal(
        careers.batter_bowler_matchups(deliveries_df),
        ("A", "X", 2, 3, 4, 1, 133.33, 100.0),
        ("A", "Y", 1, 1, 1, 0, 100.0, 133.33),
        ("B", "X", 1, 1, 2, 0, 200.0, None),
    )


def test_fielders_are_deduplicated_and_caught_and_bowled_credits_bowler(spark):
    deliveries_df = deliveries(
        spark,
        out("run out", fielder="F, G, F, "),
        out("caught", fielder="F"),
        out("stumped", fielder="G"),
        out("caught and bowled", fielder="F", bowler="X"),
        out("bowled", fielder="H"),
        {"dismissal_kind": "caught", "fielder": "H"},
    )
    assert_rows_equal(
        careers.fielding_leaders(deliveries_df),
        ("F", 1, 0, 1, 2),
        ("G", 0, 1, 1, 2),
        ("X", 1, 0, 0, 1),
    )


def test_form_uses_five_match_window_and_milestones_are_inclusive(spark):
    matches_df = matches(
        spark,
        *[{"match_date": date_at_offset(offset)} for offset in (1, 0, 1, 2, 3, 4)],
        {}
    )
    runs_per_match = [1, 999, None, 2100, 0, 5, 50]
    delivery_rows = [
        {"batter": "A", "match_id": match_id, "batsman_runs": runs}
        for match_id, runs in enumerate(runs_per_match, 1)
    ]
    assert_rows_equal(
        careers.career_progress(matches_df, deliveries(spark, *delivery_rows)),
        ("A", 2, date_at_offset(0), 1, 999, 999, 999.0, None),
        ("A", 1, date_at_offset(1), 2, 1, 1000, 500.0, 1000),
        ("A", 3, date_at_offset(1), 3, 0, 1000, 333.33, None),
        ("A", 4, date_at_offset(2), 4, 2100, 3100, 775.0, 3000),
        ("A", 5, date_at_offset(3), 5, 0, 3100, 620.0, None),
        ("A", 6, date_at_offset(4), 6, 5, 3105, 421.2, None),
    )


def test_rejoining_team_starts_new_history_record(spark):
    matches_df = matches(
        spark, *[{"match_date": date_at_offset(offset)} for offset in (0, 1, 5, 5)]
    )
    deliveries_df = deliveries(
        spark,
        {"batter": "A", "batting_team": "Larks", "bowler": "A", "bowling_team": "Owls"},
        {"match_id": 2, "non_striker": "A", "batting_team": "Larks"},
        {"match_id": 3, "bowler": "A", "bowling_team": "Owls", "batter": "B"},
        {"match_id": 4, "bowler": "A", "bowling_team": "Larks"},
    )
    assert_rows_equal(
        careers.player_team_history(matches_df, deliveries_df),
        ("A", 1, "Larks", date_at_offset(0), date_at_offset(5), 2),
        ("A", 2, "Owls", date_at_offset(5), date_at_offset(5), 1),
        ("A", 3, "Larks", date_at_offset(5), None, 1),
    )


def test_head_to_head_ignores_team_order(spark):
    matches_df = matches(
        spark,
        {"team1": "a", "team2": "B", "winner": "a", "match_date": date_at_offset(3)},
        {"team1": "B", "team2": "a", "winner": "a", "match_date": date_at_offset(1)},
        {"team1": "B", "team2": "a", "winner": "b"},
        {"team1": "B", "team2": "B", "winner": "B"},
        {"team1": "B", "winner": "B"},
    )
    assert_rows_equal(
        form.head_to_head(matches_df), ("B", "a", 3, 0, 2, 1, date_at_offset(3))
    )


def test_no_result_ends_streak_and_earliest_streak_breaks_ties(spark):
    winners = enumerate(["Owls", "Owls", None, "Owls", "Owls", "Larks"])
    match_rows = [
        {
            "team1": "Owls",
            "team2": "Larks",
            "winner": winner,
            "match_date": date_at_offset(-offset),
        }
        for offset, winner in winners
    ]
    streaks_df = form.winning_streaks(
        matches(spark, *match_rows, {"team1": "Larks", "winner": "Larks"})
    )
    assert_rows_equal(
        streaks_df,
        ("Owls", 2, 5, 4, date_at_offset(-4), date_at_offset(-3)),
        ("Larks", 1, 6, 6, date_at_offset(-5), date_at_offset(-5)),
    )


def test_net_run_rate_uses_full_overs_when_bowled_out(spark):
    matches_df = matches(
        spark,
        {"season": "2020", "result_type": "wickets"},
        {"result_type": "runs", "stage": "Final"},
    )
    owls_batting = {"batting_team": "Owls", "bowling_team": "Larks"}
    larks_batting = {"batting_team": "Larks", "bowling_team": "Owls"}
    excluded_rows = [
        make_ball(6, inning=3, **owls_batting),
        make_ball(6, match_id=2, **owls_batting),
    ]
    second_innings = [
        make_ball(0, wides=1, inning=2, **larks_batting),
        make_ball(4, inning=2, **larks_batting),
    ]
    deliveries_df = deliveries(
        spark,
        make_ball(4, **owls_batting),
        *[out("bowled", **owls_batting)] * 10,
        *second_innings,
        *excluded_rows
    )
    rates_df = form.net_run_rates(matches_df, deliveries_df)
    assert_rows_equal(
        rates_df,
        ("2020", "Owls", 4, 120, 5, 1, -29.8),
        ("2020", "Larks", 5, 1, 4, 120, 29.8),
    )


def test_par_score_uses_730_day_lookback_excluding_current_day(spark):
    matches_df = matches(
        spark,
        *[
            {"venue": "Oval", "match_date": date_at_offset(offset)}
            for offset in (0, 1, 730, 730, 731)
        ]
    )
    deliveries_df = deliveries(
        spark,
        *[
            make_ball(runs, match_id=match_id)
            for match_id, runs in enumerate([100, 151, 120, 130, 90], 1)
        ]
    )
    assert_rows_equal(
        form.venue_par_scores(matches_df, deliveries_df).drop("venue", "match_date"),
        (1, 100, 0, None),
        (2, 151, 1, 100.0),
        (3, 120, 2, 125.5),
        (4, 130, 2, 125.5),
        (5, 90, 3, 133.7),
    )
