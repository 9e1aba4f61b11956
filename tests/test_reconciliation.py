"""Tests for record reconciliation, using synthetic data with manually calculated expected results."""

from datetime import date

from scorebook import schemas
from scorebook.operators.documents import parsing, profiling
from scorebook.operators.documents.rules import CleaningRules
from scorebook.operators.quality import reconciliation
from tests.support import (
    assert_rows_equal,
    deliveries,
    document,
    make_df,
    matches,
    make_raw_matches,
    make_ball,
)


def test_result_reconciliation_returns_only_mismatches(spark):
    cases = [
        ("runs", 2, 6, 4),
        ("runs", 3, 6, 4),
        ("wickets", 10, 4, 6),
        ("tie", None, 4, 4),
        ("tie", 0, 4, 4),
    ]
    cases += [("normal", None, 1, 2), ("runs", None, 1, None)]
    matches_df = matches(
        spark,
        *[
            {"result_type": result_type, "result_margin": margin}
            for result_type, margin, *_ in cases
        ]
    )
    delivery_rows = [
        make_ball(runs, match_id=match_id, inning=inning, is_wicket=1)
        for match_id, (_, _, *totals) in enumerate(cases, 1)
        for inning, runs in enumerate(totals, 1)
        if runs is not None
    ]
    assert_rows_equal(
        reconciliation.result_reconciliation(
            matches_df, deliveries(spark, *delivery_rows)
        ),
        (2, "runs", 3, 6, 4, "runs", 2),
        (3, "wickets", 10, 4, 6, "wickets", 9),
        (5, "tie", 0, 4, 4, "tie", None),
    )


def test_detects_duplicate_matches_by_date_teams_and_first_innings_run_sequence(spark):
    base_match = {"team1": "Owls", "team2": "Larks", "match_date": date(2020, 5, 1)}
    swapped_match = base_match | {"team1": "Larks", "team2": "Owls"}
    later_match = base_match | {"match_date": date(2020, 5, 2)}
    non_duplicates = [(base_match, [0, 4]), (base_match, [4]), (later_match, [4, 0])]
    cases = [
        (base_match, [4, 0]),
        (swapped_match, [4, None]),
        *non_duplicates,
        (base_match, [4, 0]),
    ]
    delivery_rows = [
        {"match_id": match_id, "total_runs": runs}
        for match_id, (_, totals) in enumerate(cases, 1)
        for runs in totals
    ]
    tables = matches(spark, *[match for match, _ in cases]), deliveries(
        spark, *delivery_rows, make_ball(6, match_id=6, inning=2)
    )
    assert_rows_equal(reconciliation.duplicate_matches(*tables), (2, 1, 3), (6, 1, 3))


def test_feed_reconciliation_compares_latest_message_with_first_official_row(spark):
    official_df = deliveries(
        spark,
        make_ball(4),
        make_ball(6),
        make_ball(1, ball=2),
        make_ball(2, ball=3),
        make_ball(1, match_id=2),
    )
    defaults = {
        "match_id": 1,
        "inning": 1,
        "over_no": 0,
        "ball": 1,
        "revision": 0,
        "is_wicket": 0,
    }
    messages = [
        make_ball(0),
        make_ball(4, revision=1),
        make_ball(1, ball=2, batter="A"),
        make_ball(3, ball=4),
        {"match_id": 3},
    ]
    feed_df = make_df(
        spark,
        [defaults | message | {"message_id": i} for i, message in enumerate(messages)],
        schemas.BALL_FEED_SCHEMA,
    )
    assert_rows_equal(
        reconciliation.feed_reconciliation(feed_df, official_df),
        (1, 1, 0, 2, "differs", 1, 1),
        (1, 1, 0, 3, "official_only", None, 2),
        (1, 1, 0, 4, "feed_only", 3, None),
    )


def test_cleaning_audit_counts_each_change_once_per_match(spark):
    raw_documents = {
        1: document(season=2020, toss={"winner": "Owls"}, venue="Old Oval"),
        2: document(season="2019/20", outcome={"winner": ""}, venue="Green", city=""),
    }
    aliases_df = make_df(spark, [("Owls", "Hawks")], schemas.TEAM_ALIASES_SCHEMA)
    rules = CleaningRules(
        aliases_df, make_df(spark, [(1, "Oval", "Ely")], schemas.CITY_RULES_SCHEMA)
    )
    assert_rows_equal(
        profiling.cleaning_audit(
            parsing.scan_raw(make_raw_matches(spark, raw_documents)), rules
        ),
        ("team", "Owls", "Hawks", 2),
        ("team", "", None, 1),
        ("season", "2019/20", "2020", 1),
        ("city", None, "Ely", 1),
        ("city", "", "Unknown", 1),
    )
