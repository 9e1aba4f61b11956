"""Test the live tables against hand-calculated results, applying synthetic messages in two micro-batches."""

from datetime import UTC, datetime

import pytest

from scorebook import schemas
from scorebook.sources.store import Store
from scorebook.streaming import ball_feed
from tests.support import assert_rows_equal, make_df, matches, make_ball

MICROS_PER_SECOND = 1_000_000


def make_message(
    message_id: int,
    ball: int,
    runs: int = 0,
    bowled: int | None = 0,
    sent: int = 0,
    **overrides,
) -> dict:
    epoch_seconds = {"bowled_at": bowled, "sent_at": sent}
    timestamps = {
        name: None if seconds is None else datetime.fromtimestamp(seconds, UTC)
        for name, seconds in epoch_seconds.items()
    }
    defaults = {
        "message_id": message_id,
        "match_id": 1,
        "inning": 1,
        "over_no": 0,
        "revision": 0,
        "is_wicket": 0,
    }
    return defaults | make_ball(runs, ball=ball, **timestamps, **overrides)


@pytest.fixture
def after(spark, tmp_path):
    def apply_batches(job, *batches):
        draft = Store(spark, str(tmp_path)).draft()
        draft.create(job.table, job.schema)
        for batch in batches:
            job.update(
                draft,
                make_df(spark, batch, schemas.BALL_FEED_SCHEMA).select(*job.columns),
            )
        return draft.read(job.table)

    return apply_batches


def test_late_original_message_does_not_overwrite_correction(after):
    first_batch = [
        make_message(2, ball=1, runs=1, revision=1),
        make_message(5, ball=2, runs=2, revision=3),
    ]
    second_batch = [
        make_message(9, ball=1, runs=4, batter="A", sent=99),
        make_message(6, ball=2, runs=3, revision=3),
        *first_batch,
    ]
    current_df = after(ball_feed.current_balls(), first_batch, second_batch)
    assert_rows_equal(
        current_df.select("message_id", "total_runs", "batter"),
        (2, 1, None),
        (6, 3, None),
    )


def test_correction_lowers_score_and_retracts_wicket(after):
    first_batch = [
        make_message(1, ball=7, runs=6, is_wicket=1, batter="A"),
        make_message(2, ball=1, over_no=1, wides=1, bowler="Y"),
    ]
    scoreboard_df = after(
        ball_feed.live_scoreboard(),
        first_batch,
        [make_message(3, ball=7, runs=4, revision=1, batter="A")],
    )
    assert_rows_equal(scoreboard_df, (1, 1, 5, 0, 1, 30.0, None, "Y"))


def test_correction_reassigns_runs_to_another_batter_and_ties_break_by_name(
    spark, after
):
    first_batch = [
        make_message(ball, ball, runs, batter=name)
        for ball, (name, runs) in enumerate(zip("ABCD", (6, 4, 4, 1)))
    ]
    second_batch = [
        make_message(8, 0, 6, batter="D", revision=1),
        make_message(9, 1, 2, batter="A", match_id=404),
    ]
    leaderboard_df = after(
        ball_feed.cap_race(matches(spark, {"season": "2025"}), places=2),
        first_batch,
        second_batch,
    )
    assert_rows_equal(
        leaderboard_df,
        ("2025", 1, "D", 7, 2),
        ("2025", 2, "B", 4, 1),
        (None, 1, "A", 2, 1),
    )


def test_window_end_is_exclusive_and_delay_of_exactly_ten_minutes_is_not_late(after):
    first_batch = [make_message(1, 1, runs=4, bowled=3000, sent=3600)]
    ignored_messages = [
        *first_batch,
        make_message(3, 2, revision=1),
        make_message(4, 3, bowled=None),
    ]
    second_batch = [
        make_message(2, 2, runs=1, bowled=2999, sent=3600),
        *ignored_messages,
    ]
    expected = [(1200, 1, 1, 1), (1800, 2, 5, 1), (2400, 2, 5, 1), (3000, 1, 4, 0)]
    windows_df = after(ball_feed.scoring_windows(), first_batch, second_batch)
    assert_rows_equal(
        windows_df,
        *[
            (1, start * MICROS_PER_SECOND, balls, runs, 0, late)
            for start, balls, runs, late in expected
        ],
    )


def test_late_message_merges_sessions_across_gaps_of_exactly_ten_minutes(after):
    first_batch = [
        make_message(i, i, runs=1, bowled=seconds)
        for i, seconds in enumerate((0, 1200, 1801))
    ]
    sessions_df = after(
        ball_feed.play_sessions(),
        first_batch,
        [make_message(7, 7, is_wicket=1, bowled=600, inning=2)],
    )
    assert_rows_equal(
        sessions_df,
        (1, 0, 1200 * MICROS_PER_SECOND, 3, 2, 1),
        (1, 1801 * MICROS_PER_SECOND, 1801 * MICROS_PER_SECOND, 1, 1, 0),
    )


def test_correction_joins_previous_revision_within_one_hour_before_or_after(after):
    corrections = [
        make_message(10, 1, runs=1, revision=1, sent=5000),
        make_message(11, 1, revision=3, sent=5000),
    ]
    originals = [
        make_message(1, 1, runs=4, sent=1400),
        make_message(2, 1, is_wicket=1, sent=8600),
        make_message(3, 1, sent=8601),
    ]
    log_df = after(
        ball_feed.correction_log(),
        [*corrections, originals[0]],
        [*originals, *corrections],
    )
    assert_rows_equal(log_df, (10, 1, 1, -3, 0), (10, 2, 1, 1, -1))
