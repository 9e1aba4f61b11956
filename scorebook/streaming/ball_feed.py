"""Streaming tables built from scorer messages, which include duplicates, corrections and out-of-order arrivals.

Most jobs append each micro-batch to a narrow log and recompute the affected matches from their logged messages. Each
table therefore equals the result of its batch query over all messages received, regardless of arrival order. Logs and
tables are bucketed by match, so a micro-batch reads only the buckets of the affected matches.
"""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from scorebook.distributed.concurrency import run_concurrently
from scorebook.functions.arithmetic import alias_columns, sum_columns, total
from scorebook.operators import live
from scorebook.schemas import (
    BALL_FEED_SCHEMA,
    BALL_KEY,
    DOUBLE,
    INSTANT,
    INT,
    LONG,
    TEXT,
    make_struct,
)
from scorebook.sources.store import Draft, distinct_keys, distinct_match_ids
from scorebook.streaming.runner import StreamJob

CURRENT_BALLS_SCHEMA = StructType(
    [field for field in BALL_FEED_SCHEMA if field.name != "sent_at"]
)
SCOREBOARD_SCHEMA = make_struct(
    match_id=LONG,
    inning=INT,
    runs=LONG,
    wickets=LONG,
    legal_balls=LONG,
    run_rate=DOUBLE,
    last_batter=TEXT,
    last_bowler=TEXT,
)
CAP_RACE_SCHEMA = make_struct(
    season=TEXT, race_position=LONG, batter=TEXT, total_runs=LONG, balls_faced=LONG
)
SCORING_WINDOWS_SCHEMA = make_struct(
    match_id=LONG,
    window_start=INSTANT,
    balls=LONG,
    runs=LONG,
    wickets=LONG,
    late_balls=LONG,
)
PLAY_SESSIONS_SCHEMA = make_struct(
    match_id=LONG,
    session_start=INSTANT,
    session_end=INSTANT,
    balls=LONG,
    runs=LONG,
    wickets=LONG,
)
CORRECTION_LOG_SCHEMA = make_struct(
    message_id=LONG,
    amended_message_id=LONG,
    match_id=LONG,
    runs_change=INT,
    wickets_change=INT,
)

_BALL_VERSION_COLUMNS = (*BALL_KEY, "revision", "message_id")
_TIMED_MESSAGE_COLUMNS = (
    "message_id",
    "match_id",
    "revision",
    "bowled_at",
    "total_runs",
    "is_wicket",
)


def _build_message_log_job(
    table: str,
    schema: StructType,
    columns: tuple[str, ...],
    refresh: Callable[[Draft, DataFrame, DataFrame], None],
) -> StreamJob:
    """Build a job that calls ``refresh`` with each micro-batch's match IDs and their full message history."""
    log_table = f"{table}_messages"

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        match_ids = distinct_match_ids(batch_df)
        draft.create(log_table, batch_df.schema)
        messages = draft.read_keys(log_table, match_ids).unionByName(batch_df)
        tasks = [
            lambda: draft.append(log_table, batch_df, key="match_id"),
            lambda: refresh(draft, match_ids, messages),
        ]
        run_concurrently(draft.store.spark, tasks)

    return StreamJob(table, schema, columns, process_batch)


def _build_per_match_job(
    table: str,
    schema: StructType,
    columns: tuple[str, ...],
    transform: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Build a job that recomputes each affected match by applying ``transform`` to its messages."""

    def refresh(draft: Draft, match_ids: DataFrame, messages: DataFrame) -> None:
        draft.replace_keys(table, match_ids, transform(messages))

    return _build_message_log_job(table, schema, columns, refresh)


def current_balls() -> StreamJob:
    """Build a job that upserts the latest revision of each ball. The output table is its only state."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        def upsert(existing_df: DataFrame) -> DataFrame:
            return live.get_latest_messages(existing_df.unionByName(batch_df))

        draft.rewrite_keys("current_balls", distinct_match_ids(batch_df), upsert)

    return StreamJob(
        "current_balls",
        CURRENT_BALLS_SCHEMA,
        tuple(CURRENT_BALLS_SCHEMA.names),
        process_batch,
    )


def live_scoreboard() -> StreamJob:
    """Build a job that scores each innings from the latest ball revisions. Corrections can reduce runs or wickets."""

    def transform(messages: DataFrame) -> DataFrame:
        return live.build_scoreboard(live.get_latest_messages(messages))

    columns = (
        *_BALL_VERSION_COLUMNS,
        "batter",
        "bowler",
        "total_runs",
        "is_wicket",
        "extra_type",
    )
    return _build_per_match_job("scoreboard", SCOREBOARD_SCHEMA, columns, transform)


def scoring_windows() -> StreamJob:
    """Build a job for 30-minute sliding windows per match. A report counts in its three windows, however late."""

    def transform(messages: DataFrame) -> DataFrame:
        return live.aggregate_scoring_windows(live.get_original_reports(messages))

    return _build_per_match_job(
        "scoring_windows",
        SCORING_WINDOWS_SCHEMA,
        (*_TIMED_MESSAGE_COLUMNS, "sent_at"),
        transform,
    )


def play_sessions() -> StreamJob:
    """Build a job that sessionizes each match into periods of continuous play. A late report can merge two sessions."""

    def transform(messages: DataFrame) -> DataFrame:
        return live.sessionize_play(live.get_original_reports(messages))

    return _build_per_match_job(
        "play_sessions", PLAY_SESSIONS_SCHEMA, _TIMED_MESSAGE_COLUMNS, transform
    )


def correction_log() -> StreamJob:
    """Build a job that logs each correction's changes. Each message pair is appended once, when both have arrived."""

    def refresh(draft: Draft, match_ids: DataFrame, messages: DataFrame) -> None:
        existing_pairs = draft.read_keys("correction_log", match_ids)
        new_pairs = live.pair_corrections(messages).join(
            existing_pairs, ["message_id", "amended_message_id"], "left_anti"
        )
        draft.append("correction_log", new_pairs, key="match_id")

    columns = (*_BALL_VERSION_COLUMNS, "sent_at", "total_runs", "is_wicket")
    return _build_message_log_job(
        "correction_log", CORRECTION_LOG_SCHEMA, columns, refresh
    )


def cap_race(matches: DataFrame, places: int = 10) -> StreamJob:
    """Build a job that ranks each season's top run scorers, updating season totals with per-match deltas.

    Only seasons affected by a micro-batch are re-ranked. Seasons are looked up in a bucketed copy of ``matches``,
    which is rebuilt when its input files differ from those of the previous run.
    """
    aggregates = {"total_runs": total("batsman_runs"), "balls_faced": count("*")}
    match_seasons = matches.select("match_id", "season")
    source_fingerprint = hashlib.sha256(
        str(sorted(matches.inputFiles()) or uuid.uuid4()).encode()
    ).hexdigest()

    def lookup_seasons(draft: Draft, match_ids: DataFrame) -> DataFrame:
        if draft.labels.get("match_seasons") != source_fingerprint:
            draft.create("match_seasons", match_seasons.schema, replace_existing=True)
            draft.append("match_seasons", match_seasons, key="match_id")
            draft.labels["match_seasons"] = source_fingerprint
        return draft.read_keys("match_seasons", match_ids)

    def refresh(draft: Draft, match_ids: DataFrame, messages: DataFrame) -> None:
        scores = (
            live.get_latest_messages(messages)
            .filter(col("batter").isNotNull())
            .groupBy("match_id", "batter")
            .agg(*alias_columns(aggregates))
            .join(lookup_seasons(draft, match_ids), "match_id", "left")
        )
        deltas = draft.replace_keys("match_batting", match_ids, scores).net(
            ["season", "batter"], list(aggregates)
        )

        def apply_deltas(existing_df: DataFrame) -> DataFrame:
            totals = (
                existing_df.unionByName(deltas)
                .groupBy("season", "batter")
                .agg(*sum_columns(aggregates))
            )
            return totals.filter(col("balls_faced") > 0)

        affected_seasons = distinct_keys(deltas, "season")
        draft.create("season_batting", deltas.schema)
        totals = draft.rewrite_keys(
            "season_batting", affected_seasons, apply_deltas
        ).after
        draft.replace_keys("cap_race", affected_seasons, live.cap_race(totals, places))

    return _build_message_log_job(
        "cap_race",
        CAP_RACE_SCHEMA,
        (*_BALL_VERSION_COLUMNS, "batter", "batsman_runs"),
        refresh,
    )
