"""DataFrame transformations over the live scoring feed. The streaming jobs keep their results up to date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lag,
    sequence,
    struct,
    unix_micros,
    window,
)

from scorebook.distributed.joins import first_per_group, top_per_group
from scorebook.functions import measures
from scorebook.functions.arithmetic import (
    alias_columns,
    null_to_zero,
    sum_columns,
    total,
)
from scorebook.schemas import BALL_KEY, INNINGS_KEY

MICROS_PER_SECOND = 1_000_000


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per delivery by revision and then message id, regardless of send time."""
    return first_per_group(messages, BALL_KEY, [desc("revision"), desc("message_id")])


def get_original_reports(messages: DataFrame) -> DataFrame:
    """Return the deduplicated original reports (revision 0) that have an event time."""
    return messages.filter(
        (col("revision") == 0) & col("bowled_at").isNotNull()
    ).distinct()


def build_scoreboard(deliveries: DataFrame) -> DataFrame:
    """Compute the score, wickets and run rate of each innings, with the batter and bowler of its last delivery."""
    last_delivery = F.max(struct("over_no", "ball", "batter", "bowler"))
    runs = total("total_runs")
    legal_balls = measures.legal_balls()
    return deliveries.groupBy(*INNINGS_KEY).agg(
        runs.alias("runs"),
        F.sum("is_wicket").alias("wickets"),
        legal_balls.alias("legal_balls"),
        measures.runs_per_over(runs, legal_balls).alias("run_rate"),
        last_delivery["batter"].alias("last_batter"),
        last_delivery["bowler"].alias("last_bowler"),
    )


def cap_race(season_batting: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top run scorers of each season from (season, batter, total_runs, balls_faced)."""
    leaders = top_per_group(
        season_batting,
        ["season"],
        [desc("total_runs"), "batter"],
        top_n,
        "race_position",
    )
    return leaders.select(
        "season", "race_position", "batter", "total_runs", "balls_faced"
    )


def _scoring_aggregates() -> dict[str, Column]:
    return {
        "balls": count("*"),
        "runs": total("total_runs"),
        "wickets": F.sum("is_wicket"),
    }


def aggregate_scoring_windows(
    reports: DataFrame,
    duration: str = "30 minutes",
    slide: str = "10 minutes",
    late_after_seconds: int = 600,
) -> DataFrame:
    """Aggregate balls, runs, wickets and late reports per match over sliding event-time windows."""
    delay = unix_micros("sent_at") - unix_micros("bowled_at")
    late_balls = count_if(delay > late_after_seconds * MICROS_PER_SECOND)
    windows = reports.groupBy(
        "match_id", window("bowled_at", duration, slide)["start"].alias("window_start")
    )
    return windows.agg(
        *alias_columns(_scoring_aggregates()), late_balls.alias("late_balls")
    )


def sessionize_play(reports: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Group each match's deliveries into sessions. A gap of exactly ``gap_seconds`` does not end a session.

    A time bucket of that length cannot contain a session break, so rows are pre-aggregated by bucket before sorting.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    match_window = Window.partitionBy("match_id").orderBy("session_start")
    is_new_session = (
        unix_micros("session_start")
        - unix_micros(lag("session_end").over(match_window))
        > gap_micros
    )
    aggs = _scoring_aggregates()
    return (
        reports.groupBy("match_id", floor(unix_micros("bowled_at") / gap_micros))
        .agg(
            F.min("bowled_at").alias("session_start"),
            F.max("bowled_at").alias("session_end"),
            *alias_columns(aggs),
        )
        .withColumn("resumes", is_new_session)
        .withColumn("session", count_if("resumes").over(match_window))
        .groupBy("match_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns(aggs),
        )
        .drop("session")
    )


def pair_corrections(messages: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Join each correction to the same delivery's previous-revision messages sent within ``within_seconds`` of it.

    The send-time bucket is part of the join key, so messages far apart in time are never compared.
    """
    within_micros = within_seconds * MICROS_PER_SECOND
    sent_micros = unix_micros("sent_at")
    time_bucket = floor(sent_micros / within_micros)
    payload = struct(
        "message_id",
        sent_micros.alias("sent"),
        null_to_zero("total_runs").alias("runs"),
        "is_wicket",
    )
    corrections = messages.filter(col("revision") > 0).distinct()
    bucketed_corrections = corrections.select(
        *BALL_KEY,
        (col("revision") - 1).alias("revision"),
        explode(sequence(time_bucket - 1, time_bucket + 1)).alias("period"),
        payload.alias("new"),
    )
    bucketed_messages = messages.select(
        *BALL_KEY, "revision", time_bucket.alias("period"), payload.alias("old")
    )
    deltas = {
        name: col(f"new.{name}") - col(f"old.{name}")
        for name in ("sent", "runs", "is_wicket")
    }
    return (
        bucketed_messages.join(bucketed_corrections, [*BALL_KEY, "revision", "period"])
        .filter(F.abs(deltas["sent"]) <= within_micros)
        .select(
            "new.message_id",
            col("old.message_id").alias("amended_message_id"),
            "match_id",
            deltas["runs"].alias("runs_change"),
            deltas["is_wicket"].alias("wickets_change"),
        )
        .distinct()
    )
