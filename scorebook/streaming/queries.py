"""Streaming queries that replay the recorded tables in an input directory into a new store."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators.documents.files import describe_documents
from scorebook.plans.ingest import init_raw_store
from scorebook.schemas import RAW_TABLE
from scorebook.sources.store import create_scratch_store
from scorebook.sources.tables import Tables
from scorebook.streaming import ball_feed, match_files
from scorebook.streaming.replay import replay
from scorebook.streaming.runner import StreamJob


def _replay_feed(job: StreamJob, spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(
        job,
        Tables(spark, data_dir).ball_feed,
        "sent_at",
        create_scratch_store(spark, job.table),
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all match files in arrival order and describe the documents in the raw store."""
    tables = Tables(spark, data_dir)
    store = init_raw_store(create_scratch_store(spark, "raw"), tables.path(RAW_TABLE))
    return describe_documents(
        replay(match_files.ingest_files(), tables.match_files, "landed_at", store)
    )


def stream_season_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the season report incrementally, using only incoming match files."""
    files_df = Tables(spark, data_dir).match_files
    return replay(
        match_files.season_trends(),
        files_df,
        "landed_at",
        create_scratch_store(spark, "seasons"),
    )


def stream_current_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each ball in the live feed."""
    return _replay_feed(ball_feed.current_balls(), spark, data_dir)


def stream_live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live score for each innings."""
    return _replay_feed(ball_feed.live_scoreboard(), spark, data_dir)


def stream_cap_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current top ten run scorers for each season."""
    return _replay_feed(
        ball_feed.cap_race(Tables(spark, data_dir).matches), spark, data_dir
    )


def stream_scoring_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs and wickets per match over 30-minute sliding windows."""
    return _replay_feed(ball_feed.scoring_windows(), spark, data_dir)


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each match into periods of play separated by breaks."""
    return _replay_feed(ball_feed.play_sessions(), spark, data_dir)


def stream_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes made by each scoring correction."""
    return _replay_feed(ball_feed.correction_log(), spark, data_dir)
