"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates its lineage, survives executor loss and gives the planner accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from scorebook.distributed.sizing import fits_broadcast
from scorebook.functions.arithmetic import alias_columns
from scorebook.sources.file_formats import get_write_options
from scorebook.sources.storage import Location, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()
_temp_paths: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def _make_run_folder(spark: SparkSession, checkpoint_dir: str | None) -> str:
    if checkpoint_dir:
        folder = Location(spark, checkpoint_dir) / f"scorebook-{uuid.uuid4().hex}"
    elif spark.sparkContext.master.partition("[")[0] == "local":
        folder = Location(spark, "file:" + tempfile.mkdtemp(prefix="scorebook-"))
    else:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder.make_folder()
    folder.remove_when_spark_exits()
    return str(folder)


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, which is deleted when Spark exits."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _run_folders:
            _run_folders[cache_key] = _make_run_folder(spark, checkpoint_dir)
    return _run_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the application's scratch folder."""
    path = f"{get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _temp_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, so that long-running jobs do not fill the disk."""
    tracked_paths: list[str] = []
    token = _temp_paths.set(tracked_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in tracked_paths:
            Location(spark, path).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate the DataFrame once, write it to scratch storage and return a scan of the result."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.options(**get_write_options(df.schema, "parquet")).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and return it with table-level aggregates observed during the same write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *alias_columns(aggregates)))
    return materialized_df, observation.get


def materialize_and_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete its intermediate scratch tables and shuffle files.

    This limits a multi-phase job's peak disk usage to that of its largest phase.
    """
    path = new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        with short_lived_scratch(spark):
            df = build_fn()
            df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def ensure_size_stats(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame for accurate size statistics, unless its estimate already allows a broadcast join."""
    return df if fits_broadcast(df) else materialize(df)
