"""Replay a recorded table through a streaming job to backfill a live table or test a change."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from scorebook.distributed.concurrency import run_concurrently
from scorebook.sources.scratch import new_scratch_path
from scorebook.sources.storage import Location
from scorebook.sources.store import Store
from scorebook.streaming.runner import StreamJob, read_parquet_stream, start


def _write_batches(
    source_df: DataFrame, columns: tuple[str, ...], arrival_col: str, num_batches: int
) -> list[Location]:
    """Write the selected columns in roughly equal batches and return their directories in arrival order."""
    spark = source_df.sparkSession
    arrival_micros = unix_micros(arrival_col)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        source_df.select(
            percentile_approx(arrival_micros, [0.0, *quantiles], 100)
        ).first()[0]
        or []
    )
    bound_filters = [
        lit(True),
        *[col(arrival_col) >= timestamp_micros(lit(bound)) for bound in bounds[1:]],
        lit(False),
    ]
    batch_dfs = [
        source_df.filter(ge_lower & ~ge_upper).select(*columns)
        for ge_lower, ge_upper in pairwise(bound_filters)
    ]
    paths = [new_scratch_path(spark, "wave") for _ in batch_dfs]
    run_concurrently(
        spark,
        [
            partial(batch_df.write.parquet, path)
            for batch_df, path in zip(batch_dfs, paths)
        ],
    )
    return [Location(spark, path) for path in paths]


def replay(
    job: StreamJob,
    source_df: DataFrame,
    arrival_col: str,
    store: Store,
    num_batches: int = 3,
) -> DataFrame:
    """Replay ``source_df`` in micro-batches ordered by ``arrival_col`` and return the job's output table.

    The job stops after each batch and restarts from its checkpoint for the next one,
    as it would when run periodically by a scheduler.
    """
    spark = store.spark
    landing_dir = Location(spark, new_scratch_path(spark, "inbox"))
    landing_dir.make_folder()
    stream_df = read_parquet_stream(spark, str(landing_dir), source_df.schema)
    for batch_index, batch_dir in enumerate(
        _write_batches(source_df, job.columns, arrival_col, num_batches)
    ):
        batch_dir.move_to(landing_dir / str(batch_index))
        start(job, stream_df, store, availableNow=True).awaitTermination()
    return store.read(job.table)
