"""Apply streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scorebook.sources.scratch import short_lived_scratch
from scorebook.sources.storage import escape_glob
from scorebook.sources.store import Draft, Store


@dataclass(frozen=True)
class StreamJob:
    """A job that incrementally updates a table from a stream.

    ``update`` applies one micro-batch, projected to the required input ``columns``, to a draft of the store.
    """

    table: str
    schema: StructType
    columns: tuple[str, ...]
    update: Callable[[Draft, DataFrame], None]


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files recursively under a directory as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(escape_glob(path))


def start(
    job: StreamJob, stream_df: DataFrame, store: Store, **trigger
) -> StreamingQuery:
    """Start a job, or resume it from its checkpoint in the store. ``trigger`` is forwarded to Spark.

    Each micro-batch's tables and batch ID are committed in a single manifest. Spark replays the last batch
    after a crash, and the committed ID is used to skip it if it has already been applied.
    """
    if job.table not in store.version().tables:
        draft = store.draft()
        draft.create(job.table, job.schema)
        draft.publish()

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"stream:{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        draft = store.draft()
        if batch_id > draft.base.labels.get(progress_key, -1):
            with short_lived_scratch(store.spark):
                job.update(draft, batch_df)
            draft.compact()
            draft.publish(**{progress_key: batch_id})

    writer = stream_df.select(*job.columns).writeStream.foreachBatch(apply_batch)
    writer = writer.option(
        "checkpointLocation", str(store.root / f"_streams/{job.table}")
    )
    return (writer.trigger(**trigger) if trigger else writer).start()
