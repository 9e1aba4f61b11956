"""Helpers for running vectorised Python on executors over text batches of a few megabytes."""

import ctypes
import io
import platform
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import scorebook
from scorebook.llm.common.arrays import mark_changes, lengths_to_offsets
from scorebook.sources.scratch import get_run_folder
from scorebook.sources.storage import Location

BATCH_BYTES = 4 << 20

# Parameter ids for glibc's mallopt.
_M_TRIM_THRESHOLD, _M_MMAP_MAX = -1, -4

_shipped_applications: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute Scorebook's source to the executors once per application, so it need not be installed on them."""
    with _lock:
        if spark.sparkContext.applicationId in _shipped_applications:
            return
        package_dir = Path(scorebook.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_path in package_dir.rglob("*.py"):
                archive.writestr(
                    source_path.relative_to(package_dir.parent).as_posix(),
                    source_path.read_bytes(),
                )
        zip_path = Location(spark, get_run_folder(spark)) / "scorebook-library.zip"
        zip_path.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(str(zip_path))
        _shipped_applications.add(spark.sparkContext.applicationId)


@cache
def _configure_allocator() -> None:
    """Configure this worker to retain up to 512 MB of freed memory for reuse across batches.

    Otherwise each large array needs a new mmap, and the page faults can cost more than the computation itself.
    """
    if platform.libc_ver()[0] == "glibc":
        libc = ctypes.CDLL(None)
        libc.mallopt(_M_MMAP_MAX, 0)
        libc.mallopt(_M_TRIM_THRESHOLD, 512 << 20)
        pa.set_memory_pool(pa.system_memory_pool())


def bounded_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split non-null texts into consecutive slices, each smaller than ``max_bytes`` excluding its last text."""
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(mark_changes(text_starts // max_bytes)).tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(texts)]))


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited batches. Its first argument must be the text column."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        _configure_allocator()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in bounded_slices(columns[0]):
                yield func(*[column[row_slice] for column in columns])

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for filters.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batches of ``df``, limiting each batch by the size of its ``text`` column."""
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _configure_allocator()
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], max_bytes):
                yield from func(batch[row_slice])

    return df.mapInArrow(process_partition, schema)


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [np.asarray(batch[name]) for name in names]


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
