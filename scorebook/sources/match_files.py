"""Read landed match files, one JSON document per file."""

import math
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from scorebook.distributed.joins import union_all
from scorebook.distributed.sizing import estimated_bytes, get_max_partition_bytes
from scorebook.sources.storage import Location, escape_glob

MATCH_FILE_SUFFIX = ".json"
BYTES_PER_TASK = 128 * 2**20
FILES_PER_TASK = 2**14

_SKIPPED_FILES_SCHEMA = pa.schema(
    {
        "drop_no": pa.int32(),
        "file_name": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
    }
)


class NoMatchFilesError(FileNotFoundError):
    """Raised when an input folder contains no match files."""


def read_match_files(spark: SparkSession, folders: Mapping[int, str]) -> DataFrame:
    """Return one row (drop_no, file_name, doc) per ``*.json`` file directly inside each drop folder.

    ``doc`` is the file's content, byte for byte. Raises ``NoMatchFilesError`` if a folder has no such file.
    A task scans at most ``BYTES_PER_TASK``, or the session's split size if that is less, unless one file is larger.
    """
    scan_session = _create_scan_session(spark, len(folders))
    document_dfs, skipped_files = [], []
    for drop_no, path in folders.items():
        folder = Location(spark, path)
        irregular_entries = folder.irregular_entries()
        skipped_entries = [
            entry
            for entry in irregular_entries
            if entry.is_file and entry.name.endswith(MATCH_FILE_SUFFIX)
        ]
        files_df = _scan_folder(
            scan_session,
            folder,
            has_subfolders=not all(entry.is_file for entry in irregular_entries),
        )
        if files_df is None and not skipped_entries:
            raise NoMatchFilesError(f"no *{MATCH_FILE_SUFFIX} files in {folder}")
        if files_df is not None:
            document_dfs.append(_to_documents(files_df, folder, drop_no))
        skipped_files += [
            (drop_no, entry.name, f"{folder}/{entry.name}", entry.size)
            for entry in skipped_entries
        ]
    # A union inherits the session of its first DataFrame, which must be the caller's session.
    return union_all([_read_skipped_files(spark, skipped_files), *document_dfs])


def _create_scan_session(spark: SparkSession, folder_count: int) -> SparkSession:
    """Clone the session and configure it to bin-pack files into tasks by size, even when file sizes are skewed.

    Spark's default open cost is several megabytes per file, which would create a task per few dozen matches. A scan
    takes that setting from the session that created it, so the caller's other scans are unaffected.
    """
    task_bytes = min(BYTES_PER_TASK, get_max_partition_bytes(spark))
    scan_conf = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // FILES_PER_TASK,
        "spark.sql.files.minPartitionNum": math.ceil(
            spark.sparkContext.defaultParallelism / max(folder_count, 1)
        ),
    }
    session = _clone_session(spark)
    for name, value in scan_conf.items():
        session.conf.set(name, value)
    return session


def _clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same runtime config, such as storage credentials. Static configs are skipped."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(name, value)
        except AnalysisException as error:
            if error.getCondition() not in (
                "CANNOT_MODIFY_CONFIG",
                "CANNOT_MODIFY_STATIC_CONFIG",
            ):
                raise
    return session


def _scan_folder(
    spark: SparkSession, folder: Location, has_subfolders: bool
) -> DataFrame | None:
    """Return the match files visible to Spark's reader, or None if there are none. Subfolders are ignored.

    Given a folder path, Spark would recurse into subfolders. A glob prevents that, at the cost of one request per file.
    """
    pattern = f"*{MATCH_FILE_SUFFIX}"
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    try:
        files = reader.load(
            escape_glob(str(folder)) + (f"/{pattern}" if has_subfolders else "")
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return files if estimated_bytes(files) else None


def _to_documents(files: DataFrame, folder: Location, drop_no: int) -> DataFrame:
    file_name = substring_index("path", "/", -1)
    return files.filter(col("path") == concat(lit(f"{folder}/"), file_name)).select(
        lit(drop_no).alias("drop_no"),
        file_name.alias("file_name"),
        col("content").cast("string").alias("doc"),
    )


def _read_skipped_files(spark: SparkSession, files: list[tuple]) -> DataFrame:
    """Use PyArrow to read the files that Spark's reader skips: empty files and those named ``_*`` or ``.*``."""

    def read_bytes(path: str) -> bytes:
        filesystem, fs_path = fs.FileSystem.from_uri(
            quote(path.replace("s3a://", "s3://", 1), safe="/:@")
        )
        with filesystem.open_input_stream(fs_path) as stream:
            return stream.read()

    def append_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, file in enumerate(batch.to_pylist()):
                yield batch.slice(row_index, 1).append_column(
                    "doc", [read_bytes(file["path"]) if file["size"] else b""]
                )

    rows = [dict(zip(_SKIPPED_FILES_SCHEMA.names, file)) for file in files]
    metadata_df = spark.createDataFrame(
        pa.Table.from_pylist(rows, _SKIPPED_FILES_SCHEMA)
    )
    if any(size for *_, size in files):
        content_df = metadata_df.mapInArrow(
            append_content, f"{metadata_df.schema.toDDL()}, doc binary"
        )
    else:
        content_df = metadata_df.withColumn("doc", lit(""))
    return content_df.select("drop_no", "file_name", col("doc").cast("string"))
