"""A versioned table store with atomic multi-table commits.

Spark writes every table to a new folder. Changes become visible only when a small manifest, listing the files of all
tables, is published under ``_versions``. Files are immutable and never deleted, so failed jobs do not affect readers
and earlier versions remain readable. A store expects a single writer; a concurrent writer fails to publish.

Tables updated by key are hash-partitioned on that key. The number of *buckets* doubles as the table grows, which
bounds the data read and rewritten per updated key. A bulk-loaded table is bucketed incrementally, as targeted updates
rewrite its files; a table-wide update leaves it unbucketed.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from scorebook.distributed.sizing import broadcast_if_small
from scorebook.sources.catalog import create_database, set_table_location
from scorebook.sources.file_formats import read_files, write_files
from scorebook.sources.scratch import new_scratch_path, ensure_size_stats
from scorebook.sources.storage import Location, is_hidden

# Files up to this size are cheaper to read than to scan for keys, and are compacted when a bucket has too many.
SMALL_FILE_BYTES = 2**20
MAX_SMALL_FILES = 64
BUCKET_BYTES = 32 * 2**20
MAX_BUCKETS = 2**15
# Broadcast key sets up to this size to avoid shuffling and sorting the much wider table rows.
MAX_BROADCAST_KEY_BYTES = 16 * 2**20


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published to the store since this one started."""


class MissingTableError(LookupError):
    """Raised when the requested table has not been published to the store."""


class RewrittenRows(NamedTuple):
    """The rows for the rewritten keys before and after the rewrite, both read from files."""

    before: DataFrame
    after: DataFrame

    def net(self, key_cols: Sequence[str], sum_cols: Sequence[str]) -> DataFrame:
        """Return the deltas to apply to existing totals: the new rows plus the negated old rows."""
        retractions = self.before.select(*key_cols, *[-col(name) for name in sum_cols])
        return self.after.select(*key_cols, *sum_cols).union(retractions)


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return a column's distinct values, with size statistics so that Spark can choose a join strategy."""
    return ensure_size_stats(rows.select(key).distinct())


def distinct_match_ids(rows: DataFrame) -> DataFrame:
    return distinct_keys(rows.filter(col("match_id").isNotNull()), "match_id")


def _join_on_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    (key,) = keys_df.columns
    lookup_df = broadcast_if_small(keys_df.toDF("_wanted"), MAX_BROADCAST_KEY_BYTES)
    return rows.join(lookup_df, col(key).eqNullSafe(col("_wanted")), how)


def _bucket_id(key: str, buckets: int) -> Column:
    return pmod(xxhash64(key), lit(buckets))


@dataclass(frozen=True)
class TablePart:
    """A table's active files within one output folder, with their sizes.

    All their keys hash to ``bucket``; ``buckets`` is the table's bucket count at write time.
    """

    folder: str
    files: dict[str, int]
    whole: bool = True
    bucket: int = 0
    buckets: int = 1

    @property
    def size(self) -> int:
        return sum(self.files.values())


@dataclass(frozen=True)
class Table:
    """Table metadata stored in a manifest. ``key`` is the optional column used for lookups and bucketing."""

    schema: dict[str, Any]
    parts: tuple[TablePart, ...] = ()
    file_format: str = "parquet"
    key: str | None = None

    @classmethod
    def from_json(cls, fields: dict[str, Any]) -> "Table":
        return cls(
            **fields | {"parts": tuple(TablePart(**part) for part in fields["parts"])}
        )

    @property
    def size(self) -> int:
        return sum(part.size for part in self.parts)

    @property
    def buckets(self) -> int:
        """The bucket count for new rows: a power of two, so each new bucket maps to one bucket of any older part."""
        full_buckets = self.size // BUCKET_BYTES
        return min(1 << full_buckets.bit_length(), MAX_BUCKETS) if self.key else 1

    def split(
        self, predicate: Callable[[TablePart, str], bool]
    ) -> tuple["Table", "Table"]:
        """Split into two tables: the files that match ``predicate`` and those that do not."""
        parts_by_result: dict[bool, list[TablePart]] = {True: [], False: []}
        for part in self.parts:
            for result, parts in parts_by_result.items():
                if files := {
                    name: size
                    for name, size in part.files.items()
                    if predicate(part, name) == result
                }:
                    parts.append(
                        replace(
                            part,
                            files=files,
                            whole=part.whole and len(files) == len(part.files),
                        )
                    )
        return replace(self, parts=tuple(parts_by_result[True])), replace(
            self, parts=tuple(parts_by_result[False])
        )


@dataclass(frozen=True)
class Snapshot:
    """A published version of a store. Read every table from the same snapshot to get a consistent view."""

    store: "Store"
    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    labels: dict[str, Any] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise MissingTableError(
                f"{self.store.root} has no published table '{name}'"
            )
        return self.store.scan(self.tables[name])

    def paths(self, name: str) -> list[str]:
        """Return a table's folder and file paths, for external readers."""
        return self.store.paths(self.tables[name])

    def show_in_catalog(self) -> None:
        """Point the catalog tables at this snapshot, if the ``database`` and ``table_names`` labels are set."""
        if database := self.labels.get("database"):
            spark = self.store.spark
            empty_folder = self.store.root / "no_rows"
            create_database(spark, database, str(self.store.root))
            empty_folder.make_folder()
            for name, public_name in self.labels["table_names"].items():
                schema = StructType.fromJson(self.tables[name].schema)
                set_table_location(
                    spark,
                    database,
                    public_name,
                    schema,
                    self.paths(name) or [str(empty_folder)],
                )


def _needs_key_scan(part: TablePart, file: str) -> bool:
    return part.buckets == 1 and part.files[file] > SMALL_FILE_BYTES


def _is_bulk_rewrite(table: Table, candidates: Table, keys_df: DataFrame) -> bool:
    """Return whether an update rewrites most of an unbucketed table and has too many keys to benefit from bucketing.

    Bucketing those rows would add a full-table shuffle and sort to the write.
    """
    if table.buckets == 1 or any(part.buckets > 1 for part in table.parts):
        return False
    large_unbucketed, _ = candidates.split(_needs_key_scan)
    return 2 * large_unbucketed.size > table.size and keys_df.count() > table.buckets


def _is_write_id(name: str) -> bool:
    return re.fullmatch("[0-9a-f]{32}", name) is not None


class Store:
    """The tables under ``root``. ``file_format`` applies to new writes; each table records its own format."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = Location(spark, root)
        self.file_format = file_format

    def version(self, number: int | None = None) -> Snapshot:
        """Return the snapshot for a version, by default the latest. An unpublished store is at the empty version 0."""
        if number is None:
            number = self._newest_number()
        if number == 0:
            return Snapshot(self)
        manifest = json.loads(self.manifest(number).read_text())
        tables = {
            name: Table.from_json(fields) for name, fields in manifest["tables"].items()
        }
        return Snapshot(self, number, tables, manifest["labels"])

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search, which relies on versions being contiguous."""
        upper_bound = 1
        while self.manifest(upper_bound).exists():
            upper_bound *= 2
        search_range = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            search_range, True, key=lambda number: not self.manifest(number).exists()
        )

    def read(self, name: str) -> DataFrame:
        return self.version().read(name)

    def draft(self) -> "Draft":
        return Draft(self.version())

    def manifest(self, number: int) -> Location:
        return self.root / f"_versions/{number:012d}.json"

    def paths(self, table: Table) -> list[str]:
        paths = []
        for part in table.parts:
            folder = part.folder if ":" in part.folder else f"{self.root}/{part.folder}"
            paths += (
                [folder] if part.whole else [f"{folder}/{name}" for name in part.files]
            )
        return paths

    def superseded_paths(self) -> list[str]:
        """List data folders unreferenced by the latest version. They can be deleted once no job reads or writes them."""
        latest_snapshot = self.version()
        active_folders = {
            part.folder
            for table in latest_snapshot.tables.values()
            for part in table.parts
        }
        table_names = [name for name in self.root.names() if not is_hidden(name)]
        data_folders = [
            f"{table}/{name}"
            for table in table_names
            for name in (self.root / table).names()
            if _is_write_id(name)
        ]
        bucket_parents = {
            folder.rpartition("/")[0] for folder in active_folders
        }.intersection(data_folders)
        data_folders += [
            f"{parent}/{name}"
            for parent in bucket_parents
            for name in (self.root / parent).names()
            if not is_hidden(name)
        ]
        return sorted(
            f"{self.root}/{folder}"
            for folder in set(data_folders) - active_folders - bucket_parents
        )

    def scan(self, table: Table) -> DataFrame:
        return read_files(
            self.spark,
            self.paths(table),
            StructType.fromJson(table.schema),
            table.file_format,
        )

    def write(self, name: str, rows: DataFrame) -> Table:
        """Write rows to a new folder that no version refers to yet."""
        folder = f"{name}/{uuid.uuid4().hex}"
        target = self.root / folder
        write_files(rows, str(target), self.file_format)
        return Table(
            rows.schema.toNullable().jsonValue(),
            (TablePart(folder, target.data_files()),),
            self.file_format,
        )

    def write_buckets(
        self, name: str, rows: DataFrame, key: str, buckets: int
    ) -> Table:
        """Write rows like ``write``, with one partition folder per non-empty bucket."""
        folder = f"{name}/{uuid.uuid4().hex}"
        target = self.root / folder
        bucketed_df = rows.withColumn("bucket", _bucket_id(key, buckets)).hint(
            "rebalance", "bucket"
        )
        write_files(
            bucketed_df.sortWithinPartitions("bucket", key),
            str(target),
            self.file_format,
            partition="bucket",
        )
        parts = tuple(
            TablePart(
                f"{folder}/{subfolder}",
                (target / subfolder).data_files(),
                True,
                int(subfolder.removeprefix("bucket=")),
                buckets,
            )
            for subfolder in target.names()
            if not is_hidden(subfolder)
        )
        return Table(rows.schema.toNullable().jsonValue(), parts, self.file_format)


class Draft:
    """The next, uncommitted version of a store. Changes are written eagerly but stay invisible until ``publish``."""

    def __init__(self, base: Snapshot):
        self.base = base
        self.store = base.store
        self.tables = dict(base.tables)
        self.labels = dict(base.labels)

    def read(self, name: str) -> DataFrame:
        return self.store.scan(self.tables[name])

    def create(
        self, name: str, schema: StructType, replace_existing: bool = False
    ) -> None:
        """Declare an empty table."""
        if replace_existing or name not in self.tables:
            self.tables[name] = Table(schema.toNullable().jsonValue())

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register an existing file or folder as a table without copying it. Missing columns are read as null."""
        source = Location(self.store.spark, path)
        is_folder = not source.is_file()
        files = source.data_files()
        if is_folder and any(
            name not in files and not is_hidden(name) for name in source.names()
        ):
            raise ValueError(
                f"cannot adopt {source}, which has subfolders; load its rows instead"
            )
        folder = str(source) if is_folder else str(source).rpartition("/")[0]
        self.tables[name] = Table(
            schema.jsonValue(), (TablePart(folder, files, is_folder),)
        )

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a scan of the written rows."""
        self.tables[name] = self.store.write(name, rows)
        return self.read(name)

    def append(self, name: str, rows: DataFrame, key: str | None = None) -> DataFrame:
        """Append rows to a table, creating it if needed, and return a scan of the appended rows."""
        self.create(name, rows.schema)
        table = self._keyed(name, key) if key else self.tables[name]
        return self._extend(name, table, rows, table.buckets)

    def _extend(
        self, name: str, retained: Table, rows: DataFrame, buckets: int
    ) -> DataFrame:
        """Write ``rows`` and set the table's contents to the ``retained`` files plus the new files."""
        if retained.parts and retained.file_format != self.store.file_format:
            raise ValueError(
                f"cannot add {self.store.file_format} files to the {retained.file_format} table '{name}'"
            )
        added = (
            self.store.write_buckets(name, rows, retained.key, buckets)
            if buckets > 1
            else self.store.write(name, rows)
        )
        self.tables[name] = replace(
            added, parts=retained.parts + added.parts, key=retained.key
        )
        return self.store.scan(added)

    def _keyed(self, name: str, key: str) -> Table:
        if self.tables[name].key not in (None, key):
            raise ValueError(
                f"the table '{name}' is keyed by {self.tables[name].key}, not by {key}"
            )
        return replace(self.tables[name], key=key)

    def read_keys(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching ``keys_df`` (see ``distinct_keys``), pruning files that cannot contain them."""
        candidates, _ = self._files_holding(
            self._keyed(name, *keys_df.columns), keys_df
        )
        return _join_on_keys(self.store.scan(candidates), keys_df, "left_semi")

    def rewrite_keys(
        self, name: str, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> RewrittenRows:
        """Replace the rows matching ``keys_df`` (see ``distinct_keys``) with the result of ``transform`` on those rows.

        Only files that may contain these keys are read and rewritten.
        """
        table = self._keyed(name, *keys_df.columns)
        candidates, retained = self._files_holding(table, keys_df)
        existing_df = self.store.scan(candidates)
        before_df = _join_on_keys(existing_df, keys_df, "left_semi")
        rows = _join_on_keys(existing_df, keys_df, "left_anti").unionByName(
            transform(before_df)
        )
        buckets = 1 if _is_bulk_rewrite(table, candidates, keys_df) else table.buckets
        return RewrittenRows(
            before_df,
            _join_on_keys(
                self._extend(name, retained, rows, buckets), keys_df, "left_semi"
            ),
        )

    def replace_keys(
        self, name: str, keys_df: DataFrame, rows: DataFrame
    ) -> RewrittenRows:
        """Delete the rows matching ``keys_df`` and insert ``rows`` in their place."""
        self.create(name, rows.schema)
        return self.rewrite_keys(name, keys_df, lambda existing_df: rows)

    def compact(self) -> None:
        """Compact incrementally written tables: merge a bucket's excess small files and rebucket oversized parts."""
        for name in list(self.tables):
            self._compact(name, self.tables[name])

    def _compact(self, name: str, table: Table) -> None:
        buckets = table.buckets
        oversized_folders = {
            part.folder
            for part in table.parts
            if part.buckets < buckets and part.size > 2 * BUCKET_BYTES
        }
        small_file_counts = Counter(
            (part.bucket, part.buckets)
            for part in table.parts
            for size in part.files.values()
            if size <= SMALL_FILE_BYTES
        )

        def needs_compaction(part: TablePart, file: str) -> bool:
            exceeds_file_limit = (
                small_file_counts[part.bucket, part.buckets] > MAX_SMALL_FILES
            )
            return part.folder in oversized_folders or (
                exceeds_file_limit and part.files[file] <= SMALL_FILE_BYTES
            )

        to_compact, retained = table.split(needs_compaction)
        if to_compact.parts:
            self._extend(
                name, retained, self.store.scan(to_compact).hint("rebalance"), buckets
            )

    def _files_holding(self, table: Table, keys_df: DataFrame) -> tuple[Table, Table]:
        """Split a table into the files that may contain these keys and the remaining files.

        Bucketed files are pruned by bucket ID alone. Large unbucketed files are pruned by scanning their key
        column.
        """
        bucket_counts = {part.buckets for part in table.parts}
        matching_buckets = set()
        if max(bucket_counts, default=1) > 1:
            bucket_ids = (
                keys_df.select(_bucket_id(table.key, max(bucket_counts)))
                .distinct()
                .collect()
            )
            matching_buckets = {
                (bucket % buckets, buckets)
                for (bucket,) in bucket_ids
                for buckets in bucket_counts
            }

        matching_files = set()
        large_unbucketed, _ = table.split(_needs_key_scan)
        if large_unbucketed.parts:
            file_keys_df = self.store.scan(large_unbucketed).select(
                table.key, col("_metadata.file_name").alias("_file")
            )
            matching_files_df = (
                _join_on_keys(file_keys_df, keys_df, "left_semi")
                .select("_file")
                .distinct()
            )
            matching_files = {unquote(file) for (file,) in matching_files_df.collect()}

        def may_contain_keys(part: TablePart, file: str) -> bool:
            if part.buckets > 1:
                return (part.bucket, part.buckets) in matching_buckets
            return file in matching_files or part.files[file] <= SMALL_FILE_BYTES

        return table.split(may_contain_keys)

    def publish(self, **labels: Any) -> Snapshot:
        """Commit all changes atomically. Labels carry over from the previous version unless overridden."""
        snapshot = Snapshot(
            self.store, self.base.number + 1, dict(self.tables), self.labels | labels
        )
        manifest = {
            "tables": {name: asdict(table) for name, table in snapshot.tables.items()},
            "labels": snapshot.labels,
        }
        try:
            self.store.manifest(snapshot.number).publish_text(json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.store.root} changed while this job ran; run it again"
            ) from error
        snapshot.show_in_catalog()
        return snapshot


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty temporary store that is deleted when the application exits."""
    return Store(spark, new_scratch_path(spark, label))
