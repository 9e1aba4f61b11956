"""An incremental corpus index of sparse suffix arrays, using the logarithmic method (Bentley and Saxe, 1980).

Each batch of documents gets a suffix array of its ``anchors``, sorted by their first ``PREFIX_BYTES``. It is
merge-scanned against every stored *level*, and suffixes that share a prefix are recorded as matches. Levels hold 1, 2,
4, ... batches, and two levels of equal size are compacted into the next, so both the number of levels to scan and the
number of times a suffix is rewritten are logarithmic.

All arrays are range-partitioned on the same boundaries, and one task scans and merges one range. The arrays are
deduplicated by prefix, since duplicates are already recorded as matches, so a frequent phrase cannot skew a range.
"""

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from scorebook.distributed.joins import union_all
from scorebook.llm.anchors import PREFIX_BYTES, find_anchors
from scorebook.llm.common.arrays import mark_changes, merge_spans
from scorebook.llm.common.batches import (
    columns_to_numpy,
    map_text_batches,
    ship_library,
)
from scorebook.llm.common.columns import sort_deterministically
from scorebook.llm.common.parcels import (
    LARGE_ROW_PARQUET_OPTIONS,
    PARCEL_SCHEMA,
    RecordKind,
    Route,
)
from scorebook.sources.storage import Location, escape_glob

# The range boundaries are broadcast, and take 6 MB at this limit.
MAX_RANGES = 1 << 18

_PREFIX_DTYPE = f"S{PREFIX_BYTES}"
_PIECE_FIELDS = [("doc", "i8"), ("variant", "i8"), ("start", "i4"), ("length", "i4")]
_SUFFIXES = RecordKind("suffixes", [*_PIECE_FIELDS, ("prefix", _PREFIX_DTYPE)])
_MATCHES = RecordKind("matches", _PIECE_FIELDS)
_SAMPLES_PER_RANGE = 16
_RUN_BYTES = 16 << 20


def _merge_suffix_arrays(*arrays: np.ndarray) -> np.ndarray:
    """Merge suffix arrays into one. The stable sort detects and merges the presorted runs."""
    suffixes = _SUFFIXES.join(*arrays)
    return suffixes.take(np.argsort(suffixes["prefix"], kind="stable"))


def _scan_neighbours(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array deduplicated by prefix, and all suffixes whose prefix occurs more than once."""
    is_run_start = mark_changes(suffixes["prefix"])
    return suffixes.compress(is_run_start), suffixes.compress(
        ~(is_run_start & np.roll(is_run_start, -1))
    )


def _merge_pieces(*matches: np.ndarray) -> np.ndarray:
    docs, variants, starts, lengths = (
        np.concatenate([part[name] for part in matches]) for name, _ in _PIECE_FIELDS
    )
    first_rows, stops = merge_spans(starts, starts + lengths, variants, docs)
    return _MATCHES.make(
        docs[first_rows],
        variants[first_rows],
        starts[first_rows],
        stops - starts[first_rows],
    )


def _scan_and_merge(parcels: pa.Table, route: Route, merged_size: int) -> pa.Table:
    """Find the new batch's matches in one range, and merge its suffixes with the levels below ``merged_size``."""

    def unpack_level(size: int) -> np.ndarray:
        return _SUFFIXES.unpack(parcels.filter(pc.equal(parcels["size"], size)))

    new_suffixes, duplicates = _scan_neighbours(_merge_suffix_arrays(unpack_level(0)))
    matches = [_MATCHES.unpack(parcels), duplicates]
    levels_to_merge = []
    for size in sorted(set(parcels["size"].to_pylist()) - {0}):
        level = unpack_level(size)
        candidates = level.take(
            np.searchsorted(level["prefix"], new_suffixes["prefix"]), mode="clip"
        )
        is_match = candidates["prefix"] == new_suffixes["prefix"]
        matches += [candidates.compress(is_match), new_suffixes.compress(is_match)]
        new_suffixes = new_suffixes.compress(~is_match)
        if size < merged_size:
            levels_to_merge.append(level)
    level = _merge_suffix_arrays(new_suffixes, *levels_to_merge)
    packed_level = _SUFFIXES.pack(
        level, np.full(len(level), parcels["shard"][0].as_py())
    )
    return pa.Table.from_batches(
        [packed_level, route.send_by_document(_MATCHES, _merge_pieces(*matches))]
    )


def _read_matched_spans(parcels: pa.Table) -> pa.Table:
    matches = _merge_pieces(_MATCHES.unpack(parcels))
    return pa.table({name: matches[name] for name, _ in _PIECE_FIELDS})


def _sample_range_boundaries(texts: DataFrame, n_bytes: int, ranges: int) -> np.ndarray:
    """Estimate the boundaries of balanced suffix ranges by sampling prefixes at evenly spaced positions."""
    sample_size = ranges * _SAMPLES_PER_RANGE
    stride = min(max(n_bytes // sample_size, 1), 2**30)
    first = pmod(F.hash("key"), lit(stride)) + 1
    last = length("text") - PREFIX_BYTES + 1
    positions = texts.filter(first <= last).select(
        "text", explode(sequence(first, last, lit(stride))).alias("at")
    )
    prefixes = positions.select(
        substring("text", col("at"), PREFIX_BYTES).alias("prefix")
    ).distinct()
    sample = prefixes.orderBy(xxhash64("prefix")).limit(sample_size).toArrow()["prefix"]
    step = max(math.ceil(len(sample) / ranges), 1)
    return np.sort(np.array(sample.to_pylist(), _PREFIX_DTYPE))[step::step]


class SuffixIndex:
    """A suffix index persisted in a folder that later jobs can reopen and append to. Supports one writer at a time.

    Input rows have a ``key`` (a struct of the longs ``doc`` and ``variant``) and a binary ``text``; none may be null.
    The index stores positions rather than texts. The folder is append-only.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)
        layout = json.loads((self._folder / "layout.json").read_text())
        self.min_bytes: int = layout["min_bytes"]
        self._borders = np.frombuffer(bytes.fromhex(layout["borders"]), _PREFIX_DTYPE)
        self._route = Route(**layout["route"])

    @classmethod
    def create(
        cls,
        folder: str,
        sample: DataFrame,
        sample_bytes: int,
        ranges: int,
        min_bytes: int,
    ) -> "SuffixIndex":
        """Create an empty index for matches of at least ``min_bytes``.

        Range boundaries are estimated from ``sample``, which holds ``sample_bytes`` of representative text. A task
        needs memory for about four times its range's share of all the text that will be added.
        """
        if min_bytes < PREFIX_BYTES:
            raise ValueError(f"matches must be at least {PREFIX_BYTES} bytes long")
        boundaries = _sample_range_boundaries(
            sample, sample_bytes, min(ranges, MAX_RANGES)
        )
        location = Location(sample.sparkSession, folder)
        (location / "batches").make_folder()
        route = asdict(Route.to(len(boundaries) + 1))
        layout = {
            "min_bytes": min_bytes,
            "route": route,
            "borders": boundaries.tobytes().hex(),
        }
        (location / "layout.json").publish_text(json.dumps(layout))
        return cls(sample.sparkSession, folder)

    @property
    def batches(self) -> int:
        return len((self._folder / "batches").names())

    def levels(self) -> dict[int, int]:
        """Map each current level's size, in batches, to the number of the batch that completed it."""
        count = self.batches
        return {
            1 << bit: count >> bit << bit
            for bit in range(count.bit_length())
            if count >> bit & 1
        }

    def _stored(self, kind: RecordKind) -> DataFrame:
        parcels = self._spark.read.schema(f"{PARCEL_SCHEMA}, batch int").parquet(
            escape_glob(str(self._folder / "batches"))
        )
        return parcels.filter(col("kind") == kind.name)

    def _suffix_array(self, texts: DataFrame) -> DataFrame:
        """Build sorted suffix runs, partitioned by range, and the matches within each run, as packed records."""
        boundaries = self._spark.sparkContext.broadcast(self._borders)
        min_bytes = self.min_bytes
        route = self._route

        def sort_suffixes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            docs, variants = columns_to_numpy(batch, "doc", "variant")
            for anchors in find_anchors(batch["text"], min_bytes):
                spans = (
                    docs[anchors.rows],
                    variants[anchors.rows],
                    anchors.starts,
                    anchors.stops - anchors.starts,
                )
                suffixes, duplicates = _scan_neighbours(
                    _merge_suffix_arrays(_SUFFIXES.make(*spans, anchors.prefixes()))
                )
                yield route.send(
                    _SUFFIXES,
                    suffixes,
                    np.searchsorted(boundaries.value, suffixes["prefix"]),
                )
                yield route.send_by_document(_MATCHES, _merge_pieces(duplicates))

        runs = map_text_batches(
            sort_deterministically(texts), sort_suffixes, PARCEL_SCHEMA, _RUN_BYTES
        )
        return route.deliver(runs, _SUFFIXES, _MATCHES)

    def add(self, texts: DataFrame) -> None:
        """Add a batch to the index. If the job fails, the index is unchanged."""
        batch_number = self.batches + 1
        route = self._route
        arrays = {0: self._suffix_array(texts)} | {
            size: self._stored(_SUFFIXES).filter(col("batch") == batch).drop("batch")
            for size, batch in self.levels().items()
        }

        def scan_and_merge(parcels: pa.Table) -> pa.Table:
            return _scan_and_merge(
                parcels, route, merged_size=batch_number & -batch_number
            )

        combined = union_all(
            array.withColumn("size", lit(size)) for size, array in arrays.items()
        )
        result = combined.groupBy("shard").applyInArrow(scan_and_merge, PARCEL_SCHEMA)
        staging_dir = self._folder / f"_draft-{uuid.uuid4().hex}"
        result.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
            str(staging_dir), partitionBy="kind", compression="none"
        )
        staging_dir.move_to(self._folder / "batches" / f"batch={batch_number}")

    def matches(self) -> DataFrame:
        """Return (key, start, length) spans covering every occurrence of every repeated substring of ``min_bytes``.

        The spans include false positives that share only their anchor's prefix; ``repeated_bytes`` filters those out.
        """
        ship_library(self._spark)
        schema = "doc long, variant long, start int, length int"
        parcels = self._route.deliver(self._stored(_MATCHES).drop("batch"), _MATCHES)
        spans = parcels.groupBy("shard").applyInArrow(_read_matched_spans, schema)
        return spans.select(struct("doc", "variant").alias("key"), "start", "length")
