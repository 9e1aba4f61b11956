"""Pack small fixed-width records into compressed binary rows (*parcels*) for shuffling.

The deduplicators shuffle one record for every few bytes of text. As individual Spark rows, these would be several
times the size of the text. With one parcel per batch and destination shard, they are about the same size as the text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from scorebook.llm.common.arrays import (
    HASH_MULTIPLIER,
    mark_changes,
    lengths_to_offsets,
)

PARCEL_SCHEMA = "kind string, shard int, payload binary"
_PARCEL_ARROW_SCHEMA = pa.schema(
    {"kind": pa.string(), "shard": pa.int32(), "payload": pa.binary()}
)

# Limit the number of parcels per batch so that each is large enough to benefit from packing.
MAX_PARCELS = 8192

# Parquet options for megabyte-sized rows, which the writer would otherwise buffer 100 at a time.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class RecordKind:
    """A named record schema. Parcels of different kinds can share a shuffle."""

    name: str
    fields: list[tuple]

    def make(self, *columns: np.ndarray | int) -> np.ndarray:
        """Build a structured array from one column per field, in field order."""
        records = np.empty(len(columns[0]), self.fields)
        for (name, _), column in zip(self.fields, columns, strict=True):
            records[name] = column
        return records

    def join(self, *parts: np.ndarray) -> np.ndarray:
        """Concatenate record arrays as raw bytes, which is much faster than copying field by field."""
        return np.concatenate([part.view(np.uint8) for part in parts]).view(self.fields)

    def pack(self, records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
        """Serialize records into one parcel per non-empty shard, preserving their order within each shard."""
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))),
            kind="stable",
        )
        starts = np.flatnonzero(mark_changes(shard_ids[order]))
        record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
        # Transpose to group bytes by their position in the record, so that unused high bytes compress well.
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(chunk.T.tobytes()) for chunk in np.split(record_bytes, starts)[1:]
        ]
        return pa.record_batch(
            [[self.name] * len(starts), shard_ids[order[starts]], payloads],
            _PARCEL_ARROW_SCHEMA,
        )

    def unpack(self, parcels: pa.Table) -> np.ndarray:
        """Deserialize all parcels of this kind into one record array, in parcel order."""
        dtype = np.dtype(self.fields)
        decompress = zstandard.ZstdDecompressor().decompress
        payloads = [
            payload.as_buffer()
            for payload in parcels["payload"].filter(
                pc.equal(parcels["kind"], self.name)
            )
        ]
        offsets = lengths_to_offsets(
            np.fromiter(map(zstandard.frame_content_size, payloads), np.int64)
            // dtype.itemsize
        )
        record_bytes = np.empty((offsets[-1], dtype.itemsize), np.uint8)
        for payload, chunk in zip(payloads, np.split(record_bytes, offsets[1:])):
            chunk[:] = (
                np.frombuffer(decompress(payload), np.uint8)
                .reshape(dtype.itemsize, -1)
                .T
            )
        return record_bytes.view(dtype).ravel()

    def addressed(self) -> "RecordKind":
        """Return a record kind that pairs each record with its destination shard id."""
        return RecordKind(self.name, [("record", self.fields), ("shard", "i4")])


@dataclass(frozen=True)
class Route:
    """A plan for routing records to their destination shards.

    When ``shards`` exceeds ``MAX_PARCELS``, each parcel covers a ``band`` of adjacent shards. It is sent to one shard
    in the band, which repacks the records from many batches into full parcels. This costs an extra shuffle.
    """

    shards: int
    band: int

    @classmethod
    def to(cls, n_shards: int) -> "Route":
        return cls(n_shards, math.ceil(n_shards / MAX_PARCELS))

    def send(
        self, kind: RecordKind, records: np.ndarray, shard_ids: np.ndarray
    ) -> pa.RecordBatch:
        if self.band == 1:
            return kind.pack(records, shard_ids)
        # The sum is independent of record order, so a retried task picks the same intermediate shard in each band.
        intermediate_shards = (
            shard_ids - shard_ids % self.band + shard_ids.sum() % self.band
        )
        return kind.addressed().pack(
            kind.addressed().make(records, shard_ids), intermediate_shards
        )

    def send_by_document(self, kind: RecordKind, records: np.ndarray) -> pa.RecordBatch:
        """Hash-partition records by document key, so that all records of a document go to the same shard."""
        hashes = (records["doc"] ^ records["variant"]).view(
            np.uint64
        ) * HASH_MULTIPLIER >> 32
        return self.send(kind, records, hashes % self.shards)

    def deliver(self, sent: DataFrame, *kinds: RecordKind) -> DataFrame:
        """Reshuffle the parcels sent on this route until each contains only the records for its own ``shard``."""
        if self.band == 1:
            return sent
        next_route = Route(self.shards, math.ceil(self.band / MAX_PARCELS))

        def repack_parcels(parcels: pa.Table) -> pa.Table:
            unpacked = [(kind, kind.addressed().unpack(parcels)) for kind in kinds]
            return pa.Table.from_batches(
                next_route.send(kind, rows["record"], rows["shard"])
                for kind, rows in unpacked
            )

        return next_route.deliver(
            sent.groupBy("shard").applyInArrow(repack_parcels, PARCEL_SCHEMA), *kinds
        )
