"""Random-access storage for a tokenized corpus, compressed with one Re-Pair grammar per shard.

The token ids of all documents form one stream, in ascending ``doc_id`` order. Its folder holds two Parquet tables:

``shards``
    One row per shard of whole documents: ``shard`` (increasing in stream order), ``n_tokens``, the documents'
    ``doc_ids`` and ``doc_lengths``, and the fields of its ``Grammar``, with arrays as little-endian 32-bit integers.
``index``
    ``shard``, ``start`` (its token offset) and ``n_tokens``. It is written last, and marks the folder as complete.
"""

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from scorebook.distributed.ordering import running_totals
from scorebook.llm.common.arrays import lengths_to_offsets
from scorebook.llm.common.batches import map_text_batches, ship_library
from scorebook.llm.common.columns import sanitize_text
from scorebook.llm.common.parcels import LARGE_ROW_PARQUET_OPTIONS
from scorebook.llm.grammar import SYMBOL_DTYPE, Grammar, compress
from scorebook.llm.text_encoders import TextEncoder, WordEncoder
from scorebook.sources.storage import escape_glob

_FAST_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
_GRAMMAR_ARRAYS = ("lefts", "rights", "lengths", "sequence")
_SHARD_SCHEMA = (
    "n_tokens long, doc_ids array<long>, doc_lengths array<long>, terminals long, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_ARRAYS)
)


@lru_cache(maxsize=1)
def _encoder(definition: str, by_word: bool) -> TextEncoder:
    return WordEncoder(definition) if by_word else TextEncoder(definition)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    shard_bytes: int = 6 << 20,
) -> None:
    """Tokenize every text, append ``eos_id`` to each, and write the token stream to a new folder.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Set ``by_word`` if the tokenizer is compatible
    with the much faster ``WordEncoder``. Each shard holds about ``shard_bytes`` of text.

    A null or empty text is stored as just the EOS token. Long texts are never split; the shard grows to fit them.
    Rows that share an id are all stored, ordered by a hash of their text, and null ids sort last. Empty input
    produces a folder that reads back as empty. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def build_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, offsets = _encoder(tokenizer_json.value, by_word).encode(batch["text"])
        grammar = compress(np.insert(ids, offsets[1:], eos_id))
        shard = {
            "n_tokens": [len(ids) + len(batch)],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "doc_lengths": [np.diff(offsets) + 1],
            "terminals": [grammar.terminals],
        }
        yield pa.record_batch(
            shard
            | {name: [getattr(grammar, name).tobytes()] for name in _GRAMMAR_ARRAYS}
        )

    rows = documents.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    sort_keys = (asc_nulls_last("doc_id"), "tie")
    sorted_rows = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", sanitize_text())
    )
    shards = map_text_batches(
        sorted_rows, build_shard, _SHARD_SCHEMA, shard_bytes
    ).withColumn("shard", monotonically_increasing_id())
    shards.write.options(**LARGE_ROW_PARQUET_OPTIONS, **_FAST_ZSTD_OPTIONS).parquet(
        f"{folder}/shards"
    )

    end_offsets = running_totals(
        _read_shards(spark, folder).select("shard", "n_tokens"),
        [],
        ["shard"],
        stop=col("n_tokens"),
    )
    index = end_offsets.select(
        "shard", (col("stop") - col("n_tokens")).alias("start"), "n_tokens"
    )
    index.write.parquet(f"{folder}/index")


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"shard long, {_SHARD_SCHEMA}").parquet(
        escape_glob(f"{folder}/shards")
    )


def _index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("shard long, start long, n_tokens long").parquet(
        escape_glob(f"{folder}/index")
    )


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            yield shard, Grammar(
                shard["terminals"],
                *[np.frombuffer(shard[name], SYMBOL_DTYPE) for name in _GRAMMAR_ARRAYS],
            )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    ship_library(spark)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_shards(batches):
            offsets = lengths_to_offsets(np.array(shard["doc_lengths"]))
            buffers = [
                None,
                pa.py_buffer(offsets * SYMBOL_DTYPE.itemsize),
                pa.py_buffer(grammar.extract(0, len(grammar))),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": shard["doc_lengths"],
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(offsets) - 1, buffers
                    ).cast(pa.binary()),
                }
            )

    indexed_shards = _read_shards(spark, folder).join(
        _index(spark, folder).drop("n_tokens"), "shard"
    )
    return indexed_shards.mapInArrow(
        decompress, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at stream offsets [start, stop), as one (start, ids) row per overlapping shard.

    The scan skips all other shards, and only the requested part of each grammar is expanded.
    """
    ship_library(spark)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_shards(batches):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], len(grammar))
            yield pa.record_batch(
                {
                    "start": [shard["start"] + local_start],
                    "ids": [grammar.extract(local_start, local_stop).tobytes()],
                }
            )

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    index_entries = _index(spark, folder).filter(overlaps).drop("n_tokens")
    bounds = index_entries.agg(F.min("shard"), F.max("shard")).first()
    indexed_shards = (
        _read_shards(spark, folder)
        .filter(col("shard").between(*bounds))
        .join(index_entries, "shard")
    )
    return indexed_shards.mapInArrow(decompress, "start long, ids binary")
