"""Helpers for reading a document table and adding result columns, regardless of its other columns."""

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any existing column with the same name."""
    temp_col = temp_column_name()
    staged_df = df.withColumn(temp_col, struct_col)
    return staged_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in staged_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


@dataclass(frozen=True)
class Corpus:
    """A document table with its total text size, used for sharding, and a join key for attaching results.

    ``key`` is a struct of ``doc``, the document id, and ``variant``, a checksum that distinguishes texts sharing an
    id. If all ids are unique, the variant is a constant 0, which adds no overhead to a compressed shuffle.
    """

    documents: DataFrame
    key: Column
    n_bytes: int

    @classmethod
    def measure(cls, documents_df: DataFrame) -> "Corpus":
        size = F.sum(octet_length("text")).alias("size")
        id_stats_df = documents_df.groupBy("doc_id").agg(count("*").alias("rows"), size)
        max_rows_per_id, n_bytes = id_stats_df.agg(F.max("rows"), F.sum("size")).first()
        variant = lit(0).cast("long") if max_rows_per_id == 1 else xxhash64("text")
        key = struct(col("doc_id").cast("long").alias("doc"), variant.alias("variant"))
        return cls(documents_df, key, n_bytes or 0)

    def shards(self, bytes_per_shard: int) -> int:
        """Return the shard count for ``bytes_per_shard`` of text per shard, with enough shards to use every core."""
        return max(
            math.ceil(self.n_bytes / bytes_per_shard),
            self.documents.sparkSession.sparkContext.defaultParallelism,
        )

    def texts(self, text: Column) -> DataFrame:
        """Select (key, text) for every document with a non-null id."""
        return self.documents.filter(col("doc_id").isNotNull()).select(
            self.key.alias("key"), text.alias("text")
        )

    def with_spans(self, spans_df: DataFrame, output_col: str) -> DataFrame:
        """Left-join (key, start, stop) spans to the documents as an unordered array, which is null if there are none."""
        join_key = temp_column_name()
        grouped_df = spans_df.groupBy(col("key").alias(join_key)).agg(
            collect_set(struct("start", "stop")).alias(output_col)
        )
        return (
            self.documents.withColumn(join_key, self.key)
            .join(grouped_df, join_key, "left")
            .drop(join_key)
        )


def sort_deterministically(texts_df: DataFrame) -> DataFrame:
    """Select (doc, variant, text) and sort within partitions so that a retried task produces identical batches.

    This is required wherever a representative row is selected per batch for a shuffle.
    """
    return texts_df.select("key.*", "text").sortWithinPartitions("doc", "variant")
