"""Exact byte-level substring deduplication using a ``SuffixIndex``.

The index narrows the corpus to candidate regions around suffixes with a common prefix. These are split into *pieces*
by their ``anchors`` and compared byte by byte: first whole pieces, then the individual windows of pieces in the same
*family* (those whose anchors share a prefix). Hash collisions do not affect the result.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    substring,
    xxhash64,
)

from scorebook.llm.anchors import concatenate_texts, find_anchors, extract_substrings
from scorebook.llm.common.arrays import (
    mark_changes,
    last_marked_indices,
    merge_spans,
    concatenate_ranges,
    mark_duplicates,
)
from scorebook.llm.common.batches import (
    columns_to_numpy,
    map_text_batches,
    make_struct_array,
    text_udf,
)
from scorebook.llm.common.columns import Corpus, temp_column_name, with_struct_fields
from scorebook.llm.common.spans import (
    SPANS_TYPE,
    SPANS_ARROW_TYPE,
    merge_span_lists,
    total_length,
    without,
)
from scorebook.llm.suffix_index import SuffixIndex
from scorebook.sources.scratch import (
    materialize,
    materialize_and_cleanup,
    new_scratch_path,
)

# Identical windows only occur in pieces of the same family. A row with null text is a confirmed duplicate span.
_PIECE_SCHEMA = (
    "doc long, variant long, start long, stop long, family long, text binary"
)
_PIECE_COLUMNS = _PIECE_SCHEMA.split()[::2]

_TEXT_BYTES_PER_RANGE = 16 << 20
_WINDOW_BYTES_PER_GROUP = 32 << 20


def _text_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))


def _hashes(strings: list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings)
    ).view(np.int64)


def _build_piece_batch(
    source_batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, families, texts
) -> pa.RecordBatch:
    """Build a batch of pieces from ``texts``. ``starts`` are byte offsets relative to the given source rows."""
    docs, variants, base_offsets = (
        column[rows]
        for column in columns_to_numpy(source_batch, "doc", "variant", "start")
    )
    starts = base_offsets + starts
    columns = [
        docs,
        variants,
        starts,
        starts + pc.binary_length(texts).to_numpy(),
        families,
        texts,
    ]
    return pa.record_batch(columns, _PIECE_COLUMNS)


def _deduplicate_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate a batch of pieces by text, returning (duplicate spans, first occurrences)."""
    text_ids = pieces["text"].dictionary_encode().indices.to_numpy()
    candidate_rows = np.flatnonzero(np.bincount(text_ids)[text_ids] > 1)
    sort_keys = [
        column[candidate_rows]
        for column in (*columns_to_numpy(pieces, "start", "variant", "doc"), text_ids)
    ]
    order = np.lexsort(sort_keys)
    candidate_rows, starts, variants, docs, text_ids = (
        column[order] for column in (candidate_rows, *sort_keys)
    )
    is_duplicate = (docs > docs[last_marked_indices(mark_changes(text_ids))]) | (
        starts > starts[last_marked_indices(mark_changes(text_ids, docs, variants))]
    )
    is_first = np.ones(len(pieces), bool)
    is_first[candidate_rows[is_duplicate | ~mark_changes(text_ids, docs, variants)]] = (
        False
    )

    duplicates = pieces.drop_columns("text").take(candidate_rows[is_duplicate])
    first_indices, stops = merge_spans(
        *columns_to_numpy(duplicates, "start", "stop", "variant", "doc")
    )
    spans = duplicates.take(first_indices).set_column(
        duplicates.schema.get_field_index("stop"), "stop", pa.array(stops)
    )
    return spans.append_column(
        "text", pa.nulls(len(spans), pa.binary())
    ), pieces.filter(is_first)


def _explode_windows(pieces: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Explode each piece into one row per sliding window of ``min_bytes`` bytes."""
    content, offsets = concatenate_texts(pieces["text"])
    window_counts = np.diff(offsets) - min_bytes + 1
    rows = np.repeat(np.arange(len(pieces)), window_counts)
    starts = concatenate_ranges(0, window_counts)
    texts = extract_substrings(
        content, offsets[rows] + starts, np.full(len(rows), min_bytes)
    )
    return _build_piece_batch(pieces, rows, starts, pieces["family"].take(rows), texts)


def _split_into_pieces(
    stretches: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for anchors in find_anchors(stretches["text"], min_bytes):
        families = _hashes(anchors.prefixes().tolist())
        yield from _deduplicate_pieces(
            _build_piece_batch(
                stretches, anchors.rows, anchors.starts, families, anchors.pieces()
            )
        )


def _extract_matched_pieces(
    texts: DataFrame, matches: DataFrame, min_bytes: int
) -> DataFrame:
    matches_by_key = matches.groupBy("key").agg(
        collect_list(struct("start", "length")).alias("stretches")
    )
    candidate_regions = texts.join(matches_by_key, "key").select(
        "key.*", "text", inline("stretches")
    )
    excerpts = candidate_regions.withColumn(
        "text", substring("text", col("start") + 1, col("length"))
    )
    return map_text_batches(
        excerpts, partial(_split_into_pieces, min_bytes=min_bytes), _PIECE_SCHEMA
    )


def _split_skewed_families(
    pieces: DataFrame, min_bytes: int, family_pieces: int
) -> DataFrame:
    """Split oversized families into individual windows to reduce skew from phrases common to many distinct pieces."""
    is_unresolved = col("text").isNotNull()
    family_sizes = pieces.filter(is_unresolved).groupBy("family").count()
    skewed_families = materialize(
        family_sizes.filter(col("count") > family_pieces).select("family")
    )
    skewed_pieces = pieces.filter(is_unresolved).join(
        skewed_families, "family", "left_semi"
    )
    batch_bytes = _WINDOW_BYTES_PER_GROUP // min_bytes
    windows = materialize(
        map_text_batches(
            skewed_pieces,
            lambda batch: _deduplicate_pieces(_explode_windows(batch, min_bytes)),
            _PIECE_SCHEMA,
            batch_bytes,
        )
    )
    remaining_pieces = (
        pieces.filter(is_unresolved)
        .join(skewed_families, "family", "left_anti")
        .unionByName(pieces.filter(~is_unresolved))
    )
    return remaining_pieces.unionByName(windows.withColumn("family", xxhash64("text")))


def confirm_repeats(
    texts: DataFrame, matches: DataFrame, min_bytes: int, family_pieces: int = 4096
) -> DataFrame:
    """Return (key, start, stop) spans covering exactly the substrings of length ``min_bytes`` that also occur earlier.

    ``matches`` must come from a ``SuffixIndex`` containing all of ``texts``. Batches may be indexed in any order.
    """

    def find_duplicate_spans(group: pa.Table) -> pa.Table:
        piece_spans, unique_pieces = _deduplicate_pieces(
            group.select(_PIECE_COLUMNS).combine_chunks().to_batches()[0]
        )
        window_spans, _ = _deduplicate_pieces(
            _explode_windows(
                unique_pieces.filter(
                    mark_duplicates(unique_pieces["family"].to_numpy())
                ),
                min_bytes,
            )
        )
        return pa.concat_tables(
            [pa.table(piece_spans).cast(window_spans.schema), pa.table(window_spans)]
        )

    pieces = materialize_and_cleanup(
        texts.sparkSession, lambda: _extract_matched_pieces(texts, matches, min_bytes)
    )
    pieces = _split_skewed_families(pieces, min_bytes, family_pieces)
    unresolved = pieces.filter(col("text").isNotNull())
    n_windows = (
        unresolved.agg(F.sum(col("stop") - col("start") - min_bytes + 1)).first()[0]
        or 1
    )
    group_id = pmod(
        "family", lit(math.ceil(n_windows * min_bytes / _WINDOW_BYTES_PER_GROUP))
    )
    confirmed = (
        unresolved.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(find_duplicate_spans, _PIECE_SCHEMA)
    )
    spans = confirmed.unionByName(pieces.filter(col("text").isNull()))
    return spans.select(
        struct("doc", "variant").alias("key"),
        col("start").cast("int"),
        col("stop").cast("int"),
    )


def _index_in_batches(corpus: Corpus, min_bytes: int, batches: int) -> DataFrame:
    """Index the whole corpus and return its matches. Batches are id ranges so that scans can use data skipping."""
    documents = corpus.documents
    doc_id = col("key.doc")
    texts = corpus.texts(_text_bytes())
    index_dir = new_scratch_path(documents.sparkSession, "suffix-index")
    index = SuffixIndex.create(
        index_dir,
        texts,
        corpus.n_bytes,
        corpus.shards(_TEXT_BYTES_PER_RANGE),
        min_bytes,
    )
    quantiles = [batch_index / batches for batch_index in range(batches)]
    lower_bounds = (
        documents.agg(percentile_approx(col("doc_id").cast("long"), quantiles)).first()[
            0
        ]
        or []
    )
    for low, high in pairwise([-(2**63), *sorted(set(lower_bounds[1:])), 2**63]):
        if low < high:
            index.add(texts.filter(doc_id.between(low, high - 1)))
    return index.matches()


def _remove_byte_spans(texts: pa.Array, span_lists: pa.ListArray) -> pa.StructArray:
    merged_spans = merge_span_lists(span_lists)
    return make_struct_array(
        kept_bytes=pa.array(map(without, texts.to_pylist(), merged_spans), pa.binary()),
        n_bytes=pc.binary_length(texts).cast(pa.int64()),
        n_removed=pa.array(map(total_length, merged_spans), pa.int64()),
        removed_spans=pa.array(merged_spans, SPANS_ARROW_TYPE),
    )


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 100, batches: int = 4
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document; occurrences may overlap.
    Matching uses the original input and never crosses document boundaries. Adds ``kept_bytes``, ``n_bytes``,
    ``n_removed`` and ``removed_spans``, the maximal [start, stop) ranges of removed bytes. The output is binary because
    a span may split a multi-byte character. ``batches`` sets the number of indexing batches and does not affect the
    result.

    Null and empty texts have zero bytes, and long texts are not truncated. Rows that share an id are not deduplicated
    against each other, and rows with a null id are excluded from matching. Empty input returns an empty DataFrame.
    Output columns overwrite input columns of the same name.
    """
    spark = documents.sparkSession
    corpus = Corpus.measure(documents)
    temp_column = temp_column_name()
    matches = materialize_and_cleanup(
        spark, lambda: _index_in_batches(corpus, min_bytes, batches)
    )
    spans = materialize_and_cleanup(
        spark, lambda: confirm_repeats(corpus.texts(_text_bytes()), matches, min_bytes)
    )
    remove_spans_udf = text_udf(
        _remove_byte_spans,
        f"kept_bytes binary, n_bytes long, n_removed long, removed_spans {SPANS_TYPE}",
    )
    return with_struct_fields(
        corpus.with_spans(spans, temp_column),
        remove_spans_udf(_text_bytes(), temp_column),
    ).drop(temp_column)
