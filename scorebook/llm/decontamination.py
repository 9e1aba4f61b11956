"""Detect test items in training documents using BM25 retrieval, then an n-gram overlap check on question and answer.

Items are indexed as *entries* of at most ``ENTRY_WORDS`` words. Documents are split into passages of twice that length
with 50% overlap, so any copy of an entry is fully contained in some passage. Each passage is used as a query.
"""

import math
import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    log1p,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from scorebook.distributed.graphs import assign_node_ids
from scorebook.distributed.joins import join_skewed
from scorebook.llm.block_max import BlockMaxIndex
from scorebook.llm.common.arrays import (
    mark_changes,
    distinct,
    lengths_to_offsets,
    concatenate_ranges,
)
from scorebook.llm.common.batches import text_udf
from scorebook.llm.common.columns import sanitize_text
from scorebook.sources.scratch import materialize, materialize_with_metrics

ENTRY_WORDS = 64
# Standard BM25 parameters: term frequency saturation (k1) and length normalisation (b).
BM25_K1, BM25_B = 1.2, 0.75

_TERM = re.compile(r"[^\W_]+")
_LEAK_METRICS = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a passage as leaking a test item.

    An entry is retrieved if the passage's BM25 score is at least ``min_score`` times the entry's self-match score.
    Question and answer overlap are each the fraction of words covered by n-grams of length ``run_words`` that also
    occur in or near the passage. Parts with at least ``min_overlap`` count as matched, and must contribute at least
    ``min_words`` covered words in total. A leaked question is therefore enough, but a short answer alone is not.
    """

    min_score: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8


def terms_of(text: str) -> list[str]:
    """Split text into alphanumeric terms after NFKC normalisation and case folding."""
    return _TERM.findall(unicodedata.normalize("NFKC", text).casefold())


def _count_covered_words(
    part: Sequence[int], context: Sequence[int], ngram_size: int
) -> int:
    width = min(ngram_size, len(part))
    context_ngrams = set(zip(*[context[shift:] for shift in range(width)]))
    starts = [
        i
        for i, ngram in enumerate(zip(*[part[shift:] for shift in range(width)]))
        if ngram in context_ngrams
    ]
    return len({start + shift for start in starts for shift in range(width)})


class _ItemIndex:
    """Search index over one shard of the ``build_item_postings`` output."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria):
        self._criteria = criteria
        self._item_ids = items["item_id"].combine_chunks()
        posting_lists = items["postings"].combine_chunks()
        item_indices = posting_lists.value_parent_indices().to_numpy()
        postings = posting_lists.flatten()
        terms = postings.field("term").dictionary_encode()
        is_entry_start = mark_changes(item_indices, postings.field("entry").to_numpy())
        self._entry_items = item_indices[is_entry_start]
        self._numbers = {
            term: term_id for term_id, term in enumerate(terms.dictionary.to_pylist())
        }
        self._parts = [
            [self._numbered(part.as_py()) for part in items[name]]
            for name in ("question", "answer")
        ]
        self._index = BlockMaxIndex(
            terms.indices.to_numpy(),
            np.cumsum(is_entry_start) - 1,
            postings.field("impact").to_numpy(),
        )

    def _numbered(self, terms: list[str]) -> np.ndarray:
        """Map terms to term ids, using -1 for out-of-vocabulary terms."""
        return np.fromiter(
            map(self._numbers.get, terms, repeat(-1)), np.int32, len(terms)
        )

    def _overlaps(
        self, item: int, term_ids: np.ndarray, passage: int
    ) -> list[float | None] | None:
        """Return the item's question and answer overlap with the text around a passage, or None if it is not a leak."""
        parts = [column[item].tolist() for column in self._parts]
        margin = sum(map(len, parts))
        context = term_ids[
            max(passage * ENTRY_WORDS - margin, 0) : (passage + 2) * ENTRY_WORDS
            + margin
        ].tolist()
        coverage = [
            (_count_covered_words(part, context, self._criteria.run_words), len(part))
            for part in parts
        ]
        matched_words = sum(
            covered
            for covered, length in coverage
            if covered >= self._criteria.min_overlap * length
        )
        if matched_words < self._criteria.min_words:
            return None
        return [covered / length if length else None for covered, length in coverage]

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return the leaked items for each text, with metrics from each item's highest-scoring leaking passage."""
        encoded_texts = [self._numbered(terms_of(text)) for text in texts.to_pylist()]
        queries, term_ids, passage_offsets = _build_passage_queries(encoded_texts)
        leaks_by_row: list[dict[int, tuple]] = [{} for _ in encoded_texts]
        hits = self._index.search(queries, term_ids, self._criteria.min_score)
        for query, entry, score in sorted(
            hits, key=lambda hit: (-round(hit[2], 9), hit[0])
        ):
            row = np.searchsorted(passage_offsets, query, "right") - 1
            item = self._entry_items[entry]
            if item not in leaks_by_row[row]:
                if overlaps := self._overlaps(
                    item, encoded_texts[row], query - passage_offsets[row]
                ):
                    leaks_by_row[row][item] = (
                        self._item_ids[item].as_py(),
                        round(score, 9),
                        *overlaps,
                    )
        leak_type = pa.struct(
            {"item_id": self._item_ids.type}
            | dict.fromkeys(_LEAK_METRICS, pa.float64())
        )
        return pa.array(
            [list(row_leaks.values()) for row_leaks in leaks_by_row],
            pa.list_(leak_type),
        )


def _build_passage_queries(
    encoded_texts: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (passage id, term id) pairs for in-vocabulary terms, and per-text passage offsets."""
    lengths = np.array([len(text) for text in encoded_texts])
    passage_offsets = lengths_to_offsets(np.maximum((lengths - 1) // ENTRY_WORDS, 1))
    term_ids = np.concatenate(encoded_texts)
    in_vocab = np.flatnonzero(term_ids >= 0)
    rows = np.repeat(np.arange(len(encoded_texts)), lengths)[in_vocab]
    first = passage_offsets[rows]
    last = passage_offsets[rows + 1] - 1
    passages = first + concatenate_ranges(0, lengths)[in_vocab] // ENTRY_WORDS
    pairs = distinct(
        (
            np.array([np.maximum(passages - 1, first), np.minimum(passages, last)])
            << 32
            | term_ids[in_vocab]
        ).ravel()
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, passage_offsets


def _split_terms(texts: pa.Array) -> pa.ListArray:
    return pa.array(map(terms_of, texts.to_pylist()), pa.list_(pa.string()))


def build_item_postings(
    items: DataFrame, question_col: str, answer_col: str | None
) -> DataFrame:
    """Return ``item_id``, the ``question`` and ``answer`` terms, and ``postings`` for each distinct item with any terms.

    Each posting is (entry, term, impact). Impacts are BM25 weights normalised to sum to 1 within each entry.
    """
    tokenise = text_udf(_split_terms, "array<string>")
    if answer_col is None:
        tokenised = items.select(
            "item_id", tokenise(sanitize_text(question_col)).alias("terms")
        )
        half = ceil(size("terms") / 2).cast("int")
        parts = tokenised.select(
            "item_id", F.slice("terms", 1, half), F.slice("terms", half + 1, half)
        )
    else:
        parts = items.select(
            "item_id",
            tokenise(sanitize_text(question_col)),
            tokenise(sanitize_text(answer_col)),
        )
    parts = assign_node_ids(parts.toDF("item_id", "question", "answer").distinct())

    item_terms = parts.select("node", concat("question", "answer").alias("terms"))
    exploded = item_terms.select(
        "node", size("terms").alias("size"), posexplode("terms").alias("place", "term")
    )
    entry = floor(col("place") * ceil(col("size") / ENTRY_WORDS) / col("size"))
    term_counts = exploded.groupBy("node", entry.alias("entry"), "term").agg(
        count("*").alias("uses")
    )
    n_entries, n_words = item_terms.agg(
        F.sum(ceil(size("terms") / ENTRY_WORDS)), F.sum(size("terms"))
    ).first()

    entry_window = Window.partitionBy("node", "entry")
    idf = log1p((lit(n_entries) - col("holders") + 0.5) / (col("holders") + 0.5))
    relative_length = F.sum("uses").over(entry_window) * (
        n_entries / n_words if n_words else 1.0
    )
    saturation = col("uses") + BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    postings = (
        join_skewed(
            term_counts,
            term_counts.groupBy("term").agg(count("*").alias("holders")),
            "term",
        )
        .withColumn("weight", idf * col("uses") * (BM25_K1 + 1) / saturation)
        .withColumn("impact", col("weight") / F.sum("weight").over(entry_window))
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("entry", "term", "impact"))).alias(
                "postings"
            )
        )
    )
    return parts.join(postings, "node").drop("node")


def _detect_leaks(items: DataFrame, criteria: LeakCriteria) -> Column:
    index_bc = items.sparkSession.sparkContext.broadcast(
        _ItemIndex(items.toArrow(), criteria)
    )
    fields = [
        f"item_id: {dict(items.dtypes)['item_id']}",
        *[f"{name}: double" for name in _LEAK_METRICS],
    ]
    return text_udf(
        lambda texts: index_bc.value.leaks(texts), f"array<struct<{', '.join(fields)}>>"
    )(sanitize_text())


def flag_contamination(
    documents: DataFrame,
    items: DataFrame,
    question_col: str = "text",
    answer_col: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
    index_words: int = 2_000_000,
) -> DataFrame:
    """Add ``leaks``, a sorted array of (item_id, score, question_overlap, answer_overlap) for the items found in each
    document, and ``contaminated``, which is true when ``leaks`` is non-empty.

    ``question_col`` and ``answer_col`` are columns of ``items``. If ``answer_col`` is None, the first half of the text
    is used as the question and the second half as the answer. Items are broadcast in an index of up to roughly
    ``index_words`` words, so documents are not shuffled. Larger item sets are sharded across several indexes, with one
    pass per shard; sharding does not change the result.

    Null and empty texts have no leaks, and long texts are not truncated. Items shorter than ``criteria.min_words`` are
    never matched, and an empty question or answer has a null overlap. Items are deduplicated. Only a document's text is
    used, so ids may be null or duplicated. Nothing is flagged if ``items`` is empty, and empty ``documents`` yield an
    empty DataFrame. Existing columns with the same name as an output column are overwritten.
    """
    if criteria.min_score <= 0:
        raise ValueError(
            "min_score must be positive, or every item would be retrieved for every passage"
        )
    n_words = size("question") + size("answer")
    postings, metrics = materialize_with_metrics(
        build_item_postings(items, question_col, answer_col), words=F.sum(n_words)
    )
    n_shards = math.ceil((metrics["words"] or 1) / index_words)
    shard_id = pmod(xxhash64("item_id", "question", "answer"), lit(n_shards))

    flagged = documents.withColumn(
        "leaks", _detect_leaks(postings.filter(shard_id == 0), criteria)
    )
    for shard in range(1, n_shards):
        shard_leaks = _detect_leaks(postings.filter(shard_id == shard), criteria)
        flagged = materialize(flagged).withColumn("leaks", concat("leaks", shard_leaks))
    return flagged.withColumns(
        {"leaks": sort_array("leaks"), "contaminated": size("leaks") > 0}
    )
