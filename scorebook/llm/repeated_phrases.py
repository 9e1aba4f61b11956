"""Cross-document passage deduplication using sharded Aho-Corasick automata.

1. Fingerprint every sliding window of words. Windows that a document shares with an earlier one, their *owner*, are
   merged into runs. Each batch is deduplicated locally first, so even a passage found in a third of the corpus sends
   only one record per batch to the shuffle.
2. Extract the repeated passages, which are the owners' words covered by those runs. Partition them into shards of
   bounded size and compile each shard into one automaton.
3. Stream the documents through the automata to find every exact occurrence. A span of text is routed only to shards
   with which it shares a fingerprint. Other shards cannot match it, and scanning all text against all shards would be
   quadratic in the corpus size.

Only automaton matches are removed, so a 64-bit fingerprint collision cannot cause a false removal.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    inline,
    lead,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)

from scorebook.distributed.joins import join_skewed
from scorebook.distributed.ordering import before, cumulative_window
from scorebook.llm.common.arrays import (
    mark_changes,
    last_marked_indices,
    mark_duplicates,
)
from scorebook.llm.common.batches import (
    columns_to_numpy,
    map_text_batches,
    make_struct_array,
    text_udf,
)
from scorebook.llm.common.columns import (
    WORD_PATTERN,
    Corpus,
    sort_deterministically,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
    extract_words,
)
from scorebook.llm.common.parcels import PARCEL_SCHEMA, RecordKind, Route
from scorebook.llm.common.spans import (
    SPANS_TYPE,
    SPANS_ARROW_TYPE,
    Span,
    merge_span_lists,
    total_length,
    without,
)
from scorebook.llm.common.words import Words, split_words
from scorebook.sources.scratch import materialize_and_cleanup, materialize_with_metrics

# Position of a window's first occurrence in a document. `reach` is the distance in words to its last occurrence there.
_POSITION_FIELDS = [("doc", "i8"), ("variant", "i8"), ("start", "i4"), ("reach", "i4")]
_WINDOWS = RecordKind("windows", [*_POSITION_FIELDS, ("fingerprint", "u8")])
_LINKS = RecordKind(
    "links",
    [
        *_POSITION_FIELDS,
        ("owner", "i8"),
        ("owner_variant", "i8"),
        ("owner_start", "i4"),
    ],
)
_RUN_SCHEMA = "doc long, variant long, start int, reach int, owner long, owner_variant long, owner_start int, windows int"

_TEXT_BYTES_PER_SHARD = 8 << 20
# An automaton recurses as deep as its longest pattern, so passages are split and oversized words replaced by digests.
_PASSAGE_WINDOWS = 256
_MAX_WORD_LENGTH = 64
# Number of consecutive windows of an owner that are assigned to the same automaton.
_SECTION_WINDOWS = 16 * _PASSAGE_WINDOWS
# Target ratio of words scanned by a task to words stored in its automaton.
_STREAMED_TO_STORED_RATIO = 8


def _link_to_owners(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows not seen in an earlier document in the input, and links from the rest to their earliest match."""
    windows = windows.take(
        np.lexsort(
            [windows[name] for name in ("start", "variant", "doc", "fingerprint")]
        )
    )
    first_indices = np.flatnonzero(
        mark_changes(windows["fingerprint"], windows["doc"], windows["variant"])
    )
    last_starts = np.maximum.reduceat(
        windows["start"] + windows["reach"], first_indices
    )
    windows = windows.take(first_indices)
    windows["reach"] = last_starts - windows["start"]

    owners = windows.take(last_marked_indices(mark_changes(windows["fingerprint"])))
    links = _LINKS.make(
        *[windows[name] for name, _ in _POSITION_FIELDS],
        owners["doc"],
        owners["variant"],
        owners["start"],
    )
    is_duplicate = windows["doc"] > owners["doc"]
    return windows.compress(~is_duplicate), links.compress(is_duplicate)


def _fingerprint_windows(
    batch: pa.RecordBatch, width: int, route: Route
) -> Iterator[pa.RecordBatch]:
    docs, variants = columns_to_numpy(batch, "doc", "variant")
    rows, starts, fingerprints = Words.of(batch["text"]).windows(width)
    windows = _WINDOWS.make(docs[rows], variants[rows], starts, 0, fingerprints)
    is_duplicate = mark_duplicates(fingerprints)
    first_occurrences, links = _link_to_owners(windows.compress(is_duplicate))
    deduplicated = _WINDOWS.join(windows.compress(~is_duplicate), first_occurrences)
    yield route.send(
        _WINDOWS, deduplicated, (deduplicated["fingerprint"] >> 32) * route.shards >> 32
    )
    yield route.send_by_document(_LINKS, links)


def _merge_links_into_runs(parcels: pa.Table) -> pa.Table:
    """Merge links consecutive in both document and owner into one row. Windows repeated in a document are not merged."""
    links = _LINKS.unpack(parcels)
    group_keys = [links[name] for name in ("doc", "variant", "owner", "owner_variant")]
    singleton_key = np.where(links["reach"] > 0, links["start"], -1)
    group_keys += [
        links["start"] - links["owner_start"],
        links["owner_start"] // _PASSAGE_WINDOWS,
        singleton_key,
    ]
    order = np.lexsort((links["start"], *group_keys))
    starts = links["start"][order]
    is_run_start = mark_changes(*[column[order] for column in group_keys]) | (
        np.diff(starts, prepend=starts[:1]) > 1
    )
    runs = links.take(order[is_run_start])
    window_counts = starts[np.roll(is_run_start, -1)] - runs["start"] + 1
    return pa.table(
        {name: runs[name] for name in runs.dtype.names} | {"windows": window_counts}
    )


def _find_shared_runs(corpus: Corpus, width: int) -> DataFrame:
    """Find runs of windows that a document (key, start, stop) shares with an earlier one (owner, owner_start, windows)."""
    route = Route.to(corpus.shards(_TEXT_BYTES_PER_SHARD))

    def link_shard_windows(parcels: pa.Table) -> pa.Table:
        windows = _WINDOWS.unpack(parcels)
        _, links = _link_to_owners(
            windows.compress(mark_duplicates(windows["fingerprint"]))
        )
        return pa.table(
            route.send_by_document(_LINKS, _LINKS.join(_LINKS.unpack(parcels), links))
        )

    texts = sort_deterministically(corpus.texts(sanitize_text()))
    windows = map_text_batches(
        texts, partial(_fingerprint_windows, width=width, route=route), PARCEL_SCHEMA
    )
    links = (
        route.deliver(windows, _WINDOWS, _LINKS)
        .groupBy("shard")
        .applyInArrow(link_shard_windows, PARCEL_SCHEMA)
    )
    runs = (
        route.deliver(links, _LINKS)
        .groupBy("shard")
        .applyInArrow(_merge_links_into_runs, _RUN_SCHEMA)
    )
    return runs.select(
        struct("doc", "variant").alias("key"),
        "start",
        (col("start") + col("reach") + col("windows") + width - 1).alias("stop"),
        struct(col("owner").alias("doc"), col("owner_variant").alias("variant")).alias(
            "owner"
        ),
        "owner_start",
        "windows",
    )


def _split_into_passages(runs: DataFrame, width: int) -> DataFrame:
    """Split the owners' shared windows at every run boundary into (key, start, stop) passages.

    Every run then consists of whole passages, and each window is stored once regardless of how many documents share it.
    """
    owner_start = col("owner_start")
    endpoints = array(
        struct(owner_start, lit(1)),
        struct((owner_start + col("windows")).alias("owner_start"), lit(-1)),
    )
    deltas = runs.select("owner", inline(endpoints)).toDF("key", "start", "step")
    window_spec = Window.partitionBy("key").orderBy("start")
    boundaries = deltas.groupBy("key", "start").agg(F.sum("step").alias("step"))
    segments = boundaries.withColumns(
        {
            "stop": lead("start").over(window_spec) + width - 1,
            "runs": F.sum("step").over(window_spec),
        }
    )
    return segments.filter(col("runs") > 0).select("key", "start", "stop")


def _build_scan_spans(runs: DataFrame) -> DataFrame:
    """Merge overlapping runs into the (key, shard, start, stop) word spans to scan against each shard."""
    window_spec = Window.partitionBy("key", "shard").orderBy("start", "stop")
    is_span_start = coalesce(
        col("start") > F.max("stop").over(before(window_spec)), lit(True)
    )
    with_span_ids = runs.withColumn("opens", is_span_start).withColumn(
        "stretch", count_if("opens").over(cumulative_window(window_spec))
    )
    grouped_runs = with_span_ids.groupBy("key", "shard", "stretch")
    return grouped_runs.agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    ).drop("stretch")


def _assign_shards(runs: DataFrame, width: int, automaton_words: int) -> DataFrame:
    """Assign passages and scan spans to a ``shard`` and a replica of that shard (``copy``).

    A shard containing a frequent passage has to scan a lot of text, so it is replicated across tasks to reduce skew.
    """
    length = col("stop") - col("start")
    passages, metrics = materialize_with_metrics(
        _split_into_passages(runs, width), words=F.sum(length)
    )
    n_shards = math.ceil((metrics["words"] or 1) / automaton_words)

    def compute_shard_id(owner_column: str, offset_column: str) -> Column:
        return pmod(
            xxhash64(owner_column, floor(col(offset_column) / _SECTION_WINDOWS)),
            lit(n_shards),
        )

    scan_spans = _build_scan_spans(
        runs.withColumn("shard", compute_shard_id("owner", "owner_start"))
    )
    n_replicas = ceil(F.sum(length) / (_STREAMED_TO_STORED_RATIO * automaton_words))
    replica_counts = scan_spans.groupBy("shard").agg(n_replicas.alias("copies"))
    stored = join_skewed(
        passages.withColumn("shard", compute_shard_id("key", "start")),
        replica_counts,
        "shard",
    ).withColumns(
        {"copy": explode(sequence(lit(0), col("copies") - 1)), "streamed": lit(False)}
    )
    streamed = join_skewed(scan_spans, replica_counts, "shard").withColumns(
        {"copy": pmod(xxhash64("key", "start"), "copies"), "streamed": lit(True)}
    )
    return stored.unionByName(streamed)


def _with_phrases(excerpts: DataFrame, corpus: Corpus) -> DataFrame:
    """Add a ``phrase`` column with each excerpt's words joined by spaces, plus a leading and a trailing space."""

    def hash_long_word(word: Column) -> Column:
        return when(
            octet_length(word) > _MAX_WORD_LENGTH, concat(lit("\t"), sha2(word, 256))
        ).otherwise(word)

    excerpt_list = collect_list(
        struct("shard", "copy", "streamed", "start", "stop")
    ).alias("wanted")
    texts = corpus.texts(sanitize_text()).join(
        excerpts.groupBy("key").agg(excerpt_list), "key"
    )
    tokenized = texts.select(
        "key",
        "wanted",
        transform(extract_words(col("text")), hash_long_word).alias("words"),
    )
    words = F.slice("words", col("start") + 1, col("stop") - col("start"))
    phrase = concat(lit(" "), array_join(words, " "), lit(" "))
    exploded = tokenized.select("key.*", "words", inline("wanted"))
    return exploded.withColumn("phrase", phrase).drop("words")


def _find_occurrences(automaton: ahocorasick.Automaton, scan_span: dict) -> list[Span]:
    """Return the merged word spans within ``scan_span`` that match passages from earlier documents."""
    spans: list[Span] = []
    phrase = scan_span["phrase"]
    stop = scan_span["start"]
    previous_end = 0
    for end, (owner, length) in automaton.iter(phrase):
        stop += phrase.count(" ", previous_end, end)
        previous_end = end
        if owner < scan_span["doc"]:
            start = stop - length
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, stop))
    return spans


def _scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build an automaton from each shard's passages and match its scan spans. Passages must be sorted first."""
    excerpts = (excerpt for batch in batches for excerpt in batch.to_pylist())
    automaton = ahocorasick.Automaton()
    for (_, _, is_streamed), group in groupby(
        excerpts, itemgetter("shard", "copy", "streamed")
    ):
        if is_streamed:
            matches = [
                (row["doc"], row["variant"], *span)
                for row in group
                for span in _find_occurrences(automaton, row)
            ]
            yield pa.record_batch(
                list(np.array(matches, np.int64).reshape(-1, 4).T),
                ["doc", "variant", "start", "stop"],
            )
        else:
            automaton.clear()
            for passage in group:
                entry = (passage["doc"], passage["stop"] - passage["start"])
                automaton.add_word(
                    passage["phrase"],
                    min(entry, automaton.get(passage["phrase"], entry)),
                )
            automaton.make_automaton()


def _find_repeated_spans(corpus: Corpus, width: int, automaton_words: int) -> DataFrame:
    """Return the (key, start, stop) word spans to remove."""
    runs = materialize_and_cleanup(
        corpus.documents.sparkSession, lambda: _find_shared_runs(corpus, width)
    )
    excerpts = _with_phrases(_assign_shards(runs, width, automaton_words), corpus)
    partitioned = excerpts.repartition("shard", "copy").sortWithinPartitions(
        "shard", "copy", "streamed"
    )
    matches = partitioned.mapInArrow(
        _scan_shards, "doc long, variant long, start long, stop long"
    )
    return matches.select(
        struct("doc", "variant").alias("key"),
        col("start").cast("int"),
        col("stop").cast("int"),
    )


def _remove_word_spans(texts: pa.Array, span_lists: pa.ListArray) -> pa.StructArray:
    word_regex = re.compile(WORD_PATTERN.encode())
    merged_spans = merge_span_lists(span_lists)
    output_texts = texts.cast(pa.binary()).to_pylist()
    for row, spans in enumerate(merged_spans):
        if spans:
            offsets = [
                *map(re.Match.start, word_regex.finditer(output_texts[row])),
                len(output_texts[row]),
            ]
            output_texts[row] = without(
                output_texts[row],
                [(offsets[start], offsets[stop]) for start, stop in spans],
            )
    return make_struct_array(
        kept_text=pa.array(output_texts, pa.binary()).cast(pa.string()),
        n_words=np.diff(split_words(texts)[1]),
        n_removed=pa.array(map(total_length, merged_spans), pa.int64()),
        removed_spans=pa.array(merged_spans, SPANS_ARROW_TYPE),
    )


def remove_repeated_phrases(
    documents: DataFrame, window_words: int = 13, automaton_words: int = 200_000
) -> DataFrame:
    """Remove every sequence of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Words are delimited by ASCII whitespace and matched exactly against the original input. Adds ``kept_text``,
    ``n_words``, ``n_removed`` and ``removed_spans``, the maximal zero-based [start, stop) ranges of removed words.
    A word is removed along with its trailing whitespace; all other formatting is preserved. Each automaton stores about
    ``automaton_words`` words, at roughly 400 bytes per word.

    Duplicates within a document are kept unless they also occur in an earlier one. Null and empty texts produce an
    empty ``kept_text``, and long texts are not truncated. Rows that share an id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Empty input returns an empty DataFrame. Output columns
    overwrite input columns of the same name.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus.measure(documents)
    temp_column = temp_column_name()
    spans = materialize_and_cleanup(
        documents.sparkSession,
        lambda: _find_repeated_spans(corpus, window_words, automaton_words),
    )
    remove_spans_udf = text_udf(
        _remove_word_spans,
        f"kept_text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}",
    )
    return with_struct_fields(
        corpus.with_spans(spans, temp_column),
        remove_spans_udf(sanitize_text(), temp_column),
    ).drop(temp_column)
