"""Interpretable quality filtering: two fixed rules, followed by a decision list learned from labelled documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from scorebook.llm.common.arrays import (
    HASH_MULTIPLIER,
    merge_spans,
    mark_duplicates,
    segment_sums,
)
from scorebook.llm.common.batches import make_struct_array, text_udf
from scorebook.llm.common.columns import (
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from scorebook.llm.common.samples import labelled_sample
from scorebook.llm.common.words import Lines, Words
from scorebook.llm.decision_list import Rule, first_matching_rule, learn_rules

REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to rules in addition to n_words, as (numerator, denominator) pairs.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("capitals", "word_chars"),
    "digit_share": ("digits", "word_chars"),
    "small_letter_share": ("small_letters", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "stops_per_word": ("stops", "n_words"),
    "exclamations_per_word": ("exclamations", "n_words"),
    "stutter_share": ("stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "lines"),
    "dup_line_share": ("n_dup_lines", "lines"),
}


def _count_repeated_words(words: Words) -> np.ndarray:
    rows, starts, fingerprints = words.windows(REPEAT_WINDOW)
    is_duplicate = mark_duplicates(
        fingerprints + rows.astype(np.uint64) * HASH_MULTIPLIER
    )
    rows = rows[is_duplicate]
    starts = starts[is_duplicate]
    first_indices, stops = merge_spans(starts, starts + REPEAT_WINDOW, rows)
    return np.bincount(
        rows[first_indices], stops - starts[first_indices], len(words.counts)
    ).astype(np.int64)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words, lines = Words.of(texts), Lines.of(texts)
    counts = words.profile()
    counts |= {
        "n_words": counts["words"],
        "word_chars": counts["characters"],
        "n_symbols": counts["symbols"],
        "n_dup_lines": segment_sums(lines.repeats(), lines.offsets),
        "n_repeat_words": _count_repeated_words(words),
        "lines": lines.counts,
    }
    ratios = {
        name: counts[numerator] / np.maximum(counts[denominator], 1)
        for name, (numerator, denominator) in RATIOS.items()
    }
    return make_struct_array(**{name: counts[name] for name in COUNTS}, **ratios)


def text_statistics(column: str = "text") -> Column:
    """Return a struct column of each text's ``COUNTS`` and ``RATIOS``. All fields are 0 for null or blank text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by 8-grams that occur more than once in the text.
    """
    fields = [f"{name} long" for name in COUNTS] + [f"{name} double" for name in RATIOS]
    return text_udf(_compute_statistics, ", ".join(fields))(sanitize_text(column))


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 20_000,
) -> list[Rule]:
    """Learn rules that reject documents like those labelled 0, from a sample of at most ``max_documents``.

    Null and conflicting labels are ignored. Returns no rules unless the sample contains both classes.
    """
    sample = labelled_sample(documents, labels, label, max_documents)
    sample_stats = sample.select("doc_id", "good", text_statistics().alias("measured"))
    rows = (
        sample_stats.select("doc_id", "good", "measured.*")
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    return learn_rules(rows[[*RATIOS, "n_words"]], ~rows["good"].to_numpy(bool))


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add the ``COUNTS`` from ``text_statistics``, plus ``base_failed``, ``kept`` and ``rejected_by``.

    ``base_failed`` flags texts with fewer than ``min_words`` words (including null and empty texts) or with more than
    ``max_repeat_percent`` of their words in repeated n-grams. ``rejected_by`` is the text of the first matching learned
    rule. ``kept`` is true if neither applies. Each row is evaluated on its full text alone, so ids may be null or
    duplicated. Empty input returns an empty DataFrame. Output columns overwrite input columns of the same name.
    """
    temp_column = temp_column_name()
    stats = col(temp_column)
    n_words = stats["n_words"]
    base_failed = (n_words < min_words) | (
        100 * stats["n_repeat_words"] > max_repeat_percent * n_words
    )
    rejected_by = first_matching_rule(rules, stats)
    result = struct(
        *[stats[name].alias(name) for name in COUNTS],
        base_failed.alias("base_failed"),
        (~base_failed & rejected_by.isNull()).alias("kept"),
        rejected_by.alias("rejected_by"),
    )
    return with_struct_fields(
        documents.withColumn(temp_column, text_statistics()), result
    ).drop(temp_column)
