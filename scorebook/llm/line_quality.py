"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorebook.llm.chain_crf import ChainCrf, fit_chain_crf
from scorebook.llm.common.arrays import (
    mark_changes,
    lengths_to_offsets,
    concatenate_ranges,
)
from scorebook.llm.common.batches import make_struct_array, text_udf
from scorebook.llm.common.columns import sanitize_text, with_struct_fields
from scorebook.llm.common.samples import labelled_sample
from scorebook.llm.common.words import CHARACTER_CLASSES, Lines, Words

_SHARE_FEATURES = [name for name in CHARACTER_CLASSES if name != "small_letters"]
LINE_FEATURES = (
    *_SHARE_FEATURES,
    "length",
    "word_length",
    "stutters",
    "reused_words",
    "repeat",
)

_RUN_LINES = 4
_RUNS_PER_CHAIN = 3


def _line_features(lines: Lines) -> np.ndarray:
    """Return one row of ``LINE_FEATURES`` per line, scaled to roughly [0, 1]. Square roots amplify small ratios."""
    counts = Words.of(lines.texts).profile()
    n_words = counts["words"]
    n_chars = counts["characters"]
    features = {name: np.sqrt(counts[name] / n_chars) for name in _SHARE_FEATURES} | {
        "length": np.log(n_words) / 5,
        "word_length": np.log(n_chars / n_words) / 2,
        "stutters": counts["stutters"] / n_words,
        "reused_words": 1 - counts["different_words"] / n_words,
        "repeat": lines.repeats(),
    }
    return np.column_stack([features[name] for name in LINE_FEATURES])


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, first/last-line flags and a bias term to each row.

    At a chain boundary, the missing neighbour is padded with the line's own features.
    """
    indices = np.arange(len(features))
    is_first = np.isin(indices, offsets)
    is_last = np.isin(indices + 1, offsets)
    return np.column_stack(
        [
            features,
            features[indices - ~is_first],
            features[indices + ~is_last],
            is_first,
            is_last,
            np.ones(len(features)),
        ]
    )


def _document_scores(
    probabilities: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    n_docs = len(offsets) - 1
    rows = np.repeat(np.arange(n_docs), np.diff(offsets))
    return np.bincount(rows, probabilities * lengths, n_docs) / np.maximum(
        np.bincount(rows, lengths, n_docs), 1
    )


def _extract_features(texts: pa.Array) -> pa.StructArray:
    lines = Lines.of(texts)
    offsets = lines.offsets.astype(np.int32)
    return make_struct_array(
        features=pa.ListArray.from_arrays(
            offsets * len(LINE_FEATURES), _line_features(lines).ravel()
        ),
        lengths=pa.ListArray.from_arrays(offsets, pc.utf8_length(lines.texts)),
    )


def _fit_on_spliced_chains(
    features: np.ndarray, line_counts: np.ndarray, is_good: np.ndarray, penalty: float
) -> ChainCrf:
    """Fit the CRF on chains spliced from short runs of lines from different documents. Lines inherit their document's
    label, so only splicing gives the label transitions needed to classify each line and detect where bad text starts.
    """
    doc_indices = np.repeat(np.arange(len(line_counts)), line_counts)
    run_starts = np.flatnonzero(
        mark_changes(doc_indices, concatenate_ranges(0, line_counts) // _RUN_LINES)
    )
    permutation = np.random.default_rng(0).permutation(len(run_starts))
    run_lengths = np.diff(run_starts, append=len(doc_indices))[permutation]
    line_indices = concatenate_ranges(run_starts[permutation], run_lengths)
    offsets = np.append(
        lengths_to_offsets(run_lengths)[:-1:_RUNS_PER_CHAIN], len(line_indices)
    )
    return fit_chain_crf(
        _add_context_features(features[line_indices], offsets),
        offsets,
        is_good[doc_indices[line_indices]],
        penalty,
    )


def train_line_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 4000,
    penalty: float = 0.3,
) -> ChainCrf:
    """Train a line classifier on a sample of at most ``max_documents`` documents labelled 1 (good) or 0 (bad).

    A wrong label affects every line of a document, so the model is fitted twice to reduce label noise. The second fit
    excludes documents whose label disagrees with the first fit, unless they are the majority of their class. Null and
    conflicting labels are ignored. With no training examples, the model predicts 0.5 for every line.
    """
    features_udf = text_udf(
        _extract_features, "features array<double>, lengths array<int>"
    )
    sample = labelled_sample(documents, labels, label, max_documents).withColumn(
        "lines", features_udf("text")
    )
    rows = sample.select("doc_id", "good", "lines.*").toArrow().sort_by("doc_id")
    features = np.asarray(pc.list_flatten(rows["features"])).reshape(
        -1, len(LINE_FEATURES)
    )
    line_counts = np.asarray(pc.list_value_length(rows["lengths"]))
    is_good = np.asarray(rows["good"], bool)

    offsets = lengths_to_offsets(line_counts)
    probabilities = _fit_on_spliced_chains(
        features, line_counts, is_good, penalty
    ).marginals(_add_context_features(features, offsets), offsets)
    keep_mask = (
        _document_scores(
            probabilities, np.asarray(pc.list_flatten(rows["lengths"])), offsets
        )
        >= 0.5
    ) == is_good
    for class_mask in (is_good, ~is_good):
        keep_mask[class_mask] |= 2 * keep_mask[class_mask].sum() < class_mask.sum()
    return _fit_on_spliced_chains(
        features[np.repeat(keep_mask, line_counts)],
        line_counts[keep_mask],
        is_good[keep_mask],
        penalty,
    )


def score_quality(
    documents: DataFrame, model: ChainCrf, threshold: float = 0.3
) -> DataFrame:
    """Score each document, adding ``line_scores``, ``score`` and ``predicted``.

    ``line_scores`` holds the probability that each non-blank line is good, given the whole text. ``score`` is their
    mean, weighted by line length, and ``predicted`` is 1 if ``score`` is at least ``threshold``, otherwise 0.

    Null and blank texts have no lines and score 0. Scoring uses only the text, without truncation, so ids may be null
    or duplicated. Empty input returns an empty DataFrame. Output columns overwrite input columns of the same name.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        lines = Lines.of(texts)
        probabilities = model.marginals(
            _add_context_features(_line_features(lines), lines.offsets), lines.offsets
        )
        return make_struct_array(
            line_scores=pa.ListArray.from_arrays(
                lines.offsets.astype(np.int32), probabilities
            ),
            score=_document_scores(
                probabilities, pc.utf8_length(lines.texts).to_numpy(), lines.offsets
            ),
        )

    scored = with_struct_fields(
        documents,
        text_udf(score_batch, "line_scores array<double>, score double")(
            sanitize_text()
        ),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
