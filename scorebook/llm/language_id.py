"""Language identification from TF-IDF character n-grams, with calibrated confidence."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, greatest, lit, pmod, size, xxhash64

from scorebook.llm.common.batches import (
    columns_to_numpy,
    ship_library,
    make_struct_array,
    text_udf,
)
from scorebook.llm.common.columns import (
    sanitize_text,
    with_struct_fields,
    extract_words,
)
from scorebook.llm.common.samples import balanced_sample
from scorebook.llm.common.words import code_points, unicode_categories
from scorebook.llm.softmax import Ftrl, SparseVector, fit_temperature, log_softmax

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SNIPPET_WORDS = 12
_CALIBRATION_DIVISOR = 5


@cache
def _build_letter_mask() -> np.ndarray:
    """Return a mask of the code points that are letters or combining marks."""
    return np.isin(unicode_categories().astype("U1"), ["L", "M"])


def _ngram_counts(text: str) -> SparseVector:
    """Count character n-grams by hash bucket, after lowercasing and collapsing runs of non-letters to one space."""
    characters = code_points(f" {text.lower()} ")
    is_letter = _build_letter_mask().take(characters)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = True
    characters = np.where(is_letter, characters, ord(" ")).compress(keep_mask)
    hashes = [characters * _HASH_MULTIPLIER]
    for shift in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ prefix_hashes >> 15 ^ characters[shift:])
            * _HASH_MULTIPLIER
        )
    return np.unique(np.concatenate(hashes) >> (32 - BUCKET_BITS), return_counts=True)


def _tf_idf(text: str, idf: np.ndarray) -> SparseVector:
    buckets, counts = _ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets, values / np.linalg.norm(values)


@dataclass(frozen=True)
class LanguageModel:
    """Softmax language classifier over hashed character n-grams.

    ``rarity`` holds each bucket's IDF. ``rows`` maps buckets to rows of ``weights``; zero-weight buckets share row 0.
    """

    languages: tuple[str, ...]
    rarity: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        buckets, values = _tf_idf(text, self.rarity)
        logits = values.astype(np.float64) @ self.weights.take(
            self.rows.take(buckets), axis=0
        )
        return self.languages[logits.argmax()], float(
            np.exp(log_softmax(logits / self.temperature).max())
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-bucket document frequencies for one partition. An extra sentinel bucket holds the document count."""
    doc_freqs = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        doc_freqs[BUCKETS] += len(batch)
        for text in batch["text"]:
            doc_freqs[_ngram_counts(text.as_py())[0]] += 1
    yield pa.record_batch(
        {"bucket": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
    )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    ship_library(texts.sparkSession)
    partial_counts = texts.mapInArrow(
        _count_document_frequencies, "bucket long, holders long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.bincount(*columns_to_numpy(totals, "bucket", "holders"), BUCKETS + 1)
    return (1 + np.log((1 + doc_freqs[BUCKETS]) / (1 + doc_freqs[:BUCKETS]))).astype(
        np.float32
    )


def _vectorise_sample(sample: DataFrame, idf: np.ndarray) -> pa.Table:
    """Collect the sample in pseudorandom order, with TF-IDF vectors for each ``whole`` text and a short ``snippet``."""

    def vectorise(texts: pa.Array) -> pa.StructArray:
        buckets, values = zip(*[_tf_idf(text, idf) for text in texts.to_pylist()])
        return make_struct_array(
            buckets=pa.array(buckets).cast(pa.list_(pa.int32())),
            values=pa.array(values),
        )

    vectorise_udf = text_udf(vectorise, "buckets array<int>, values array<float>")
    words = extract_words(col("text"))
    row_hash = col("ticket")
    start = pmod(F.hash(row_hash), greatest(size(words), lit(1))) + 1
    snippet = array_join(
        F.slice(words, start, pmod(row_hash, lit(_SNIPPET_WORDS)).cast("int") + 1), " "
    )
    new_columns = {
        "turn": xxhash64(row_hash),
        "whole": vectorise_udf("text"),
        "snippet": vectorise_udf(snippet),
    }
    return (
        sample.withColumns(new_columns)
        .select("label", *new_columns)
        .toArrow()
        .sort_by("turn")
    )


def _sparse_vectors(column: pa.ChunkedArray) -> list[SparseVector]:
    return [
        (vector["buckets"].values.to_numpy(), vector["values"].values.to_numpy())
        for vector in column
    ]


def train_language_model(
    documents: DataFrame,
    label_col: str = "lang",
    max_documents: int = 5000,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier on the labels in ``label_col``. Rows with a null label or no letters are ignored.

    Document frequencies are computed over all remaining rows. The weights are fitted on a language-balanced sample of
    up to ``max_documents`` distinct texts, augmented with a snippet of each so the model also handles short texts.
    A fifth of each language's sample is held out to calibrate the temperature.
    """
    labelled = documents.select(
        col(label_col).cast("string").alias("label"), sanitize_text().alias("text")
    )
    labelled = labelled.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    idf = _inverse_document_frequencies(labelled.select("text"))
    sample = _vectorise_sample(balanced_sample(labelled, max_documents), idf)
    languages, labels = np.unique(np.asarray(sample["label"]), return_inverse=True)
    doc_vectors = _sparse_vectors(sample["whole"])
    snippet_vectors = _sparse_vectors(sample["snippet"])

    is_holdout = np.zeros(len(labels), bool)
    for language_id in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == language_id)[
                _CALIBRATION_DIVISOR - 1 :: _CALIBRATION_DIVISOR
            ]
        ] = True
    examples = [
        vector
        for row in np.flatnonzero(~is_holdout)
        for vector in (doc_vectors[row], snippet_vectors[row])
    ]
    weights = learner.fit(
        examples, np.repeat(labels[~is_holdout], 2), (BUCKETS, len(languages))
    )
    logits = np.array(
        [
            doc_vectors[row][1] @ weights[doc_vectors[row][0]]
            for row in np.flatnonzero(is_holdout)
        ]
    )
    temperature = fit_temperature(
        logits.reshape(is_holdout.sum(), len(languages)), labels[is_holdout]
    )

    nonzero = weights.any(axis=1)
    compact_weights = np.vstack(
        [np.zeros((1, len(languages)), np.float32), weights[nonzero]]
    )
    return LanguageModel(
        tuple(languages),
        idf,
        np.cumsum(nonzero, dtype=np.int32) * nonzero,
        compact_weights,
        temperature,
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its probability.

    The model is broadcast and has at most ``BUCKETS`` weights per language. Texts that are null or have no letters get
    ``und`` with score 0, as do all texts if the model was trained on empty data. Ties are broken alphabetically. Only
    the text is read, so ids may be null or duplicated. Empty input yields an empty DataFrame, and existing columns with
    the same name as an output column are overwritten.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.StructArray:
        languages, scores = zip(*map(model_bc.value.predict, texts.to_pylist()))
        return make_struct_array(lang_pred=pa.array(languages), score=pa.array(scores))

    return with_struct_fields(
        documents, text_udf(predict, "lang_pred string, score double")(sanitize_text())
    )
