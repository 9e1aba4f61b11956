"""Corpus preprocessing pipeline: quality filtering, near and substring deduplication, decontamination, tokenization.

Each stage takes a session, the previous stage's output, and the directory containing the ``labels`` and ``benchmark``
tables. All stages except the last return only the document schema columns. Empty input produces empty output at every
stage, texts are processed without truncation, and ``lang``, ``source`` and ``n_chars`` are nullable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from scorebook.llm.byte_bpe import ByteBpe
from scorebook.llm.decontamination import flag_contamination
from scorebook.llm.line_quality import score_quality, train_line_model
from scorebook.llm.queries import (
    BYTE_RANKS,
    read_corpus,
    read_table,
    token_digests,
    tokenizer_path,
    training_labels,
)
from scorebook.llm.repeated_phrases import remove_repeated_phrases
from scorebook.llm.simhash import drop_near_duplicates
from scorebook.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the line classifier rejects, including null and empty texts. Duplicates get the same result."""
    scored = score_quality(docs, train_line_model(docs, training_labels(spark, sf_dir)))
    return scored.filter(col("predicted") == 1).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the smallest id (nulls last). Texts without words form one group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, radius=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller id, and update ``n_chars``.

    No rows are dropped, even if no words remain. Rows with nothing removed (e.g. a null text or id) are unchanged.
    """
    has_removals = col("n_removed") > 0
    updated_columns = {
        "text": when(has_removals, col("kept_text")).otherwise(col("text")),
        "n_chars": when(has_removals, length("kept_text")).otherwise(col("n_chars")),
    }
    return (
        remove_repeated_phrases(docs, window_words=13)
        .withColumns(updated_columns)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicates get the same result."""
    flagged = flag_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return byte-level BPE ``ids`` with digests of the ids and decoded text. Null or empty texts have no tokens."""
    encoded = ByteBpe(spark, tokenizer_path(BYTE_RANKS)).encode_and_decode(docs)
    return encoded.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the checkpoint directory."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
