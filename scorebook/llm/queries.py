"""Queries that run each text operator on a directory of tables with its production settings.

For operators that produce text or files, the query returns their sizes and digests. Tokenizer files are loaded from
the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from scorebook.distributed.sizing import repartition_if_small
from scorebook.llm.byte_bpe import ByteBpe
from scorebook.llm.common.columns import extract_words
from scorebook.llm.decontamination import flag_contamination
from scorebook.llm.language_id import identify_language, train_language_model
from scorebook.llm.line_quality import score_quality, train_line_model
from scorebook.llm.quality_rules import COUNTS, apply_quality_rules, learn_quality_rules
from scorebook.llm.repeated_bytes import remove_repeated_bytes
from scorebook.llm.repeated_phrases import remove_repeated_phrases
from scorebook.llm.simhash import near_duplicate_groups
from scorebook.llm.token_shards import read_documents, write_token_shards
from scorebook.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table
from scorebook.sources.scratch import new_scratch_path

URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows assigned to ``fold`` by the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels for the quality classifier, holding out 20% for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` (in decimal) and the ``decoded`` bytes."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each crawled page is allowed or blocked, by a matching rule or through a blocked alias."""
    evaluated = filter_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return evaluated.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed and learned quality rules."""
    documents = read_corpus(spark, data_dir)
    evaluated = apply_quality_rules(
        documents, learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    )
    return evaluated.select("doc_id", *COUNTS, "base_failed", "kept", "rejected_by")


def token_shard_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write grammar-compressed token shards and return each document's position and a checksum of the ids read back."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    write_token_shards(
        read_corpus(spark, data_dir),
        output_dir,
        tokenizer_file,
        END_OF_DOCUMENT,
        by_word=True,
    )
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_phrase_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word passages across documents and return word counts and a digest of each one's remaining words."""
    digest = sha2(array_join(extract_words(col("kept_text")), " "), 256)
    deduplicated = remove_repeated_phrases(
        read_corpus(spark, data_dir), window_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report how much of each item they reproduce."""
    flagged = flag_contamination(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", size("leaks").cast("long").alias("n_leaks"), "leaks"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the documents held out."""
    documents = read_corpus(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_language(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and decoded bytes."""
    encoded = ByteBpe(spark, tokenizer_path(BYTE_RANKS)).encode_and_decode(
        read_corpus(spark, data_dir)
    )
    return encoded.select("doc_id", *token_digests())


def repeated_byte_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of its remaining bytes."""
    deduplicated = remove_repeated_bytes(read_corpus(spark, data_dir), min_bytes=100)
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a line model trained with 20% of the labels held out."""
    documents = read_corpus(spark, data_dir)
    scored = score_quality(
        documents, train_line_model(documents, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )
