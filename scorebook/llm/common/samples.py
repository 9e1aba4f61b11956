"""Size-limited training samples. Sampling is hash-based, so results do not depend on partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from scorebook.distributed.joins import join_skewed, first_per_group
from scorebook.llm.common.columns import sanitize_text


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return (doc_id, text, good) for up to ``max_documents`` documents whose ``label_col`` is 1 (good) or 0.

    Other label values and ids with conflicting labels are dropped. Duplicate ids keep the text that sorts first.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("share"))
        .filter(col("share").isin(0, 1))
    )
    matched_labels = consistent_labels.join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    sample = documents.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return first_per_group(sample, ["doc_id"], ["text"]).select(
        "doc_id", "text", (col("share") == 1).alias("good")
    )


def balanced_sample(df: DataFrame, max_documents: int) -> DataFrame:
    """Sample up to ``max_documents`` distinct (label, text) rows, roughly balanced across labels.

    The added ``ticket`` column is a uniform hash of the row. Scaling it by the label's row count estimates the row's
    rank within its label without a per-label sort.
    """
    hashed = df.withColumn("ticket", xxhash64("label", "text"))
    keys = hashed.select("label", "ticket").distinct()
    approx_rank = (col("ticket") / 2.0**64 + 0.5) * col("count")
    sampled = (
        join_skewed(keys, keys.groupBy("label").count(), "label")
        .orderBy(approx_rank, "ticket")
        .limit(max_documents)
    )
    return hashed.join(broadcast(sampled.select("ticket")), "ticket").distinct()
