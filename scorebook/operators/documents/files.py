"""Key extraction, validation and deduplication for landed match files, given as (drop_no, file_name, doc) rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count_if,
    desc_nulls_last,
    inline,
    is_valid_utf8,
    lag,
    lit,
    make_valid_utf8,
    regexp_extract,
    sha2,
    struct,
    when,
)

from scorebook.distributed.joins import first_per_group
from scorebook.distributed.ordering import cumulative_window
from scorebook.functions.json_text import is_json_object, is_json_value
from scorebook.schemas import RAW_STORE_SCHEMA
from scorebook.sources.match_files import MATCH_FILE_SUFFIX

GOOD, IGNORED = "good", "ignored"
MATCH_FILE_NAME = r"\A([0-9]{1,18})\.json\z"


def doc_sha256_column() -> Column:
    return sha2("doc", 256).alias("doc_sha256")


def match_id_from_filename(files: DataFrame) -> DataFrame:
    """Add ``match_id`` parsed from the file name, ignoring any ID inside the document."""
    return files.withColumn(
        "match_id", regexp_extract("file_name", MATCH_FILE_NAME, 1).try_cast("long")
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add ``match_id`` and ``status``, which is 'good' or the reason for the first failed validation check."""
    doc = col("doc")
    status = (
        when(~col("file_name").endswith(MATCH_FILE_SUFFIX), IGNORED)
        .when(col("match_id").isNull(), "bad_name")
        .when(~is_valid_utf8(doc), "bad_json")
        .when(is_json_object(doc), GOOD)
        .when(is_json_value(doc), "not_object")
        .otherwise("bad_json")
    )
    return match_id_from_filename(files).withColumn("status", status)


def select_valid_files(validated_files: DataFrame) -> DataFrame:
    return validated_files.filter(col("status") == GOOD).select(*RAW_STORE_SCHEMA.names)


def select_rejected_files(validated_files: DataFrame) -> DataFrame:
    """Return match files that failed validation, with their content and the reason. Other file types are excluded."""
    rejected = validated_files.filter(~col("status").isin(GOOD, IGNORED))
    return rejected.select(
        "drop_no",
        "file_name",
        "match_id",
        col("status").alias("reason"),
        make_valid_utf8("doc").alias("doc"),
    )


def get_latest_documents(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Deduplicate to one whole document per match, keeping the highest ``drop_no``, then the greatest ``file_name``.

    The result is independent of arrival order, so a late-arriving file from an older drop never overwrites a newer one.
    A file reloaded with the same drop number and name replaces the existing version.
    """
    candidates = incoming.withColumn("_new", lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    latest_first = [desc_nulls_last(name) for name in ("drop_no", "file_name", "_new")]
    return first_per_group(candidates, ["match_id"], latest_first).drop("_new")


def upsert_raw(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming documents by ``match_id`` using ``get_latest_documents``, leaving other matches unchanged."""
    incoming_ids = incoming.select("match_id")
    matched, unmatched = (
        existing.join(incoming_ids, "match_id", how)
        for how in ("left_semi", "left_anti")
    )
    return get_latest_documents(matched, incoming).unionByName(
        unmatched, allowMissingColumns=True
    )


def describe_documents(raw_store: DataFrame) -> DataFrame:
    """Return the source drop, file name and SHA-256 content hash of each stored document."""
    return raw_store.select("match_id", "drop_no", "file_name", doc_sha256_column())


def ingest_summary(
    existing: DataFrame, validated_files: DataFrame, unaffected_count: int = 0
) -> DataFrame:
    """Compute ingestion metrics per drop, as if the drops were loaded in order on top of ``existing``.

    All drops are evaluated in one pass over content hashes; no document text is shuffled. ``unaffected_count``
    is the number of stored documents omitted from ``existing`` because no incoming file refers to them.
    """
    is_valid = col("status") == GOOD
    versions = validated_files.select(
        "drop_no",
        inline(
            array(
                struct(
                    "status",
                    "match_id",
                    struct("file_name", doc_sha256_column()).alias("version"),
                )
            )
        ),
    )
    per_match_and_drop = versions.groupBy(
        when(is_valid, col("match_id")).alias("match_id"), "drop_no"
    ).agg(
        count_if(col("status") != IGNORED).alias("files"),
        F.max("version")["doc_sha256"].alias("doc_sha256"),
    )
    history = per_match_and_drop.unionByName(
        existing.select("match_id", doc_sha256_column()), allowMissingColumns=True
    )
    lagged_hash = lag("doc_sha256").over(
        Window.partitionBy("match_id").orderBy(asc_nulls_first("drop_no"))
    )
    is_loaded = col("match_id").isNotNull()
    previous_hash = col("earlier")
    per_drop = (
        history.withColumn("earlier", lagged_hash)
        .groupBy("drop_no")
        .agg(
            F.sum("files").alias("files_found"),
            F.sum(when(is_loaded, 0).otherwise(col("files"))).alias("rejected"),
            count_if(is_loaded & previous_hash.isNull()).alias("inserted"),
            count_if(is_loaded & previous_hash.isNotNull()).alias("matched"),
            count_if(is_loaded & (previous_hash != col("doc_sha256"))).alias(
                "modified"
            ),
        )
    )
    # The row with a null drop_no represents the initial store. This unpartitioned window has only one row per drop.
    total_inserted = F.sum("inserted").over(
        cumulative_window(Window.orderBy(asc_nulls_first("drop_no")))
    )
    return per_drop.withColumn("store_total", total_inserted + unaffected_count).filter(
        col("drop_no").isNotNull()
    )
