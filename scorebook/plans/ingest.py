"""Ingest landed match files into the raw store.

The store keeps every match's document byte for byte, so the warehouse can be rebuilt from it at any time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from scorebook.distributed.concurrency import run_concurrently
from scorebook.distributed.joins import union_all
from scorebook.operators.documents import files as match_files
from scorebook.schemas import RAW_STORE_SCHEMA, RAW_TABLE
from scorebook.sources.match_files import read_match_files
from scorebook.sources.scratch import materialize
from scorebook.sources.store import (
    Draft,
    RewrittenRows,
    Store,
    Snapshot,
    distinct_match_ids,
)

REJECTED_FILES_TABLE = "rejected_files"
INGEST_LOG_TABLE = "ingest_log"


def init_raw_store(store: Store, path: str) -> Store:
    """Initialize a raw store by registering an existing Parquet table of (match_id, doc) in place."""
    draft = store.draft()
    draft.adopt(RAW_TABLE, path, RAW_STORE_SCHEMA)
    draft.publish()
    return store


def quarantine_files(draft: Draft, validation_results: DataFrame) -> None:
    """Append rejected files to the quarantine table, skipping any already recorded by an earlier load."""
    rejected_files = match_files.select_rejected_files(
        validation_results
    ).dropDuplicates(["drop_no", "file_name"])
    draft.create(REJECTED_FILES_TABLE, rejected_files.schema)
    already_quarantined = draft.read_keys(
        REJECTED_FILES_TABLE, rejected_files.select("file_name").distinct()
    )
    draft.append(
        REJECTED_FILES_TABLE,
        rejected_files.join(already_quarantined, ["drop_no", "file_name"], "left_anti"),
        key="file_name",
    )


def validate_and_quarantine(store: Store, files: DataFrame) -> DataFrame:
    """Validate files without loading them, quarantine the rejected ones, and return all validation results."""
    validation_results = match_files.validate_files(files)
    validation_results = materialize(
        validation_results.withColumn(
            "doc", when(col("status") != match_files.GOOD, col("doc"))
        )
    )
    draft = store.draft()
    quarantine_files(draft, validation_results)
    draft.publish()
    return validation_results.drop("doc")


def load_validated_files(draft: Draft, validation_results: DataFrame) -> RewrittenRows:
    """Upsert the valid files into the raw table and quarantine the rejected ones."""
    valid_files = match_files.select_valid_files(validation_results)
    match_ids = distinct_match_ids(valid_files)
    draft.create(RAW_TABLE, RAW_STORE_SCHEMA)
    upsert_result, _ = run_concurrently(
        draft.store.spark,
        [
            lambda: draft.rewrite_keys(
                RAW_TABLE,
                match_ids,
                lambda existing_docs: match_files.get_latest_documents(
                    existing_docs, valid_files
                ),
            ),
            lambda: quarantine_files(draft, validation_results),
        ],
    )
    return upsert_result


def ingest_drops(store: Store, folders: Mapping[int, str]) -> DataFrame:
    """Ingest folders of match files, keyed by drop number, and return a summary of each drop's changes.

    Equivalent to loading the drops sequentially in ascending order, but the store is rewritten only once.
    Raises ``NoMatchFilesError``, before anything is written, if a folder has no match files.
    """
    validation_results = materialize(
        match_files.validate_files(read_match_files(store.spark, folders))
    )
    draft = store.draft()
    upsert_result = load_validated_files(draft, validation_results)
    unaffected_count = (
        draft.read(RAW_TABLE)
        .join(
            match_files.select_valid_files(validation_results), "match_id", "left_anti"
        )
        .count()
    )
    summary = draft.append(
        INGEST_LOG_TABLE,
        match_files.ingest_summary(
            upsert_result.before, validation_results, unaffected_count
        ),
    )
    draft.publish()
    return summary


def get_last_drop_no(snapshot: Snapshot) -> int:
    """Return the highest drop number in the raw and quarantine tables, or 0 if there is none."""
    drop_no_dfs = [
        snapshot.read(name).select("drop_no")
        for name in (RAW_TABLE, REJECTED_FILES_TABLE)
        if name in snapshot.tables
    ]
    return (
        (union_all(drop_no_dfs).agg(F.max("drop_no")).first()[0] or 0)
        if drop_no_dfs
        else 0
    )


def ingest_folders(store: Store, folders: Sequence[str]) -> DataFrame:
    """Ingest folders of match files, assigning them the next drop numbers in the order given."""
    return ingest_drops(
        store, dict(enumerate(folders, start=get_last_drop_no(store.version()) + 1))
    )
