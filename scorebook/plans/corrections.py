"""Incrementally upsert new and corrected match documents into a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from scorebook.distributed.concurrency import run_concurrently
from scorebook.operators.documents import loading
from scorebook.operators.documents.rules import CleaningRules
from scorebook.plans.rebuild import REJECTED_DOCUMENTS_TABLE
from scorebook.schemas import DELIVERY_TABLE, MATCH_TABLE
from scorebook.sources.scratch import materialize
from scorebook.sources.store import Store, distinct_match_ids


def merge_corrected_matches(
    warehouse: Store, raw_docs: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Upsert the entire match for each valid (match_id, doc) row, and publish matches and deliveries together.

    New delivery ids continue from the current maximum, and all other rows keep their ids. Rejected documents are
    quarantined without being applied. Returns the ``action`` for each upserted match: 'inserted' or 'replaced'.
    """
    draft = warehouse.draft()
    existing_matches = draft.base.read(MATCH_TABLE).select(
        "match_id", lit("replaced").alias("action")
    )
    parsed_docs = materialize(loading.parse_for_load(raw_docs, rules))
    validation_results = materialize(
        loading.validate_documents(parsed_docs, rules, enforce_limits=False)
    )
    matches = loading.select_match_rows(validation_results)
    match_ids = distinct_match_ids(matches)

    def merge_deliveries() -> None:
        max_delivery_id = (
            draft.read(DELIVERY_TABLE).agg(F.max("delivery_id")).first()[0] or 0
        )
        offsets = materialize(
            loading.compute_delivery_offsets(validation_results, max_delivery_id)
        )
        draft.replace_keys(
            DELIVERY_TABLE, match_ids, loading.build_delivery_rows(parsed_docs, offsets)
        )

    run_concurrently(
        warehouse.spark,
        [
            merge_deliveries,
            lambda: draft.replace_keys(MATCH_TABLE, match_ids, matches),
            lambda: draft.replace_keys(
                REJECTED_DOCUMENTS_TABLE,
                distinct_match_ids(validation_results),
                loading.build_quarantine_rows(parsed_docs, validation_results),
            ),
        ],
    )
    draft.publish()
    return match_ids.join(existing_matches, "match_id", "left").fillna(
        {"action": "inserted"}
    )
