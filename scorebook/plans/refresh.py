"""End-to-end pipeline from landed files through the raw store and warehouse to the report views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorebook.operators.documents.rules import CleaningRules
from scorebook.plans.ingest import ingest_folders
from scorebook.plans.publishing import register_views
from scorebook.plans.rebuild import REJECTED_DOCUMENTS_TABLE, rebuild_warehouse
from scorebook.plans.warehouse import load_audit, read_warehouse
from scorebook.schemas import RAW_TABLE, WAREHOUSE_SCHEMAS
from scorebook.sources.store import Store


def run_refresh_pipeline(
    raw_store: Store,
    warehouse: Store,
    rules: CleaningRules,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Ingest the folders in order, rebuild the warehouse and register the views; return every table's row count.

    If no folders are given, skip ingestion and rebuild from the existing raw store.
    """
    if folders:
        ingest_folders(raw_store, folders)
    snapshot = rebuild_warehouse(raw_store, warehouse, rules)
    register_views(*read_warehouse(snapshot))
    return load_audit(raw_store.version(), (RAW_TABLE,)).union(
        load_audit(snapshot, (*WAREHOUSE_SCHEMAS, REJECTED_DOCUMENTS_TABLE))
    )
