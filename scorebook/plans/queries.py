"""Batch job entry points. Each loads a directory of input tables into new stores and reads back the result."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorebook.distributed.joins import union_all
from scorebook.operators.documents.queries import load_cleaning_rules
from scorebook.plans import (
    corrections,
    ingest,
    lineups,
    named_database,
    publishing,
    rebuild,
    star_schema,
)
from scorebook.plans import warehouse as warehouses
from scorebook.schemas import RAW_TABLE, WAREHOUSE_SCHEMAS
from scorebook.sources.scratch import new_scratch_path
from scorebook.sources.store import Store, create_scratch_store
from scorebook.sources.tables import Tables


def _init_scratch_warehouse(tables: Tables) -> Store:
    warehouse = create_scratch_store(tables.spark, "warehouse")
    warehouses.init_warehouse_from_parquet(
        warehouse, {name: tables.path(name) for name in WAREHOUSE_SCHEMAS}
    )
    return warehouse


def _init_scratch_raw_store(tables: Tables) -> Store:
    return ingest.init_raw_store(
        create_scratch_store(tables.spark, "raw"), tables.path(RAW_TABLE)
    )


def _init_named_warehouse(tables: Tables) -> tuple[Store, str]:
    warehouse = create_scratch_store(tables.spark, "warehouse")
    database = f"scorebook_{uuid.uuid4().hex}"
    warehouses.load_warehouse(warehouse, *tables.warehouse)
    named_database.publish_named_tables(warehouse, database)
    return warehouse, database


def _inspect_in_new_session(
    spark: SparkSession,
    look: Callable[[SparkSession, str], DataFrame],
    database: str,
    moment: str,
) -> DataFrame:
    """Eagerly collect a small database summary from a new session that shares only the catalog and storage."""
    client = spark.newSession()
    client.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    summary = look(client, database).toArrow()
    return spark.createDataFrame(summary).select(lit(moment).alias("moment"), "*")


def split_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid files and return the match ID and status of every landed file."""
    validated_files = ingest.validate_and_quarantine(
        create_scratch_store(spark, "raw"), Tables(spark, data_dir).match_files
    )
    return validated_files.select("drop_no", "file_name", "match_id", "status")


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse and return both tables' counts before and after. The earlier snapshot stays readable."""
    warehouse = _init_scratch_warehouse(Tables(spark, data_dir))
    snapshots = [warehouse.version(), warehouses.reset_warehouse(warehouse)]
    return union_all(
        warehouses.load_audit(snapshot).select(
            lit(snapshot.number).alias("version"), "*"
        )
        for snapshot in snapshots
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse from the flat tables and return the stored delivery count and total runs per match."""
    snapshot = warehouses.load_warehouse(
        create_scratch_store(spark, "warehouse"), *Tables(spark, data_dir).warehouse
    )
    return warehouses.summarise_published_matches(snapshot, "full").select(
        "match_id", "has_match", "delivery_count", "total_runs"
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and distinct match count of both warehouse tables."""
    return warehouses.load_audit(
        _init_scratch_warehouse(Tables(spark, data_dir)).version()
    )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from the raw documents and return each match with a summary of its stored deliveries."""
    tables = Tables(spark, data_dir)
    raw_store = _init_scratch_raw_store(tables)
    snapshot = rebuild.rebuild_warehouse(
        raw_store, create_scratch_store(spark, "warehouse"), load_cleaning_rules(tables)
    )
    match_cols = ("match_id", "season", "team1", "team2", "winner", "city")
    delivery_stat_cols = (
        "delivery_count",
        "total_runs",
        "wickets",
        "first_delivery_id",
        "last_delivery_id",
    )
    return warehouses.summarise_published_matches(snapshot).select(
        *match_cols, *delivery_stat_cols
    )


def merge_corrected_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw documents into the flat tables and return each match's action: inserted, replaced or kept."""
    tables = Tables(spark, data_dir)
    warehouse = create_scratch_store(spark, "warehouse")
    warehouses.load_warehouse(warehouse, *tables.warehouse)
    actions = corrections.merge_corrected_matches(
        warehouse, tables.raw_matches, load_cleaning_rules(tables)
    )
    match_summary = (
        warehouses.summarise_published_matches(warehouse.version())
        .join(actions, "match_id", "left")
        .fillna({"action": "kept"})
    )
    return match_summary.select(
        "match_id", "action", "season", "winner", "delivery_count", "total_runs"
    )


def delete_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the removal requests and return every match ID remaining in either table."""
    tables = Tables(spark, data_dir)
    snapshot = warehouses.delete_matches(
        _init_scratch_warehouse(tables), tables.match_removals
    )
    return warehouses.summarise_published_matches(snapshot, "full").select(
        "match_id", "has_match", "delivery_count"
    )


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the sixteen report views and return the row count and column names of each."""
    return publishing.describe_views(
        spark, publishing.register_views(*Tables(spark, data_dir).warehouse)
    )


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the catalog tables' columns from a new session after a load and again after a rebuild."""
    tables = Tables(spark, data_dir)
    warehouse, database = _init_named_warehouse(tables)
    initial_profile = _inspect_in_new_session(
        spark, named_database.profile_tables, database, "loaded"
    )
    rebuild.rebuild_warehouse(
        _init_scratch_raw_store(tables), warehouse, load_cleaning_rules(tables)
    )
    return initial_profile.union(
        _inspect_in_new_session(
            spark, named_database.profile_tables, database, "rebuilt"
        )
    )


def lasting_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persistent views' control totals, read from a new session after a load, a merge and a delete."""
    tables = Tables(spark, data_dir)
    warehouse, database = _init_named_warehouse(tables)
    steps = {
        "loaded": lambda: named_database.publish_persistent_views(spark, database),
        "merged": lambda: corrections.merge_corrected_matches(
            warehouse, tables.raw_matches, load_cleaning_rules(tables)
        ),
        "deleted": lambda: warehouses.delete_matches(warehouse, tables.match_removals),
    }
    step_totals = []
    for step_name, run_step in steps.items():
        run_step()
        step_totals.append(
            _inspect_in_new_session(
                spark, named_database.view_totals, database, step_name
            )
        )
    return union_all(step_totals)


def backfill_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill lineups in a rebuilt warehouse and return each match's players and whether they batted or bowled."""
    tables = Tables(spark, data_dir)
    raw_store = _init_scratch_raw_store(tables)
    warehouse = create_scratch_store(spark, "warehouse")
    rebuild.rebuild_warehouse(raw_store, warehouse, load_cleaning_rules(tables))
    return lineups.backfill_lineups(raw_store, warehouse, tables.team_aliases).read(
        lineups.LINEUP_TABLE
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard star schema and return its delivery fact table, with ground, team and player keys."""
    snapshot = star_schema.build_star_schema(
        *Tables(spark, data_dir).warehouse, create_scratch_store(spark, "star")
    )
    return snapshot.read(star_schema.FACT_TABLE)


def export_dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each report to Parquet, convert that to CSV, and return the row and null cell counts of both."""
    reports = publishing.build_reports(*Tables(spark, data_dir).warehouse)
    output_dir = new_scratch_path(spark, "export")
    parquet_reports = publishing.export_reports(spark, reports, output_dir, "parquet")
    csv_reports = publishing.export_reports(spark, parquet_reports, output_dir, "csv")
    return publishing.describe_export(parquet_reports, "parquet").union(
        publishing.describe_export(csv_reports, "csv")
    )


def sample_matches(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Write and summarise a reproducible 10% sample of each season's matches, with all their deliveries."""
    sample = publishing.write_sample(
        *Tables(spark, data_dir).warehouse,
        create_scratch_store(spark, "sample"),
        seed=seed,
    )
    return warehouses.summarise_published_matches(sample).select(
        "match_id", "season", "delivery_count", "weight"
    )
