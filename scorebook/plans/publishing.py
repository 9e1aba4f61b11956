"""Publish reports as SQL views and dashboard exports, and write a sample warehouse for dashboard design."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from scorebook.distributed.concurrency import run_concurrently
from scorebook.distributed.joins import union_all
from scorebook.operators.dashboard.previews import sample_matches
from scorebook.operators.reports.catalog import REPORT_VIEWS, build_report
from scorebook.schemas import DELIVERIES_SCHEMA, DELIVERY_TABLE, MATCH_TABLE
from scorebook.sources.file_formats import read_files, write_files
from scorebook.sources.storage import Location
from scorebook.sources.store import Store, Snapshot


def build_reports(
    matches: DataFrame, deliveries: DataFrame, seasons: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Build all sixteen reports as lazily evaluated DataFrames, keyed by view name."""
    return {
        view_name: build_report(view_name, matches, deliveries, seasons)
        for view_name in REPORT_VIEWS
    }


def register_views(
    matches: DataFrame, deliveries: DataFrame, seasons: Sequence[str] | None = None
) -> list[str]:
    """Create or replace the sixteen ``vw_`` temporary views. They store no data and are recomputed on each read."""
    reports = build_reports(matches, deliveries, seasons)
    for name, report in reports.items():
        report.createOrReplaceTempView(name)
    return list(reports)


def describe_views(spark: SparkSession, view_names: Iterable[str]) -> DataFrame:
    """Return the row count and column names of each view, read through the catalog."""
    views = {name: spark.table(name) for name in view_names}
    return union_all(
        view_df.agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            lit(",".join(view_df.columns)).alias("column_names"),
        )
        for name, view_df in views.items()
    )


def export_reports(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    output_dir: str,
    file_format: str,
) -> dict[str, DataFrame]:
    """Export each report to ``output_dir/<format>/<name>``, replacing any previous export, and read it back.

    All reports are written to a staging directory first, so a failure while computing one leaves the previous export
    intact. Each directory is then renamed into place. As with all data Scorebook publishes, replaced directories are
    not deleted: they are archived under ``output_dir/_superseded``, which readers ignore.
    """
    root = Location(spark, output_dir)
    run_id = uuid.uuid4().hex
    staging_dir = root / f"_staging-{run_id}"
    archive_dir = root / f"_superseded/{file_format}-{run_id}"
    try:
        write_tasks = [
            partial(write_files, report, str(staging_dir / name), file_format)
            for name, report in reports.items()
        ]
        run_concurrently(spark, write_tasks)
        (root / file_format).make_folder()
        for name in reports:
            if (report_dir := root / file_format / name).exists():
                archive_dir.make_folder()
                report_dir.move_to(archive_dir / name)
            (staging_dir / name).move_to(report_dir)
    finally:
        staging_dir.remove()
    return {
        name: read_files(
            spark, [str(root / file_format / name)], report.schema, file_format
        )
        for name, report in reports.items()
    }


def describe_export(
    exported_reports: Mapping[str, DataFrame], file_format: str
) -> DataFrame:
    """Count the rows and null cells in each exported report's files."""
    return union_all(
        report.agg(
            lit(name).alias("view_name"),
            lit(file_format).alias("file_format"),
            count("*").alias("row_count"),
            (count("*") * len(report.columns) - sum(map(count, report.columns))).alias(
                "null_cells"
            ),
        )
        for name, report in exported_reports.items()
    )


def write_sample(
    matches: DataFrame,
    deliveries: DataFrame,
    target_store: Store,
    one_in: int = 10,
    seed: int = 0,
) -> Snapshot:
    """Publish a sample warehouse: a weighted sample of matches, stratified by season, with all their deliveries."""
    draft = target_store.draft()
    sampled_matches = draft.replace(MATCH_TABLE, sample_matches(matches, one_in, seed))
    draft.replace(
        DELIVERY_TABLE,
        deliveries.join(sampled_matches, "match_id", "left_semi").select(
            *DELIVERIES_SCHEMA.names
        ),
    )
    return draft.publish(one_in=one_in, seed=seed)
