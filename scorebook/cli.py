"""Command-line interface with one subcommand per job."""

import argparse
import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorebook import schemas
from scorebook.operators.dashboard.slicers import slice_seasons
from scorebook.operators.documents.rules import CleaningRules
from scorebook.operators.quality.integrity import IntegrityError, check_integrity
from scorebook.plans import (
    corrections,
    database_load,
    ingest,
    lineups,
    named_database,
    publishing,
    refresh,
    star_schema,
    warehouse,
)
from scorebook.query_index import discover_queries
from scorebook.session import build_session
from scorebook.sources.catalog import quote_identifier
from scorebook.sources.file_formats import FILE_FORMATS, write_files
from scorebook.sources.match_files import NoMatchFilesError
from scorebook.sources.sql_database import open_database
from scorebook.sources.store import ConcurrentWriteError, MissingTableError, Store
from scorebook.streaming import ball_feed, match_files, runner

PREVIEW_ROWS = 40

# Read database credentials from environment variables so they never appear on the command line.
LOGIN_VARIABLES = {"user": "SCOREBOOK_DB_USER", "password": "SCOREBOOK_DB_PASSWORD"}

FILE_STREAMS = {
    "ingest-files": match_files.ingest_files,
    "season-trends": match_files.season_trends,
}
FEED_STREAMS = {
    "current-balls": ball_feed.current_balls,
    "scoreboard": ball_feed.live_scoreboard,
    "scoring-windows": ball_feed.scoring_windows,
    "play-sessions": ball_feed.play_sessions,
    "correction-log": ball_feed.correction_log,
}


def _load_cleaning_rules(
    spark: SparkSession, args: argparse.Namespace
) -> CleaningRules:
    defaults = CleaningRules.defaults(spark)
    return CleaningRules(
        (
            spark.read.parquet(args.team_aliases)
            if args.team_aliases
            else defaults.team_aliases
        ),
        spark.read.parquet(args.city_rules) if args.city_rules else defaults.city_rules,
    )


def _read_tables(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return warehouse.read_warehouse(Store(spark, args.warehouse).version())


def _filter_seasons(
    tables: tuple[DataFrame, DataFrame], args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return slice_seasons(*tables, args.seasons) if args.seasons else tables


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load folders of match files into the raw store, in the order given."""
    return ingest.ingest_folders(Store(spark, args.raw_store), args.folders)


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse from the raw store, after loading any folders given. Resumes a stopped run."""
    stores = Store(spark, args.raw_store), Store(spark, args.warehouse)
    return refresh.run_refresh_pipeline(
        *stores, _load_cleaning_rules(spark, args), args.folders
    )


def run_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the raw store's documents from a drop onwards to the warehouse, leaving other matches alone."""
    raw = Store(spark, args.raw_store).read(schemas.RAW_TABLE)
    recent = raw.filter(raw["drop_no"] >= args.from_drop)
    actions = corrections.merge_corrected_matches(
        Store(spark, args.warehouse), recent, _load_cleaning_rules(spark, args)
    )
    return actions.groupBy("action").count()


def run_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the warehouse's tables with ready-made Parquet tables, if they keep its constraints."""
    tables = spark.read.parquet(args.matches), spark.read.parquet(args.deliveries)
    return warehouse.load_audit(
        warehouse.import_warehouse(Store(spark, args.warehouse), *tables)
    )


def run_delete(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove the matches listed in a Parquet table, with their deliveries."""
    version = warehouse.delete_matches(
        Store(spark, args.warehouse), spark.read.parquet(args.requests)
    )
    return warehouse.load_audit(version)


def run_reset(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the warehouse, or publish a version of it with both tables empty."""
    return warehouse.load_audit(warehouse.reset_warehouse(Store(spark, args.warehouse)))


def run_check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the violations of each warehouse constraint."""
    return check_integrity(*_read_tables(spark, args))


def run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over the two tables and the sixteen vw_ report views."""
    tables = _read_tables(spark, args)
    for name, table in zip(schemas.WAREHOUSE_SCHEMAS, _filter_seasons(tables, args)):
        table.createOrReplaceTempView(name)
    publishing.register_views(*tables, args.seasons)
    return spark.sql(args.statement)


def run_publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Name the two tables and the sixteen views in the catalog, where they follow every later change."""
    named_database.publish_named_tables(Store(spark, args.warehouse), args.database)
    named_database.publish_persistent_views(spark, args.database)
    return (
        spark.sql(f"SHOW TABLES IN {quote_identifier(args.database)}")
        .filter("NOT isTemporary")
        .drop("isTemporary")
    )


def run_lineups(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the table of selected players to the warehouse, from the documents in the raw store."""
    stores = Store(spark, args.raw_store), Store(spark, args.warehouse)
    version = lineups.backfill_lineups(
        *stores, _load_cleaning_rules(spark, args).team_aliases
    )
    return warehouse.load_audit(version, (lineups.LINEUP_TABLE,))


def run_star(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish team, player and ground dimensions around a fact table of deliveries."""
    star = star_schema.build_star_schema(
        *_filter_seasons(_read_tables(spark, args), args), Store(spark, args.target)
    )
    return warehouse.load_audit(star, (star_schema.FACT_TABLE,))


def run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export each of the sixteen reports to <target>/<format>/<view>, in place of the previous export."""
    reports = publishing.build_reports(*_read_tables(spark, args), args.seasons)
    return publishing.describe_export(
        publishing.export_reports(spark, reports, args.target, args.format), args.format
    )


def run_sample(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a small warehouse with a repeatable sample of each season's matches."""
    tables = _filter_seasons(_read_tables(spark, args), args)
    sample = publishing.write_sample(
        *tables, Store(spark, args.target), args.one_in, args.seed
    )
    return warehouse.load_audit(sample)


def run_load_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace both tables in a SQL database."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in LOGIN_VARIABLES.items()
        if env_var in os.environ
    }
    database = open_database(spark, args.url, credentials)
    tables = _filter_seasons(_read_tables(spark, args), args)
    return database_load.load_sql_database(
        *tables, database, Store(spark, args.held_back)
    )


def run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a live table current from the Parquet files that arrive in a folder."""
    if args.job == "cap-race":
        if not args.warehouse:
            raise SystemExit(
                "cap-race needs --warehouse, to look up each match's season"
            )
        job = ball_feed.cap_race(Store(spark, args.warehouse).read(schemas.MATCH_TABLE))
    else:
        job = (FILE_STREAMS | FEED_STREAMS)[args.job]()
    schema = (
        schemas.MATCH_FILES_SCHEMA
        if args.job in FILE_STREAMS
        else schemas.BALL_FEED_SCHEMA
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    store = Store(spark, args.target)
    stream = runner.read_parquet_stream(spark, args.inbox, schema, args.max_batch_bytes)
    runner.start(job, stream, store, **trigger).awaitTermination()
    return store.read(job.table)


def run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    return discover_queries()[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    def options(*flags: str, **kwargs) -> argparse.ArgumentParser:
        parent_parser = argparse.ArgumentParser(add_help=False)
        for flag in flags:
            parent_parser.add_argument(flag, **kwargs)
        return parent_parser

    def add_command(name: str, handler, *parents: argparse.ArgumentParser) -> None:
        output = options(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        subparsers.add_parser(
            name, parents=[*parents, output], **help_kwargs
        ).set_defaults(run=handler)

    parser = argparse.ArgumentParser(
        prog="scorebook", description="Ball-by-ball cricket data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    raw_store = options(
        "--raw-store", required=True, help="folder of the raw document store"
    )
    store = options("--warehouse", required=True, help="folder of the warehouse")
    target = options("--target", required=True, help="folder to publish to")
    rules = options(
        "--team-aliases",
        "--city-rules",
        help="Parquet table to use instead of the built-in one",
    )
    seasons = options("--seasons", nargs="+", help="use only these seasons")

    add_command("ingest", run_ingest, options("folders", nargs="+"), raw_store)
    add_command(
        "refresh", run_refresh, options("folders", nargs="*"), raw_store, store, rules
    )
    add_command(
        "merge",
        run_merge,
        raw_store,
        store,
        rules,
        options("--from-drop", type=int, required=True),
    )
    add_command(
        "import", run_import, store, options("--matches", "--deliveries", required=True)
    )
    add_command("delete", run_delete, options("requests"), store)
    add_command("reset", run_reset, store)
    add_command("check", run_check, store)
    add_command("sql", run_sql, options("statement"), store, seasons)
    add_command(
        "publish",
        run_publish,
        store,
        options("--database", required=True, help="name in the session's catalog"),
    )
    add_command("lineups", run_lineups, raw_store, store, rules)
    add_command("star", run_star, store, seasons, target)
    add_command(
        "export",
        run_export,
        store,
        seasons,
        target,
        options("--format", choices=FILE_FORMATS, default="parquet"),
    )
    sampling = options("--one-in", type=int, default=10), options(
        "--seed", type=int, default=0
    )
    add_command("sample", run_sample, store, seasons, target, *sampling)
    add_command(
        "load-database",
        run_load_database,
        store,
        seasons,
        options("--url", "--held-back", required=True),
    )
    add_command(
        "stream",
        run_stream,
        options("job", choices=[*FILE_STREAMS, *FEED_STREAMS, "cap-race"]),
        options("--inbox", required=True, help="folder in which Parquet files arrive"),
        options(
            "--every",
            help="keep running, with a batch this often, such as '30 seconds'",
        ),
        options(
            "--max-batch-bytes",
            type=int,
            help="work off a backlog in batches of about this size",
        ),
        options("--warehouse", help="where cap-race finds the seasons of matches"),
        target,
    )
    query_name = options(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_command(
        "query",
        run_query,
        query_name,
        options("--data", required=True, help="folder of <table>.parquet inputs"),
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        result = args.run(build_session(), args)
    except (
        NoMatchFilesError,
        MissingTableError,
        IntegrityError,
        ConcurrentWriteError,
    ) as error:
        print(f"scorebook: {error}", file=sys.stderr)
        return 1
    if args.output:
        write_files(result, args.output, "parquet")
    else:
        result.show(PREVIEW_ROWS, truncate=60)
    return 0
