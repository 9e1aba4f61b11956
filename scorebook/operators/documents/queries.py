"""Entry points that run the document operators on a directory of input tables.

In addition to building the final tables, each cleaning step can be run in isolation to inspect its output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, explode

from scorebook.functions import cleaning
from scorebook.functions.arithmetic import alias_columns, null_to_zero
from scorebook.operators.documents import census, files, flatten, parsing, profiling
from scorebook.operators.documents.rules import (
    CleaningRules,
    all_team_names,
    canonicalize_teams,
    with_city,
)
from scorebook.sources.scratch import materialize
from scorebook.sources.tables import Tables


def load_cleaning_rules(tables: Tables) -> CleaningRules:
    return CleaningRules(tables.team_aliases, tables.city_rules)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.scan_raw(Tables(spark, data_dir).raw_matches)


def _select_per_ball(
    spark: SparkSession, data_dir: str, columns: dict[str, Column]
) -> DataFrame:
    deliveries = flatten.explode_deliveries(_read_documents(spark, data_dir))
    return deliveries.select(
        "match_id", "inning", "over_no", "ball", *alias_columns(columns)
    )


def match_id_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the match id from each landed file's name, or null if it is not a valid match file name."""
    files_with_ids = files.match_id_from_filename(
        Tables(spark, data_dir).read("match_files")
    )
    return files_with_ids.select("drop_no", "file_name", "match_id")


def upsert_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion and return the documents that the raw store would contain after all file drops.

    Documents are hashed first to avoid shuffling their text.
    """
    tables = Tables(spark, data_dir)
    incoming = materialize(
        files.describe_documents(
            files.select_valid_files(files.validate_files(tables.match_files))
        )
    )
    return files.upsert_raw(
        tables.read("raw_matches").select("match_id", files.doc_sha256_column()),
        incoming,
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file drop: files found and rejected, documents inserted, matched and modified, and store size."""
    tables = Tables(spark, data_dir)
    return files.ingest_summary(
        tables.read("raw_matches"), files.validate_files(tables.match_files)
    )


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates, teams, innings and deliveries in each valid document."""
    array_paths = {
        "date_count": "info.dates",
        "team_count": "info.teams",
        "innings_count": "innings",
    }
    sizes = [
        null_to_zero(array_size(path)).alias(name) for name, path in array_paths.items()
    ]
    return _read_documents(spark, data_dir).select(
        "match_id", *sizes, flatten.delivery_count().alias("delivery_count")
    )


def reject_bad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored documents that cannot be loaded, with the reason: bad_json, bad_type or bad_date."""
    return parsing.reject_bad_documents(Tables(spark, data_dir).raw_matches)


def canonical_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw team name with its canonical name and occurrence count."""
    name_counts = (
        _read_documents(spark, data_dir)
        .select(explode(all_team_names()).alias("raw_name"))
        .groupBy("raw_name")
        .agg(col("raw_name").alias("team"), count("*").alias("mentions"))
    )
    return canonicalize_teams(
        name_counts, Tables(spark, data_dir).team_aliases, ["team"]
    )


def date_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's start date and the season derived from it."""
    return _read_documents(spark, data_dir).select(
        "match_id", *cleaning.date_and_season(col("info"))
    )


def teams_and_toss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's teams and toss result, using canonical team names."""
    matches = flatten.build_matches(
        _read_documents(spark, data_dir), load_cleaning_rules(Tables(spark, data_dir))
    )
    return matches.select("match_id", "team1", "team2", "toss_winner", "toss_decision")


def match_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's winner, result type and margin."""
    matches = flatten.build_matches(
        _read_documents(spark, data_dir), load_cleaning_rules(Tables(spark, data_dir))
    )
    return matches.select("match_id", "winner", "result_type", "result_margin")


def player_of_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first listed player of the match for each match."""
    player = cleaning.player_of_match(col("info"))
    return _read_documents(spark, data_dir).select(
        "match_id", player.alias("player_of_match")
    )


def fill_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's venue with its city before and after applying the city rules."""
    filled = with_city(
        _read_documents(spark, data_dir), Tables(spark, data_dir).city_rules
    )
    return filled.select(
        "match_id", "info.venue", col("info.city").alias("stated_city"), "city"
    )


def event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's number within its league and its knockout stage."""
    return _read_documents(spark, data_dir).select(
        "match_id", *cleaning.event_fields(col("info"))
    )


def build_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned, flattened match table from the stored documents."""
    return flatten.build_matches(
        _read_documents(spark, data_dir), load_cleaning_rules(Tables(spark, data_dir))
    )


def explode_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivery with its position in the match, batter, bowler and non-striker."""
    players = {
        role: col("delivery")[role] for role in ("batter", "bowler", "non_striker")
    }
    return _select_per_ball(spark, data_dir, {"place": col("place"), **players})


def innings_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting and bowling teams for each innings."""
    return flatten.innings_sides(
        _read_documents(spark, data_dir), Tables(spark, data_dir).team_aliases
    )


def delivery_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batter runs, extras and recorded total for each delivery."""
    return _select_per_ball(spark, data_dir, cleaning.delivery_runs(col("delivery")))


def extra_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first listed extra type for each delivery, or null if it has no extras."""
    return _select_per_ball(
        spark, data_dir, {"extra_type": cleaning.extra_type(col("delivery"))}
    )


def first_wicket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's wicket flag, with the dismissal kind and dismissed player of its first listed wicket."""
    return _select_per_ball(
        spark, data_dir, cleaning.first_wicket(col("delivery"))
    ).drop("fielder")


def fielder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fielders credited on each delivery that took a wicket."""
    deliveries = _select_per_ball(
        spark, data_dir, cleaning.first_wicket(col("delivery"))
    )
    return deliveries.filter(col("is_wicket") == 1).drop(
        "is_wicket", "player_dismissed"
    )


def build_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned, flattened delivery table from the stored documents, without delivery ids."""
    tables = Tables(spark, data_dir)
    return flatten.build_deliveries(tables.raw_matches, tables.team_aliases)


def assign_delivery_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic ids to all deliveries, ordered by match id and then playing order."""
    layout = materialize(flatten.over_layout(_read_documents(spark, data_dir)))
    return flatten.assign_delivery_id(layout)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change made by the team, season and city rules, with the number of affected matches."""
    return profiling.cleaning_audit(
        _read_documents(spark, data_dir), load_cleaning_rules(Tables(spark, data_dir))
    )


def document_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key paths found in the raw store, with their JSON types and occurrence counts."""
    return census.document_key_census(Tables(spark, data_dir).raw_matches)


def extras_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate extras by season and kind, including those dropped from the flattened table."""
    return profiling.extras_breakdown(_read_documents(spark, data_dir))
