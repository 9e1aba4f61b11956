"""Entry points that run the data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators.quality import anomalies, identities, names, reconciliation
from scorebook.sources.tables import Tables


def result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose recorded result is inconsistent with their deliveries."""
    return reconciliation.result_reconciliation(*Tables(spark, data_dir).warehouse)


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches recorded under more than one ID."""
    return reconciliation.duplicate_matches(*Tables(spark, data_dir).warehouse)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that differ between the live feed and the official record."""
    tables = Tables(spark, data_dir)
    return reconciliation.feed_reconciliation(tables.ball_feed, tables.deliveries)


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each old team name to its current name and flag cycles."""
    return names.resolve_alias_chains(Tables(spark, data_dir).team_aliases)


def merge_venue_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all spellings of each venue to a canonical name."""
    return names.merge_venue_spellings(Tables(spark, data_dir).matches)


def resolve_player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each (player name, team) pair to a player ID."""
    return identities.resolve_player_identities(*Tables(spark, data_dir).warehouse)


def flag_unusual_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each match, with review reasons for flagged matches."""
    return anomalies.flag_unusual_matches(*Tables(spark, data_dir).warehouse)
