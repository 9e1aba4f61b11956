"""Read input tables from a folder, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorebook import schemas
from scorebook.distributed.sizing import repartition_if_small

TABLE_SCHEMAS = {
    "match_files": schemas.MATCH_FILES_SCHEMA,
    schemas.RAW_TABLE: schemas.RAW_MATCHES_SCHEMA,
    schemas.MATCH_TABLE: schemas.MATCHES_SCHEMA,
    schemas.DELIVERY_TABLE: schemas.DELIVERIES_SCHEMA,
    "ball_feed": schemas.BALL_FEED_SCHEMA,
    "match_removals": schemas.MATCH_REMOVALS_SCHEMA,
    "team_aliases": schemas.TEAM_ALIASES_SCHEMA,
    "city_rules": schemas.CITY_RULES_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """Reads the input tables with explicit schemas to avoid triggering schema inference jobs."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @property
    def match_files(self) -> DataFrame:
        return repartition_if_small(self.read("match_files"), "file_name")

    @property
    def raw_matches(self) -> DataFrame:
        return repartition_if_small(self.read(schemas.RAW_TABLE), "match_id")

    @property
    def matches(self) -> DataFrame:
        return self.read(schemas.MATCH_TABLE)

    @property
    def deliveries(self) -> DataFrame:
        return self.read(schemas.DELIVERY_TABLE)

    @property
    def warehouse(self) -> tuple[DataFrame, DataFrame]:
        return self.matches, self.deliveries

    @property
    def ball_feed(self) -> DataFrame:
        return self.read("ball_feed")

    @property
    def match_removals(self) -> DataFrame:
        return self.read("match_removals")

    @property
    def team_aliases(self) -> DataFrame:
        return self.read("team_aliases")

    @property
    def city_rules(self) -> DataFrame:
        return self.read("city_rules")
