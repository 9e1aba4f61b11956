"""Lookup tables used for cleaning: team aliases and the rules that infer a city from a venue."""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from scorebook.distributed.joins import join_salted
from scorebook.distributed.sizing import fits_broadcast
from scorebook.functions.cleaning import blank_to_null, fill_city, listed_teams

# Maps former and variant franchise names to the current name.
DEFAULT_TEAM_ALIASES = {
    "Kings XI Punjab": "Punjab Kings",
    "Delhi Daredevils": "Delhi Capitals",
    "Rising Pune Supergiants": "Rising Pune Supergiant",
    "Royal Challengers Bangalore": "Royal Challengers Bengaluru",
}

# (venue substring, city) pairs. The first matching rule takes precedence.
DEFAULT_CITY_RULES = (
    ("Chinnaswamy", "Bangalore"),
    ("Wankhede", "Mumbai"),
    ("Eden Gardens", "Kolkata"),
    ("Feroz Shah Kotla", "Delhi"),
    ("Arun Jaitley", "Delhi"),
    ("Chidambaram", "Chennai"),
    ("Chepauk", "Chennai"),
    ("Rajiv Gandhi", "Hyderabad"),
    ("Punjab Cricket Association", "Chandigarh"),
    ("IS Bindra", "Chandigarh"),
)


@dataclass(frozen=True)
class CleaningRules:
    """Lookup tables for team aliases (old_name, new_name) and city rules (rule_no, venue_text, city)."""

    team_aliases: DataFrame
    city_rules: DataFrame

    @classmethod
    def defaults(cls, spark: SparkSession) -> "CleaningRules":
        aliases = [
            {"old_name": old, "new_name": new}
            for old, new in DEFAULT_TEAM_ALIASES.items()
        ]
        cities = [
            {"rule_no": rule_no, "venue_text": venue_text, "city": city}
            for rule_no, (venue_text, city) in enumerate(DEFAULT_CITY_RULES, 1)
        ]
        return cls(
            *[
                spark.createDataFrame(pa.Table.from_pylist(rows))
                for rows in (aliases, cities)
            ]
        )

    def checksums(self) -> list[tuple[int, int]]:
        """Return a (row count, content hash) pair per table for detecting rule changes."""
        tables = self.team_aliases, self.city_rules
        return [
            tuple(table.agg(count("*"), bit_xor(xxhash64(*table.columns))).first())
            for table in tables
        ]


def with_city(documents: DataFrame, city_rules: DataFrame) -> DataFrame:
    """Add a cleaned ``city`` column. The rules are a hand-maintained list, sent to tasks as a single sorted array."""
    sorted_rules = city_rules.select(
        sort_array(collect_list(struct("rule_no", "venue_text", "city")))
    ).scalar()
    city = fill_city(col("info.city"), col("info.venue"), col("_rules"))
    return (
        documents.withColumn("_rules", sorted_rules)
        .withColumn("city", city)
        .drop("_rules")
    )


def _build_alias_lookup(team_aliases: DataFrame) -> DataFrame:
    """Build the alias lookup. Spark broadcasts it if small; otherwise it shuffles and splits skewed partitions."""
    return team_aliases.select(
        col("old_name").alias("_old"), col("new_name").alias("_new")
    )


def canonicalize_teams(
    df: DataFrame, team_aliases: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Canonicalize the given team name columns: convert blanks to null and resolve aliases (non-transitively)."""
    lookup = _build_alias_lookup(team_aliases)
    for column in columns:
        name = blank_to_null(col(column))
        joined = df.join(lookup, name == col("_old"), "left")
        df = joined.withColumn(column, coalesce("_new", name)).drop("_old", "_new")
    return df


def all_team_names() -> Column:
    """Return an array of all team names in a parsed document."""
    return concat(
        array(*listed_teams(col("info")).values()), coalesce("innings.team", array())
    )


def filter_used_aliases(documents: DataFrame, team_aliases: DataFrame) -> DataFrame:
    names = documents.select(explode(all_team_names()).alias("old_name")).distinct()
    return team_aliases.join(names, "old_name", "left_semi")


def collect_renames_by_match(
    documents: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    """Return (match_id, renames) with a map of the aliases that apply to each document. Scans the documents twice."""
    names = documents.select(
        "match_id", explode(array_distinct(all_team_names())).alias("_old")
    )
    if fits_broadcast(team_aliases):
        joined = names.join(_build_alias_lookup(team_aliases), "_old")
    else:
        joined = join_salted(
            names, _build_alias_lookup(team_aliases), "_old", col("match_id")
        ).filter(col("_new").isNotNull())
    return joined.groupBy("match_id").agg(
        map_from_entries(collect_set(struct("_old", "_new"))).alias("renames")
    )


def resolve_team_name(name: Column) -> Column:
    """Return the canonical team name using the row's ``renames`` map."""
    return when(name != "", coalesce(try_element_at("renames", name), name))


def apply_renames(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Clean team names like ``canonicalize_teams``, using each row's ``renames`` map instead of a join."""
    return df.withColumns(
        {column: resolve_team_name(col(column)) for column in columns}
    )
