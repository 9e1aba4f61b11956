"""Profile the raw store for values that are changed or dropped in the flattened tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    element_at,
    explode,
    inline,
    lit,
    map_entries,
    map_keys,
    posexplode,
    struct,
    when,
)

from scorebook.functions import cleaning
from scorebook.functions.arithmetic import total
from scorebook.operators.documents.flatten import all_deliveries
from scorebook.operators.documents.rules import (
    CleaningRules,
    canonicalize_teams,
    with_city,
)


def cleaning_audit(documents: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return each change made by the team, season and city rules, with the number of affected matches.

    Names are aggregated before the alias join, so each distinct team name is looked up only once.
    """

    def build_change(rule: str, raw: Column, clean: Column) -> Column:
        return struct(
            lit(rule).alias("rule"), raw.alias("raw_value"), clean.alias("clean_value")
        )

    info = col("info")
    changes = array(
        *[
            build_change("team", name, name)
            for name in cleaning.listed_teams(info).values()
        ],
        build_change("season", info["season"], cleaning.season(info)),
        build_change("city", info["city"], col("city")),
    )
    is_team = col("rule") == "team"
    change_counts = (
        with_city(documents, rules.city_rules)
        .select(inline(array_distinct(changes)))
        .groupBy("rule", "raw_value", "clean_value")
        .agg(count("*").alias("match_count"))
        .withColumn("team", col("raw_value"))
    )
    return (
        canonicalize_teams(change_counts, rules.team_aliases, ["team"])
        .withColumn(
            "clean_value", when(is_team, col("team")).otherwise(col("clean_value"))
        )
        .filter(~col("raw_value").eqNullSafe(col("clean_value")))
        .drop("team")
    )


def extras_breakdown(documents: DataFrame) -> DataFrame:
    """Aggregate all extras by season and kind. The delivery table keeps only the first kind listed per delivery."""
    extras = col("extras")
    kind = col("extra_kind")
    last_value = element_at(
        F.filter(map_entries(extras), lambda entry: entry["key"] == kind), -1
    )["value"]
    return (
        documents.select(cleaning.season(col("info")).alias("season"), "innings")
        .select("season", explode(all_deliveries()["extras"]).alias("extras"))
        .select(
            "*",
            posexplode(array_distinct(map_keys(extras))).alias(
                "position", "extra_kind"
            ),
        )
        .groupBy("season", "extra_kind")
        .agg(
            count("*").alias("delivery_count"),
            total(cleaning.digits_to_number(last_value, "long")).alias("extra_runs"),
            count_if(col("position") > 0).alias("not_listed_first"),
        )
    )
