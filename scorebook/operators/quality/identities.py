"""Entity resolution for players, who are identified only by name in the source data.

Three rules are applied, and each output row records which one was used:

- ``spelling``: names that differ only in case, spacing or punctuation are treated as the same name.
- ``abbreviation``: within a team, 'A Rao' resolves to 'AB Rao' if that is the only matching longer name, their year
  ranges overlap or are adjacent, and the two never played in the same match.
- ``namesake``: a name is split into separate players if it appears regularly for two teams at the same time, or
  reappears at a new team after a gap of many years.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    trim,
    when,
    year,
)

from scorebook.distributed.joins import join_skewed, first_per_group
from scorebook.distributed.ordering import before
from scorebook.operators.analysis.careers import line_ups, match_dates
from scorebook.sources.scratch import materialize

# Fewer matches than this in a year are treated as a guest appearance or a data entry error.
MIN_REGULAR_MATCHES = 2
MAX_ABSENCE_YEARS = 6

_INITIALS_AND_SURNAME = r"\A(\p{L}{1,3}) (.+)\z"
_STINT_KEY = ["name_key", "team"]


def normalise_name(name: Column) -> Column:
    """Lowercase a name, remove dots and apostrophes, and collapse whitespace and hyphens to single spaces."""
    return trim(
        regexp_replace(regexp_replace(lower(name), "[.'’]", ""), r"[\s\p{Z}-]+", " ")
    )


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def _find_abbreviations(player_years: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return (name_key, team, full_key) for each single-initial name that abbreviates a longer name in its team."""
    initials, surname = (
        regexp_extract("name_key", _INITIALS_AND_SURNAME, group) for group in (1, 2)
    )
    short_key = concat_ws(" ", substring(initials, 1, 1), surname)
    blocking_key = ["short_key", "team"]
    is_short = col("name_key") == col("short_key")
    with_initials = player_years.filter(initials != "").withColumn(
        "short_key", short_key
    )

    full_key = when(~is_short, col("name_key"))
    short_year = when(is_short, col("year"))
    full_year = when(~is_short, col("year"))
    years_contiguous = (F.min(short_year) <= F.max(full_year) + 1) & (
        F.min(full_year) <= F.max(short_year) + 1
    )
    unique_full_key = when(
        (F.min(full_key) == F.max(full_key)) & years_contiguous, F.min(full_key)
    )
    candidates = materialize(
        with_initials.groupBy(*blocking_key)
        .agg(unique_full_key.alias("full_key"))
        .dropna()
    )

    spellings = (
        with_initials.join(candidates, blocking_key, "left_semi")
        .select("player", "name_key", *blocking_key)
        .distinct()
    )
    played_together = (
        join_skewed(appearances, spellings, "player", "team")
        .groupBy(*blocking_key, "match_id")
        .agg((bool_or(is_short) & bool_or(~is_short)).alias("together"))
        .filter("together")
    )
    return candidates.join(
        played_together, blocking_key, "left_anti"
    ).withColumnRenamed("short_key", "name_key")


def _find_namesakes(player_years: DataFrame) -> DataFrame:
    """Return the (name_key, team) stints that overlap a same-name stint with more matches at another team."""
    regulars = (
        player_years.groupBy(*_STINT_KEY, "year")
        .agg(F.max("match_count").alias("match_count"), *_date_range_aggregates())
        .filter(col("year").isNotNull() & (col("match_count") >= MIN_REGULAR_MATCHES))
        .withColumn(
            "stint_matches", F.sum("match_count").over(Window.partitionBy(*_STINT_KEY))
        )
    )
    main = first_per_group(
        regulars, ["name_key", "year"], [desc("stint_matches"), "team"]
    )
    main = main.select(
        "name_key", "year", struct("team", "first_date", "last_date").alias("main")
    )
    overlaps = (col("first_date") <= col("main.last_date")) & (
        col("main.first_date") <= col("last_date")
    )
    conflicts = join_skewed(regulars, main, "name_key", "year").filter(
        (col("team") != col("main.team")) & overlaps
    )
    return conflicts.select(*_STINT_KEY, col("team").alias("namesake_team")).distinct()


def _with_comeback(names: DataFrame) -> DataFrame:
    """Add ``comeback``: the latest year, up to this stint, that the name reappeared at a new team after a long gap."""
    window = Window.partitionBy("name_key", "namesake_team").orderBy(
        "first_date", "team"
    )
    gap_years = year("first_date") - year(F.max("last_date").over(before(window)))
    is_new_team = col("first_date") == F.min("first_date").over(
        Window.partitionBy(*_STINT_KEY, "namesake_team")
    )
    with_comeback = names.withColumn(
        "comeback",
        when(is_new_team & (gap_years > MAX_ABSENCE_YEARS), year("first_date")),
    )
    return with_comeback.withColumn("comeback", F.max("comeback").over(window))


def _canonical_names(names: DataFrame) -> DataFrame:
    """Return each player's most frequent spelling, using an abbreviation only if there is no alternative."""
    sort_key = struct(col("full_key").isNotNull(), -col("match_count"), "player")
    spellings = names.groupBy("player_id", "player", "full_key").agg(
        F.sum("match_count").alias("match_count")
    )
    return spellings.groupBy("player_id").agg(
        F.min(sort_key)["player"].alias("canonical_name")
    )


def resolve_player_identities(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per raw player name and team, with the resolved ``player_id``.

    Join deliveries on (player, team) and group by ``player_id`` to aggregate careers without splitting one player
    or merging namesakes. ``resolution`` holds the rule that was applied, or 'as_named' if there was none.
    """
    appearances = materialize(
        line_ups(deliveries).join(match_dates(matches), "match_id", "left")
    )
    date = col("match_date")
    player_years = materialize(
        appearances.groupBy("player", "team", year(date).alias("year"))
        .agg(
            count("*").alias("match_count"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )
        .withColumn("name_key", normalise_name(col("player")))
    )
    expanded = player_years.join(
        materialize(_find_abbreviations(player_years, appearances)), _STINT_KEY, "left"
    )
    expanded = expanded.withColumn("name_key", coalesce("full_key", "name_key"))
    names = materialize(
        expanded.groupBy("player", *_STINT_KEY, "full_key")
        .agg(F.sum("match_count").alias("match_count"), *_date_range_aggregates())
        .join(_find_namesakes(expanded), _STINT_KEY, "left")
        .transform(_with_comeback)
        .withColumn(
            "player_id", concat_ws(" @ ", "name_key", "namesake_team", "comeback")
        )
    )
    resolution = (
        when(col("player_id") != col("name_key"), "namesake")
        .when(col("full_key").isNotNull(), "abbreviation")
        .when(col("player") != col("canonical_name"), "spelling")
        .otherwise("as_named")
    )
    resolved = join_skewed(names, _canonical_names(names), "player_id").withColumn(
        "resolution", resolution
    )
    return resolved.select(
        "player",
        "team",
        "player_id",
        "canonical_name",
        "resolution",
        "match_count",
        "first_date",
        "last_date",
    )
