"""Approximate summaries of the full tables: mergeable distinct counts, score quantiles and a stratified sample."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    shiftright,
    struct,
    when,
    xxhash64,
)

from scorebook.distributed.joins import join_skewed
from scorebook.distributed.ordering import banded_running_totals
from scorebook.functions.arithmetic import all_not_null, alias_columns, total
from scorebook.functions.measures import in_regular_innings
from scorebook.schemas import INNINGS_KEY

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_PRECISION = 14
SKETCH_COLUMNS = {
    "batters": ("batter",),
    "bowlers": ("bowler",),
    "matchups": ("batter", "bowler"),
}

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_SAMPLE_BUCKET_BITS = 12


def _hash_columns(*columns: str) -> Column:
    """Hash the columns into a single value, or return null if any of them is null.

    Hashing is needed because an HLL sketch accepts only one column and ignores empty strings.
    """
    return when(all_not_null(*columns), xxhash64(*columns))


def build_season_sketches(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each season's delivery count and HyperLogLog sketches of its batters, bowlers and matchups."""
    sketches = {
        name: hll_sketch_agg(_hash_columns(*columns), SKETCH_PRECISION)
        for name, columns in SKETCH_COLUMNS.items()
    }
    return (
        deliveries.groupBy(
            "match_id",
            *[_hash_columns(role).alias(role) for role in ("batter", "bowler")],
        )
        .count()
        .join(matches.filter(all_not_null("season")), "match_id")
        .groupBy("season")
        .agg(F.sum("count").alias("delivery_count"), *alias_columns(sketches))
    )


def combine_sketches(
    sketches: DataFrame, seasons: Iterable[str] | None = None
) -> DataFrame:
    """Merge the sketches for the given seasons (all by default) into a single row with a null season."""
    selected_sketches = (
        sketches
        if seasons is None
        else sketches.filter(col("season").isin(list(seasons)))
    )
    return selected_sketches.agg(
        lit(None).cast("string").alias("season"),
        total("delivery_count").alias("delivery_count"),
        *[hll_union_agg(name).alias(name) for name in SKETCH_COLUMNS],
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in SKETCH_COLUMNS}
    )


def approx_score_quantiles(
    matches: DataFrame, deliveries: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate score quantiles per season and innings, with a rank error of at most n / ``accuracy``."""
    quantiles = percentile_approx("score", list(QUANTILES.values()), accuracy)
    return (
        deliveries.filter(in_regular_innings())
        .groupBy(*INNINGS_KEY)
        .agg(total("total_runs").alias("score"))
        .join(matches, "match_id")
        .groupBy("season", "inning")
        .agg(
            count("*").alias("innings_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def sample_matches(
    matches: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Return a sample of matches stratified by season, with each match's sampling ``weight``.

    Each season's n matches are ranked by a hash of the seed and match ID, and exactly the lowest
    ceil(n / ``downsample_factor``) are selected.
    """
    match_hash = xxhash64(lit(seed), "match_id")
    bucket = shiftright(match_hash, 64 - _SAMPLE_BUCKET_BITS)
    population = matches.select(
        "match_id", struct("season").alias("stratum"), bucket.alias("band")
    )
    sample_size = ceil(count("*") / downsample_factor)
    strata = population.groupBy("stratum").agg(
        sample_size.alias("quota"), (count("*") / sample_size).alias("weight")
    )
    ranked = banded_running_totals(
        population, ["stratum"], "band", [match_hash, "match_id"], draw=lit(1)
    )
    sampled = join_skewed(ranked, strata, "stratum").filter(col("draw") <= col("quota"))
    return matches.join(sampled.select("match_id", "weight"), "match_id")
