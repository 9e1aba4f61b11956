"""Dashboard slicers: base table filters and pre-aggregated totals for every filter combination."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, grouping_id

from scorebook.functions import measures
from scorebook.functions.arithmetic import alias_columns, sum_columns, total


def slice_seasons(
    matches: DataFrame, deliveries: DataFrame, seasons: Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    """Filter matches and deliveries to the given seasons. The results are valid input to any operator."""
    selected_matches = matches.filter(measures.in_seasons(seasons))
    return selected_matches, deliveries.join(selected_matches, "match_id", "left_semi")


def slicer_totals(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build a cube of scoring totals over season, batting team and phase.

    The ``rolled_up`` bitmask distinguishes a rolled-up dimension from a null value: 4 for season, 2 for team and
    1 for phase. Team and phase are rolled up within each match first, so each final group has one row per match
    and needs no distinct count.
    """
    aggregations = {
        "total_runs": total("total_runs"),
        "fours": measures.fours(),
        "sixes": measures.sixes(),
        "wickets": F.sum("is_wicket"),
        "legal_balls": measures.legal_balls(),
    }
    rollup_sums = sum_columns(aggregations)
    match_keys = ["match_id", "season"]
    dimensions = ["batting_team", "phase"]
    match_grouping_sets = [
        match_keys + subset for subset in (dimensions, ["batting_team"], ["phase"], [])
    ]
    group_keys = ["within", *dimensions]
    return (
        deliveries.groupBy(
            "match_id", "batting_team", measures.phase_name().alias("phase")
        )
        .agg(*alias_columns(aggregations))
        .join(matches.select(*match_keys), "match_id")
        .groupingSets(match_grouping_sets, *match_keys, *dimensions)
        .agg(grouping_id().alias("within"), *rollup_sums)
        .groupingSets([["season", *group_keys], group_keys], "season", *group_keys)
        .agg(
            grouping("season").alias("all_seasons"),
            count("*").alias("match_count"),
            *rollup_sums,
        )
        .select(
            (col("all_seasons") * 4 + col("within")).cast("int").alias("rolled_up"),
            "season",
            *dimensions,
            "match_count",
            "total_runs",
            "fours",
            "sixes",
            "wickets",
            measures.runs_per_over("total_runs", "legal_balls").alias("run_rate"),
        )
    )
