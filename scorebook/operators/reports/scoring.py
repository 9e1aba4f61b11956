"""Scoring reports by innings and by season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, lit

from scorebook.functions import measures
from scorebook.functions.arithmetic import sum_columns
from scorebook.functions.measures import POWERPLAY, Phase
from scorebook.schemas import INNINGS_KEY

SCORING_SUMS = (
    "total_matches",
    "total_runs",
    "total_fours",
    "total_sixes",
    "legal_balls",
)


def innings_totals(deliveries: DataFrame) -> DataFrame:
    """Sum the recorded runs for innings 1 and 2 of every match."""
    regular_deliveries = deliveries.filter(measures.in_regular_innings())
    return regular_deliveries.groupBy(*INNINGS_KEY, "batting_team").agg(
        F.sum("total_runs").alias("inning_runs")
    )


def innings_scores(deliveries: DataFrame) -> DataFrame:
    """Return one row per match with deliveries in innings 1 or 2, with the two scores pivoted into columns."""
    runs = col("total_runs")
    return (
        deliveries.filter(measures.in_regular_innings())
        .groupBy("match_id")
        .agg(
            F.sum(measures.in_inning(1, runs)).alias("first_innings_score"),
            F.sum(measures.in_inning(2, runs)).alias("second_innings_score"),
        )
    )


def match_scoring(deliveries: DataFrame, *match_cols: str) -> DataFrame:
    """Compute the ``SCORING_SUMS`` for each match that has deliveries."""
    return deliveries.groupBy("match_id", *match_cols).agg(
        lit(1).cast("long").alias("total_matches"),
        F.sum("total_runs").alias("total_runs"),
        measures.fours().alias("total_fours"),
        measures.sixes().alias("total_sixes"),
        measures.legal_balls().alias("legal_balls"),
    )


def aggregate_by_season(totals: DataFrame) -> DataFrame:
    """Sum the ``SCORING_SUMS`` by season. Input rows may be match totals, earlier aggregates or correction deltas."""
    return totals.groupBy("season").agg(*sum_columns(SCORING_SUMS))


def with_run_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "season_run_rate", measures.runs_per_over("total_runs", "legal_balls")
    ).drop("legal_balls")


def season_figures(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the rows of ``season_trends``, unsorted."""
    return with_run_rate(
        aggregate_by_season(
            match_scoring(deliveries).join(
                matches.select("match_id", "season"), "match_id"
            )
        )
    )


def season_trends(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the match count, runs, boundaries and run rate per season, excluding matches with no deliveries."""
    return season_figures(matches, deliveries).orderBy(asc_nulls_last("season"))


def highest_phase_scores(
    matches: DataFrame, deliveries: DataFrame, phase: Phase = POWERPLAY
) -> DataFrame:
    """Return the runs and dismissals of any kind in one phase of every innings, sorted by runs descending."""
    runs_col = f"{phase.name}_runs"
    wickets_col = f"{phase.name}_wickets"
    group_cols = [*INNINGS_KEY, "batting_team", "bowling_team"]
    return (
        deliveries.filter(phase.holds_ball())
        .groupBy(*group_cols)
        .agg(F.sum("total_runs").alias(runs_col), F.sum("is_wicket").alias(wickets_col))
        .join(matches, "match_id")
        .select(
            "season", "match_date", *group_cols, runs_col, wickets_col, "venue", "city"
        )
        .orderBy(desc_nulls_first(runs_col), *INNINGS_KEY)
    )
