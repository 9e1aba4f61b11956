"""Entry points that build the dashboard tables from a directory of input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators.dashboard import previews, slicers, visuals
from scorebook.operators.reports import players, scoring, teams, venues
from scorebook.operators.reports.catalog import build_report
from scorebook.sources.scratch import materialize
from scorebook.sources.tables import Tables

RECENT_SEASONS = ("2020", "2021", "2022", "2023", "2024", "2025", "2026")
EXAMPLE_SEARCHES = ("OV", "el", "É")


def tournament_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total matches, runs, fours and sixes across all seasons for the KPI cards."""
    return visuals.tournament_totals(
        scoring.season_figures(*Tables(spark, data_dir).warehouse)
    )


def slice_seasons(
    spark: SparkSession,
    data_dir: str,
    seasons: Iterable[str] = RECENT_SEASONS,
    view: str = "vw_orange_cap",
) -> DataFrame:
    """Build any of the sixteen reports for the given seasons. Defaults to the batting leaderboard since 2020."""
    return build_report(view, *Tables(spark, data_dir).warehouse, seasons)


def season_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs, run rate, fours and sixes as separate series for the season charts."""
    return visuals.season_series(
        scoring.season_figures(*Tables(spark, data_dir).warehouse)
    )


def win_loss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win and loss counts for each team."""
    return visuals.win_loss_breakdown(
        teams.team_performance(Tables(spark, data_dir).matches)
    )


def toss_outcome_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of all matches won by the toss winner versus all other outcomes."""
    return visuals.toss_outcome_split(
        teams.toss_impact(Tables(spark, data_dir).matches)
    )


def search_players(
    spark: SparkSession, data_dir: str, texts: Iterable[str] = EXAMPLE_SEARCHES
) -> DataFrame:
    """Return career batting and bowling leaderboard rows whose player name contains a search term."""
    deliveries = Tables(spark, data_dir).deliveries
    leaderboards = visuals.combine_leaderboards(
        players.run_scorers(deliveries), players.wicket_takers(deliveries)
    )
    return visuals.search_players(leaderboards, "player", texts)


def batting_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign leading batters to quadrants by median runs and median strike rate."""
    return visuals.batting_quadrants(
        players.run_scorers(Tables(spark, data_dir).deliveries)
    )


def venue_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each regularly used venue by whether it favours chasing or defending."""
    return visuals.venue_bias(
        venues.aggregate_venue_results(Tables(spark, data_dir).matches)
    )


def top_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regularly used venues by matches hosted."""
    return visuals.top_venues(
        venues.aggregate_venue_results(Tables(spark, data_dir).matches)
    )


def slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring totals for every combination of the season, team and phase filters."""
    return slicers.slicer_totals(*Tables(spark, data_dir).warehouse)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct batters, bowlers and matchups per season, and overall by merging the materialized sketches."""
    sketches = materialize(
        previews.build_season_sketches(*Tables(spark, data_dir).warehouse)
    )
    return previews.estimate_distinct_players(
        sketches.unionByName(previews.combine_sketches(sketches))
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentile scores per season and innings."""
    return previews.approx_score_quantiles(*Tables(spark, data_dir).warehouse)
