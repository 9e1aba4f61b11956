"""Entry points that run the analysis queries against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators.analysis import careers, form, innings
from scorebook.sources.tables import Tables


def batting_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting scorecard for each innings."""
    return innings.batting_scorecards(Tables(spark, data_dir).deliveries)


def bowling_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling figures for each innings."""
    return innings.bowling_scorecards(Tables(spark, data_dir).deliveries)


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting partnerships in each innings."""
    return innings.partnerships(Tables(spark, data_dir).deliveries)


def chase_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, runs needed and required rate after each delivery of each chase."""
    return innings.chase_progress(Tables(spark, data_dir).deliveries)


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's record against each bowler faced."""
    return careers.batter_bowler_matchups(Tables(spark, data_dir).deliveries)


def fielding_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career totals of catches, stumpings and run outs."""
    return careers.fielding_leaders(Tables(spark, data_dir).deliveries)


def career_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's match-by-match career statistics, with form and milestones."""
    return careers.career_progress(*Tables(spark, data_dir).warehouse)


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team history with effective date ranges."""
    return careers.player_team_history(*Tables(spark, data_dir).warehouse)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have met."""
    return form.head_to_head(Tables(spark, data_dir).matches)


def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning streak."""
    return form.winning_streaks(Tables(spark, data_dir).matches)


def net_run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's net run rate per league season."""
    return form.net_run_rates(*Tables(spark, data_dir).warehouse)


def venue_par_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first-innings score with the venue's par score over the preceding two years."""
    return form.venue_par_scores(*Tables(spark, data_dir).warehouse)
