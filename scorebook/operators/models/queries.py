"""Entry points that run the rating, forecast and profile models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators.models import (
    forecasts,
    intervals,
    player_networks,
    profiles,
    team_ratings,
)
from scorebook.sources.tables import Tables


def strike_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for the strike rate of each batter with at least 1,000 runs."""
    return intervals.strike_rate_intervals(Tables(spark, data_dir).deliveries)


def similar_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each qualifying batter's five nearest neighbours by scoring profile."""
    return profiles.similar_batters(Tables(spark, data_dir).deliveries)


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster qualifying batters into four batting styles."""
    return profiles.batter_style_clusters(Tables(spark, data_dir).deliveries)


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's all-time strength, adjusted for opponent strength."""
    return team_ratings.team_strength_ratings(Tables(spark, data_dir).matches)


def team_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating before and after every year in which it played."""
    return team_ratings.team_ratings_by_year(Tables(spark, data_dir).matches)


def player_contest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by the rank of the opponents they dismissed or hit for boundaries."""
    return player_networks.player_contest_rank(Tables(spark, data_dir).deliveries)


def adjusted_player_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batter's and bowler's runs per ball, adjusted for opponent strength."""
    return player_networks.adjusted_player_rates(Tables(spark, data_dir).deliveries)


def batting_partner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into connected components of the batting partnership graph."""
    return player_networks.batting_partner_groups(Tables(spark, data_dir).deliveries)


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the chasing team's win probability after each over, for matches from 2023 onwards."""
    return forecasts.chase_win_probability(*Tables(spark, data_dir).warehouse)


def first_innings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the first innings total at its halfway point, for matches from 2023 onwards."""
    return forecasts.first_innings_forecast(*Tables(spark, data_dir).warehouse)


def match_winner_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the first team's win probability at the toss, for matches from 2023 onwards."""
    return forecasts.match_winner_forecast(Tables(spark, data_dir).matches)


def boundary_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a four or six on each delivery, for matches from 2023 onwards."""
    return forecasts.boundary_probability(*Tables(spark, data_dir).warehouse)
