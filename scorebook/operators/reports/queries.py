"""Entry points that run the standard reports and their underlying measures on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from scorebook.functions import measures
from scorebook.operators.reports import finals, players, results, scoring, teams, venues
from scorebook.schemas import INNINGS_KEY
from scorebook.sources.tables import Tables


def legal_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and legal balls per innings."""
    per_innings = Tables(spark, data_dir).deliveries.groupBy(*INNINGS_KEY)
    return per_innings.agg(
        count("*").alias("delivery_count"), measures.legal_balls().alias("legal_balls")
    )


def bowler_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wickets that fell on each bowler's deliveries and those credited to the bowler."""
    per_bowler = Tables(spark, data_dir).deliveries.groupBy("bowler")
    return per_bowler.agg(
        F.sum("is_wicket").alias("wickets_fallen"),
        measures.bowler_wickets().alias("wickets"),
    )


def runs_conceded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the runs conceded per bowler, both without extras and with wides and no-balls."""
    per_bowler = Tables(spark, data_dir).deliveries.groupBy("bowler")
    return per_bowler.agg(
        measures.runs_off_the_bat().alias("runs_off_the_bat"),
        measures.runs_charged().alias("runs_charged"),
    )


def runs_per_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run rate of every innings."""
    run_rate = measures.runs_per_over(F.sum("total_runs"), measures.legal_balls())
    return (
        Tables(spark, data_dir)
        .deliveries.groupBy(*INNINGS_KEY)
        .agg(run_rate.alias("run_rate"))
    )


def batting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the career strike rate and average of every batter, with no qualifying minimum."""
    stats = players.batting_figures(Tables(spark, data_dir).deliveries)
    return stats.select(
        "batter",
        "matches_played",
        "runs",
        "balls_faced",
        "dismissals",
        "strike_rate",
        "average",
    )


def bowling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the career economy, average and strike rate of every bowler, with no qualifying minimum."""
    stats = players.bowling_figures(Tables(spark, data_dir).deliveries)
    return stats.select(
        "bowler",
        "matches_played",
        "wickets",
        "economy",
        "bowling_average",
        "strike_rate",
    )


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and second innings scores of every match."""
    return scoring.innings_totals(Tables(spark, data_dir).deliveries)


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and team, with a win flag and league points."""
    return teams.team_appearances(Tables(spark, data_dir).matches)


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league standings for each season."""
    return teams.league_standings(Tables(spark, data_dir).matches)


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches played, won and lost by each team."""
    return teams.team_performance(Tables(spark, data_dir).matches)


def toss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the toss winner's win rate by toss decision."""
    return teams.toss_impact(Tables(spark, data_dir).matches)


def orange_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batters with at least 1,000 career runs."""
    return players.orange_cap(Tables(spark, data_dir).deliveries)


def purple_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bowlers with at least 50 career wickets."""
    return players.purple_cap(Tables(spark, data_dir).deliveries)


def venue_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results and average scores for venues with at least 10 matches."""
    return venues.venue_insights(*Tables(spark, data_dir).warehouse)


def season_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count, runs, boundaries and run rate of each season."""
    return scoring.season_trends(*Tables(spark, data_dir).warehouse)


def finals_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the finals reached, won and lost by each team."""
    return finals.finals_summary(Tables(spark, data_dir).matches)


def champion_league_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league position of each final's winner."""
    return finals.champion_league_positions(Tables(spark, data_dir).matches)


def orange_cap_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top run scorer of each season."""
    return players.orange_cap_by_season(*Tables(spark, data_dir).warehouse)


def purple_cap_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top wicket taker of each season."""
    return players.purple_cap_by_season(*Tables(spark, data_dir).warehouse)


def finals_target_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target of every final and whether it was chased or defended."""
    return finals.finals_target_analysis(*Tables(spark, data_dir).warehouse)


def highest_powerplay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score in the first six overs of every innings, highest first."""
    return scoring.highest_phase_scores(*Tables(spark, data_dir).warehouse)


def powerplay_batting_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batters with at least 300 runs in the first six overs."""
    return players.powerplay_batting_stats(Tables(spark, data_dir).deliveries)


def powerplay_bowling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bowlers with at least 15 wickets in the first six overs."""
    return players.powerplay_bowling_stats(Tables(spark, data_dir).deliveries)


def death_overs_batting_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batters with at least 300 runs in the last five overs."""
    return players.death_overs_batting_stats(Tables(spark, data_dir).deliveries)


def death_overs_bowling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bowlers with at least 20 wickets in the last five overs."""
    return players.death_overs_bowling_stats(Tables(spark, data_dir).deliveries)


def largest_wins_by_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five matches won by the most runs."""
    return results.largest_wins(Tables(spark, data_dir).matches, "runs")


def largest_wins_by_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five matches won by the most wickets."""
    return results.largest_wins(Tables(spark, data_dir).matches, "wickets")


def close_finishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten matches won by at most three runs or by one wicket."""
    return results.close_finishes(Tables(spark, data_dir).matches)
