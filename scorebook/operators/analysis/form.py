"""Team and venue statistics: head-to-head records, winning streaks, net run rates and par scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    posexplode,
    try_divide,
    unix_date,
    when,
)

from scorebook.distributed.joins import join_skewed, first_per_group
from scorebook.distributed.ordering import consecutive_runs
from scorebook.functions import measures
from scorebook.functions.arithmetic import null_to_zero, ratio, total
from scorebook.operators.analysis.careers import PLAYING_ORDER
from scorebook.operators.analysis.innings import first_innings_scores
from scorebook.schemas import INNINGS_KEY
from scorebook.sources.scratch import materialize


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have met. ``team_a`` sorts first alphabetically."""
    wins = {
        team_col: count_if(col("winner") == col(team_col))
        for team_col in ("team_a", "team_b")
    }
    return (
        matches.filter(measures.has_distinct_teams())
        .withColumns(
            {"team_a": least("team1", "team2"), "team_b": greatest("team1", "team2")}
        )
        .groupBy("team_a", "team_b")
        .agg(
            F.count("*").alias("match_count"),
            *[count.alias(f"{team_col}_wins") for team_col, count in wins.items()],
            (F.count("*") - wins["team_a"] - wins["team_b"]).alias("undecided"),
            F.max("match_date").alias("last_met"),
        )
    )


def winning_streaks(matches: DataFrame) -> DataFrame:
    """Return each team's longest winning streak, taking the earliest on ties. Any result but a win ends a streak."""
    team = explode(array_distinct(array("team1", "team2")))
    results = (
        matches.select(*PLAYING_ORDER, "winner", team.alias("team"))
        .dropna(subset=["match_date", "team"])
        .withColumn("won", col("team").eqNullSafe(col("winner")))
    )
    streaks = consecutive_runs(results, ["team"], PLAYING_ORDER, "won").filter("won")
    return first_per_group(streaks, ["team"], [desc("run_length"), "run_no"]).select(
        "team",
        col("run_length").alias("streak_length"),
        col("first.match_id").alias("first_match_id"),
        col("last.match_id").alias("last_match_id"),
        col("first.match_date").alias("first_date"),
        col("last.match_date").alias("last_date"),
    )


def net_run_rates(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute each team's net run rate (runs scored per over minus runs conceded per over) per league season.

    A team that is bowled out is treated as having faced its full quota of overs.
    """
    is_all_out = F.sum("is_wicket") >= measures.WICKETS_PER_INNINGS
    balls = when(is_all_out, measures.BALLS_PER_INNINGS).otherwise(
        measures.legal_balls()
    )
    is_batting = col("side") == 0
    net_runs_per_ball = try_divide("runs_for", "balls_faced") - try_divide(
        "runs_against", "balls_bowled"
    )
    return (
        deliveries.filter(measures.in_regular_innings())
        .groupBy(*INNINGS_KEY, "batting_team", "bowling_team")
        .agg(total("total_runs").alias("runs"), balls.alias("balls"))
        .dropna(subset=["batting_team", "bowling_team"])
        .join(
            matches.filter(measures.is_league_match() & measures.is_decided_on_field()),
            "match_id",
        )
        .select(
            "season",
            "runs",
            "balls",
            posexplode(array("batting_team", "bowling_team")).alias("side", "team"),
        )
        .groupBy("season", "team")
        .agg(
            total(when(is_batting, col("runs"))).alias("runs_for"),
            total(when(is_batting, col("balls"))).alias("balls_faced"),
            total(when(~is_batting, col("runs"))).alias("runs_against"),
            total(when(~is_batting, col("balls"))).alias("balls_bowled"),
        )
        .withColumn("net_run_rate", measures.BALLS_PER_OVER * net_runs_per_ball)
    )


def venue_par_scores(
    matches: DataFrame, deliveries: DataFrame, lookback_days: int = 730
) -> DataFrame:
    """Return each first-innings score with the venue's mean first-innings score over the preceding ``lookback_days``.

    The rolling window runs over daily aggregates, which limits each venue's partition to one row per date.
    """
    match_venues = matches.select("match_id", "venue", "match_date").dropna()
    scores = materialize(
        match_venues.join(first_innings_scores(deliveries), "match_id")
    )
    lookback_window = (
        Window.partitionBy("venue")
        .orderBy(unix_date("match_date"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_matches = null_to_zero(F.sum("matches").over(lookback_window))
    par_scores = (
        scores.groupBy("venue", "match_date")
        .agg(F.count("*").alias("matches"), F.sum("first_innings_score").alias("runs"))
        .select(
            "venue",
            "match_date",
            prior_matches.alias("prior_matches"),
            ratio(F.sum("runs").over(lookback_window), prior_matches, places=1).alias(
                "par_score"
            ),
        )
    )
    return join_skewed(scores, par_scores, "venue", "match_date").select(
        *scores.columns, "prior_matches", "par_score"
    )
