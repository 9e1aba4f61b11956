"""Reports on team performance, toss impact and league standings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
    substring,
    when,
)

from scorebook.distributed.ordering import banded_running_totals
from scorebook.functions.arithmetic import percentage
from scorebook.functions.measures import is_league_match

POINTS_FOR_WIN, POINTS_FOR_SHARE = 2, 1

# Result types that split the points between the two teams.
SHARED_RESULTS = ("tie", "no result")


def team_appearances(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per team, with a win flag (1 or 0) and the league points earned."""
    is_winner = col("team") == col("winner")
    is_shared_result = col("winner").isNull() | col("result_type").isin(*SHARED_RESULTS)
    return matches.withColumn("team", explode(array("team1", "team2"))).select(
        "match_id",
        "season",
        "stage",
        "team",
        when(is_winner, 1).otherwise(0).alias("won"),
        when(is_winner, POINTS_FOR_WIN)
        .when(is_shared_result, POINTS_FOR_SHARE)
        .otherwise(0)
        .alias("points"),
    )


def team_performance(matches: DataFrame) -> DataFrame:
    """Compute each team's all-time record. Any match not won counts as a loss, including ties and no-results.

    Wins are credited to ``winner`` even if it is neither ``team1`` nor ``team2``, so all three columns are
    unpivoted into rows and the report is computed in a single aggregation.
    """
    team_roles = matches.unpivot([], ["team1", "team2", "winner"], "role", "team")
    is_winner_row = col("role") == "winner"
    played = col("matches_played")
    won = col("matches_won")
    return (
        team_roles.groupBy("team")
        .agg(
            count_if(~is_winner_row).alias("matches_played"),
            count_if(is_winner_row & col("team").isNotNull()).alias("matches_won"),
        )
        .filter(played > 0)
        .select(
            "*",
            (played - won).alias("matches_lost"),
            percentage(won, played).alias("win_percentage"),
        )
        .orderBy(desc("win_percentage"), "team")
    )


def toss_impact(matches: DataFrame) -> DataFrame:
    """Compute the toss winner's win rate by toss decision. The denominator includes matches with no winner."""
    return (
        matches.groupBy("toss_decision")
        .agg(
            count("*").alias("total_matches"),
            count_if(col("toss_winner") == col("winner")).alias("toss_winner_wins"),
        )
        .withColumn(
            "toss_winner_win_percentage",
            percentage("toss_winner_wins", "total_matches"),
        )
    )


def league_standings(matches: DataFrame) -> DataFrame:
    """Compute each season's league standings, ranking teams by points, then wins, then name."""
    team_totals = (
        team_appearances(matches.filter(is_league_match()))
        .groupBy("season", "team")
        .agg(F.sum("points").alias("total_points"), F.sum("won").alias("total_wins"))
    )
    # Many teams tie on points and wins, so split ties into smaller bands by name prefix, preserving name order.
    team = col("team")
    band_key = struct(
        -col("total_points"), -col("total_wins"), team.isNull(), substring(team, 1, 2)
    )
    banded_totals = team_totals.withColumns(
        {"league": struct("season"), "band": band_key}
    )
    return banded_running_totals(
        banded_totals, ["league"], "band", [team], league_position=lit(1)
    ).drop("league", "band")
