"""Reports on finals and champions. A season has multiple finals when the data covers multiple leagues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, desc_nulls_first, when

from scorebook.distributed.sizing import prefilter_if_broadcastable
from scorebook.functions.arithmetic import alias_columns, percentage
from scorebook.functions.measures import in_inning, is_final
from scorebook.operators.reports.scoring import innings_totals
from scorebook.operators.reports.teams import league_standings, team_appearances


def finals_summary(matches: DataFrame) -> DataFrame:
    """Summarise each team's record in finals. A final without a winner counts as a loss for both teams."""
    reached = col("finals_reached")
    won = col("finals_won")
    return (
        team_appearances(matches.filter(is_final()))
        .groupBy("team")
        .agg(count("*").alias("finals_reached"), F.sum("won").alias("finals_won"))
        .select(
            "*",
            (reached - won).alias("finals_lost"),
            percentage(won, reached).alias("win_percentage"),
        )
        .orderBy(reached.desc(), won.desc(), "team")
    )


def champion_league_positions(matches: DataFrame) -> DataFrame:
    """Return each champion's league position that season, excluding champions with no league matches."""
    champions = matches.filter(is_final()).select("season", col("winner").alias("team"))
    return (
        champions.join(league_standings(matches), ["season", "team"])
        .select(
            "season",
            col("team").alias("champion"),
            col("league_position").alias("champion_league_position"),
            col("total_points").alias("champion_points"),
            col("total_wins").alias("champion_wins"),
        )
        .orderBy(desc("season"), "champion_league_position")
    )


def finals_target_analysis(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each final's target, innings scores and status: 'Chased' if the winner batted second, else 'Defended'."""
    outcome_cols = ["winner", "result_type", "result_margin"]
    runs = col("inning_runs")
    first_innings = F.sum(in_inning(1, runs))
    winner_chased = bool_or(in_inning(2, col("batting_team") == col("winner")))
    scores = {
        "first_innings_score": first_innings,
        "target_set": first_innings + 1,
        "second_innings_score": F.sum(in_inning(2, runs)),
    }
    finals = matches.filter(is_final())
    return (
        innings_totals(prefilter_if_broadcastable(deliveries, finals, "match_id"))
        .join(finals, "match_id")
        .groupBy("match_id", "season", "match_date", *outcome_cols)
        .agg(
            *alias_columns(scores),
            when(winner_chased, "Chased").otherwise("Defended").alias("chase_status"),
        )
        .orderBy(desc_nulls_first("season"), "match_id")
        .select("season", "match_date", *scores, *outcome_cols, "chase_status")
    )
