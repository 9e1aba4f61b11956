"""Player career statistics, aggregated across matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    least,
    lit,
    split,
    when,
)

from scorebook.distributed.joins import join_skewed, first_per_group
from scorebook.distributed.ordering import consecutive_runs, moving_sum, running_totals
from scorebook.functions import measures
from scorebook.functions.arithmetic import all_not_null, alias_columns, ratio, total
from scorebook.functions.cleaning import FIELDER_SEPARATOR

PLAYING_ORDER = ("match_date", "match_id")

# The dismissal kinds counted towards each fielding metric.
FIELDING_CREDITS = {
    "catches": ("caught", "caught and bowled"),
    "stumpings": ("stumped",),
    "run_outs": ("run out",),
}


def match_dates(matches: DataFrame) -> DataFrame:
    return matches.filter(col("match_date").isNotNull()).select(*PLAYING_ORDER)


def line_ups(deliveries: DataFrame) -> DataFrame:
    """Return distinct (match_id, player, team) rows for batters, non-strikers and bowlers, excluding null names."""
    partnerships = deliveries.select(
        "match_id", "batter", "non_striker", "batting_team"
    ).distinct()
    batters = partnerships.select(
        "match_id", explode(array("batter", "non_striker")), "batting_team"
    )
    appearances = batters.union(
        deliveries.select("match_id", "bowler", "bowling_team")
    ).toDF("match_id", "player", "team")
    return appearances.filter(all_not_null("player", "team")).distinct()


def batter_bowler_matchups(deliveries: DataFrame) -> DataFrame:
    """Aggregate statistics per batter-bowler pair, including the batter's strike rate against all other bowlers."""
    aggregates = {"balls_faced": count("*"), "runs": total("batsman_runs")}
    valid_deliveries = deliveries.filter(all_not_null("batter", "bowler"))
    matchups = valid_deliveries.groupBy("batter", "bowler").agg(
        countDistinct("match_id").alias("match_count"),
        *alias_columns(aggregates),
        measures.bowler_wickets().alias("dismissals"),
    )
    career_totals = valid_deliveries.groupBy("batter").agg(
        *[expr.alias(f"career_{name}") for name, expr in aggregates.items()]
    )
    totals_vs_others = [
        col(f"career_{name}") - col(name) for name in ("runs", "balls_faced")
    ]
    return join_skewed(matchups, career_totals, "batter").select(
        *matchups.columns,
        measures.strike_rate("runs", "balls_faced").alias("strike_rate"),
        measures.strike_rate(*totals_vs_others).alias("strike_rate_vs_others"),
    )


def fielding_leaders(deliveries: DataFrame) -> DataFrame:
    """Count catches, stumpings and run outs per player. Caught and bowled is always credited to the bowler alone."""
    kind = col("dismissal_kind")
    fielders = array_distinct(array_remove(split("fielder", FIELDER_SEPARATOR), ""))
    credited_players = when(kind == "caught and bowled", array("bowler")).otherwise(
        fielders
    )
    is_fielding_dismissal = kind.isin(
        [name for kinds in FIELDING_CREDITS.values() for name in kinds]
    )
    return (
        deliveries.filter((col("is_wicket") == 1) & is_fielding_dismissal)
        .select(kind, explode(credited_players).alias("player"))
        .dropna()
        .groupBy("player")
        .agg(
            *[
                count_if(kind.isin(*kinds)).alias(metric)
                for metric, kinds in FIELDING_CREDITS.items()
            ],
            count("*").alias("total_dismissals"),
        )
    )


def career_progress(
    matches: DataFrame,
    deliveries: DataFrame,
    window_size: int = 5,
    milestone_step: int = 1000,
) -> DataFrame:
    """Compute each batter's cumulative runs, moving average and any newly reached milestone for each dated match."""
    scores = (
        deliveries.filter(col("batter").isNotNull())
        .groupBy("batter", "match_id")
        .agg(total("batsman_runs").alias("runs"))
        .join(match_dates(matches), "match_id")
    )
    career_totals = running_totals(
        scores,
        ["batter"],
        PLAYING_ORDER,
        career_match_no=lit(1),
        career_runs=col("runs"),
    )
    career_runs = col("career_runs")
    latest_milestone = career_runs - career_runs % milestone_step
    is_new_milestone = (latest_milestone >= milestone_step) & (
        latest_milestone > career_runs - col("runs")
    )
    return moving_sum(
        career_totals, ["batter"], "career_match_no", "runs", window_size, "recent_runs"
    ).select(
        "batter",
        "match_id",
        "match_date",
        "career_match_no",
        "runs",
        "career_runs",
        ratio("recent_runs", least("career_match_no", lit(window_size))).alias(
            "recent_mean"
        ),
        when(is_new_milestone, latest_milestone).alias("milestone"),
    )


def player_team_history(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 player dimension: one row per continuous spell with a team, valid until the next begins."""
    player_teams = first_per_group(
        line_ups(deliveries), ["match_id", "player"], ["team"]
    )
    spells = consecutive_runs(
        player_teams.join(match_dates(matches), "match_id"),
        ["player"],
        PLAYING_ORDER,
        "team",
    ).select(
        "player",
        col("run_no").alias("spell_no"),
        "team",
        col("first.match_date").alias("valid_from"),
        col("run_length").alias("match_count"),
    )
    end_dates = spells.select(
        "player",
        (col("spell_no") - 1).alias("spell_no"),
        col("valid_from").alias("valid_to"),
    )
    return spells.join(end_dates, ["player", "spell_no"], "left").select(
        "player", "spell_no", "team", "valid_from", "valid_to", "match_count"
    )
