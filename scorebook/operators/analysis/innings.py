"""Innings-level statistics: scorecards, partnerships and chase progress.

Deliveries are ordered by ``delivery_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    shiftright,
    struct,
    when,
)

from scorebook.distributed.joins import join_skewed
from scorebook.distributed.ordering import banded_running_totals
from scorebook.functions import measures
from scorebook.functions.arithmetic import (
    alias_columns,
    null_to_zero,
    sum_columns,
    total,
)
from scorebook.schemas import INNINGS_KEY

ID_BLOCK_BITS = 16


def with_id_block(deliveries: DataFrame) -> DataFrame:
    """Add ``id_block``, which buckets deliveries by ``delivery_id`` range.

    IDs are unique, so block size is bounded even for a corrupt match with millions of deliveries.
    """
    return deliveries.withColumn("id_block", shiftright("delivery_id", ID_BLOCK_BITS))


def with_innings_running_totals(
    deliveries: DataFrame, **increments: Column
) -> DataFrame:
    """Add a per-innings running total of each of ``increments``, including the current delivery.

    Requires the ``id_block`` column from ``with_id_block``.
    """
    return banded_running_totals(
        deliveries, INNINGS_KEY, "id_block", ["delivery_id"], **increments
    )


def batting_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return one row per innings and batter (striker or non-striker), with batting position, score and dismissal."""
    is_on_strike = col("end") == 0
    batter_rows = deliveries.select(
        "*", posexplode(array("batter", "non_striker")).alias("end", "player")
    )
    batter_stats = (
        batter_rows.filter(col("player").isNotNull())
        .withColumn("batsman_runs", when(is_on_strike, col("batsman_runs")))
        .groupBy(*INNINGS_KEY, "player")
        .agg(
            F.min("delivery_id").alias("arrived"),
            F.min(when(is_on_strike, col("delivery_id"))).alias("first_faced"),
            total("batsman_runs").alias("runs"),
            count_if(is_on_strike).alias("balls_faced"),
            measures.fours().alias("fours"),
            measures.sixes().alias("sixes"),
        )
    )
    dismissal = struct(
        "dismissal_kind",
        when(measures.is_bowlers_wicket(), col("bowler")).alias("dismissed_by"),
    )
    dismissals = (
        deliveries.filter(col("player_dismissed").isNotNull())
        .groupBy(*INNINGS_KEY, col("player_dismissed").alias("player"))
        .agg(min_by(dismissal, "delivery_id").alias("how_out"))
    )
    batting_order_window = Window.partitionBy(*INNINGS_KEY).orderBy(
        "arrived", asc_nulls_last("first_faced")
    )
    return batter_stats.join(dismissals, [*INNINGS_KEY, "player"], "left").select(
        *INNINGS_KEY,
        "player",
        row_number().over(batting_order_window).cast("long").alias("batting_position"),
        "runs",
        "balls_faced",
        "fours",
        "sixes",
        col("how_out").isNotNull().alias("is_out"),
        "how_out.*",
    )


def bowling_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return bowling figures per innings and bowler. A maiden is a complete over with no runs charged to the bowler."""
    aggregations = {
        "legal_balls": measures.legal_balls(),
        "runs_conceded": measures.runs_charged(),
        "wickets": measures.bowler_wickets(),
    }
    is_full_over = col("over_no").isNotNull() & (
        col("legal_balls") >= measures.BALLS_PER_OVER
    )
    return (
        deliveries.filter(col("bowler").isNotNull())
        .fillna(0, ["batsman_runs", "extra_runs"])
        .groupBy(*INNINGS_KEY, "bowler", "over_no")
        .agg(*alias_columns(aggregations))
        .groupBy(*INNINGS_KEY, "bowler")
        .agg(
            count_if(is_full_over & (col("runs_conceded") == 0)).alias("maidens"),
            *sum_columns(aggregations),
        )
        .withColumn("economy", measures.runs_per_over("runs_conceded", "legal_balls"))
        .select(
            *INNINGS_KEY,
            "bowler",
            "legal_balls",
            "maidens",
            "runs_conceded",
            "wickets",
            "economy",
        )
    )


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Split each innings into partnerships at its wickets. A wicket delivery belongs to the partnership it ends.

    After computing running totals, only deliveries that could start or end a partnership need to be aggregated.
    """
    is_wicket = col("is_wicket") == 1
    increments = {
        "fallen": is_wicket.cast("int"),
        "team_score": col("total_runs"),
        "team_balls": measures.is_legal_ball().cast("int"),
    }
    window = Window.partitionBy(*INNINGS_KEY, "id_block").orderBy("delivery_id")
    is_endpoint = (
        is_wicket
        | lag(is_wicket, default=True).over(window)
        | lead(is_wicket).over(window).isNull()
    )
    balls = with_innings_running_totals(
        with_id_block(deliveries).withColumn("at_edge", is_endpoint), **increments
    )

    def compute_delta(total_col: str) -> Column:
        previous_total = col(total_col) - null_to_zero(increments[total_col])
        return max_by(total_col, "delivery_id") - min_by(previous_total, "delivery_id")

    return (
        balls.filter("at_edge")
        .groupBy(
            *INNINGS_KEY, (col("fallen") + (~is_wicket).cast("int")).alias("stand_no")
        )
        .agg(
            min_by("batter", "delivery_id").alias("player_a"),
            min_by("non_striker", "delivery_id").alias("player_b"),
            compute_delta("team_score").alias("runs"),
            compute_delta("team_balls").alias("legal_balls"),
            max_by("team_score", "delivery_id").alias("team_score"),
            bool_or(is_wicket).alias("ended_by_wicket"),
        )
    )


def first_innings_scores(deliveries: DataFrame) -> DataFrame:
    """Return the total score of each first innings played, treating null runs as 0."""
    first_innings = deliveries.filter(col("inning") == 1)
    return first_innings.groupBy("match_id").agg(
        total("total_runs").alias("first_innings_score")
    )


def chase_progress(deliveries: DataFrame) -> DataFrame:
    """Return the state of the chase after each second-innings delivery.

    The target is the first-innings score plus one; rain rules are not applied.
    """

    def clamp_to_zero(value: Column) -> Column:
        return greatest(value, lit(0))

    increments = {
        "score": col("total_runs"),
        "wickets": col("is_wicket"),
        "balls": measures.is_legal_ball().cast("int"),
    }
    chases = with_innings_running_totals(
        with_id_block(deliveries.filter(col("inning") == 2)), **increments
    )
    return (
        join_skewed(chases, first_innings_scores(deliveries), "match_id")
        .select(
            "delivery_id",
            "match_id",
            (col("first_innings_score") + 1).alias("target"),
            "score",
            "wickets",
            clamp_to_zero(measures.BALLS_PER_INNINGS - col("balls")).alias(
                "balls_left"
            ),
        )
        .withColumn("runs_needed", clamp_to_zero(col("target") - col("score")))
        .withColumn(
            "required_rate", measures.runs_per_over("runs_needed", "balls_left")
        )
    )
