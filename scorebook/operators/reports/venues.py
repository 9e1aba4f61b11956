"""Match statistics by venue. Venues are keyed by the exact (venue, city) pair, without normalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from scorebook.functions.arithmetic import percentage, ratio
from scorebook.operators.reports.scoring import innings_scores

MIN_MATCHES = 10


def aggregate_venue_results(
    matches: DataFrame, min_matches: int = MIN_MATCHES, *extra_aggs: Column
) -> DataFrame:
    """Count matches hosted, won batting first and won chasing per qualifying venue, plus any ``extra_aggs``."""
    result_type = col("result_type")
    return (
        matches.groupBy("venue", "city")
        .agg(
            count("*").alias("total_matches"),
            count_if(result_type == "runs").alias("won_batting_first"),
            count_if(result_type == "wickets").alias("won_chasing"),
            *extra_aggs,
        )
        .filter(col("total_matches") >= min_matches)
    )


def venue_insights(
    matches: DataFrame, deliveries: DataFrame, min_matches: int = MIN_MATCHES
) -> DataFrame:
    """Compute win percentages and average innings scores for venues with at least ``min_matches`` matches.

    The averages are null when the venue or city is null.
    """
    has_location = col("venue").isNotNull() & col("city").isNotNull()
    score_cols_by_alias = {
        "avg_1st_innings_score": "first_innings_score",
        "avg_2nd_innings_score": "second_innings_score",
    }
    avg_exprs = [
        when(has_location, ratio(F.sum(score_col), count(score_col), places=1)).alias(
            name
        )
        for name, score_col in score_cols_by_alias.items()
    ]
    venue_stats = aggregate_venue_results(
        matches.join(innings_scores(deliveries), "match_id", "left"),
        min_matches,
        *avg_exprs,
    )
    return venue_stats.select(
        "venue",
        "city",
        "total_matches",
        "won_batting_first",
        "won_chasing",
        percentage("won_batting_first", "total_matches").alias("bat_first_win_pct"),
        percentage("won_chasing", "total_matches").alias("chase_win_pct"),
        *score_cols_by_alias,
    ).orderBy(desc("total_matches"), "venue", "city")
