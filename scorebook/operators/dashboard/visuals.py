"""Reshape reports into the source table for each dashboard visual."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    lower,
    median,
    when,
)

from scorebook.distributed.ordering import before
from scorebook.functions.arithmetic import null_to_zero, percentage, total
from scorebook.sources.scratch import materialize

HEADLINE_TOTALS = ("total_matches", "total_runs", "total_fours", "total_sixes")
SEASON_METRICS = ("total_runs", "season_run_rate", "total_fours", "total_sixes")

# Legend labels for the toss chart.
TOSS_WINNER_WON = "Toss Winner Won Match"
TOSS_WINNER_LOST = "Toss Winner Lost Match"


def tournament_totals(season_trends: DataFrame) -> DataFrame:
    """Sum the four KPI card metrics across all seasons in the report."""
    return season_trends.agg(*[total(name).alias(name) for name in HEADLINE_TOTALS])


def season_series(season_trends: DataFrame) -> DataFrame:
    """Unpivot the season report to long format, with one series per metric."""
    return season_trends.unpivot("season", SEASON_METRICS, "metric", "value")


def win_loss_breakdown(team_performance: DataFrame) -> DataFrame:
    """Return a 'won' and a 'lost' row for each team, ordered by descending win percentage."""
    outcome_cols = [col("matches_won").alias("won"), col("matches_lost").alias("lost")]
    unpivoted = team_performance.unpivot(
        ["team", "win_percentage"], outcome_cols, "outcome", "match_count"
    )
    return unpivoted.orderBy(desc("win_percentage"), "team", desc("outcome"))


def toss_outcome_split(toss_impact: DataFrame) -> DataFrame:
    """Count matches won by the toss winner versus all other matches, regardless of the toss decision."""
    matches = total("total_matches")
    wins = total("toss_winner_wins")
    return (
        toss_impact.agg(
            matches.alias("matches"),
            wins.alias(TOSS_WINNER_WON),
            (matches - wins).alias(TOSS_WINNER_LOST),
        )
        .unpivot(
            "matches", [TOSS_WINNER_WON, TOSS_WINNER_LOST], "outcome", "match_count"
        )
        .select(
            "outcome",
            "match_count",
            percentage("match_count", "matches").alias("share_pct"),
        )
    )


def search_players(
    report: DataFrame, column: str, search_terms: Iterable[str]
) -> DataFrame:
    """Return rows whose ``column`` contains a search term (case-insensitive), once per distinct matching term."""
    distinct_terms = array(*map(lit, dict.fromkeys(search_terms))).cast("array<string>")
    candidates = report.select(explode(distinct_terms).alias("search_text"), "*")
    return candidates.filter(lower(column).contains(lower("search_text")))


def combine_leaderboards(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Union the career batting and bowling leaderboards so that they can be searched together."""

    def normalize(
        report: DataFrame, name: str, player_col: str, metric_col: str
    ) -> DataFrame:
        return report.select(
            lit(name).alias("board"),
            col(player_col).alias("player"),
            "matches_played",
            col(metric_col).alias("tally"),
        )

    return normalize(batting, "batting", "batter", "total_runs").union(
        normalize(bowling, "bowling", "bowler", "wickets")
    )


def batting_quadrants(
    batting: DataFrame, cuts: tuple[float, float] | None = None
) -> DataFrame:
    """Label batters as high or low in runs and strike rate. A value equal to its threshold counts as high.

    The thresholds in ``cuts`` default to the exact medians. Spark computes these with one counter per distinct
    value, and integer run totals and two-decimal rates have low cardinality regardless of the number of batters.
    """
    batter_stats = batting.select("batter", "total_runs", "strike_rate")
    if cuts is None:
        batter_stats = materialize(batter_stats)
        cuts = [
            batter_stats.select(median(metric)).scalar()
            for metric in ("total_runs", "strike_rate")
        ]
    runs_label = when(col("total_runs") >= cuts[0], "high_runs").otherwise("low_runs")
    rate_label = when(col("strike_rate") >= cuts[1], "high_rate").otherwise("low_rate")
    return batter_stats.withColumn("quadrant", concat_ws("_", runs_label, rate_label))


def venue_bias(venue_results: DataFrame) -> DataFrame:
    """Return each venue's share of decided matches won defending and chasing, and which of the two it favours."""
    defended = col("won_batting_first")
    chased = col("won_chasing")
    return venue_results.select(
        "venue",
        "city",
        percentage(defended, defended + chased).alias("defend_share"),
        percentage(chased, defended + chased).alias("chase_share"),
        when(defended > chased, "defending")
        .when(chased > defended, "chasing")
        .otherwise("neutral")
        .alias("bias"),
    )


def top_venues(venues: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank venues by matches hosted. Tied venues share a rank.

    Ranks are computed from a histogram of match counts, which has fewer than sqrt(2n) rows for n matches.
    """
    rank_offset = F.sum("count").over(before(Window.orderBy(desc("total_matches"))))
    ranks = (
        venues.groupBy("total_matches")
        .count()
        .select("total_matches", (null_to_zero(rank_offset) + 1).alias("venue_rank"))
    )
    ranked = (
        venues.join(ranks, "total_matches")
        .select("venue", "city", "total_matches", "venue_rank")
        .orderBy("venue_rank", "venue", "city")
    )
    return ranked if limit is None else ranked.limit(limit)
