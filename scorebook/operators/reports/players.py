"""Batting and bowling leaderboards: over a career, per season and per phase of the innings.

All deliveries are included unless ``within`` restricts them to a subset of matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    desc_nulls_last,
)

from scorebook.distributed.joins import first_per_group
from scorebook.distributed.sizing import prefilter_if_broadcastable
from scorebook.functions import measures
from scorebook.functions.arithmetic import alias_columns, ratio, sum_columns
from scorebook.functions.measures import DEATH_OVERS, POWERPLAY, Phase


def _aggregate_player_totals(
    deliveries: DataFrame,
    player_col: str,
    sum_exprs: dict[str, Column],
    within: DataFrame | None,
    group_cols: Sequence[str],
) -> DataFrame:
    """Aggregate the additive ``sum_exprs`` and ``matches_played`` by player and the match columns in ``group_cols``.

    Pre-aggregating by match and player gives an exact match count without a distinct count, reduces skew on the
    player key, and avoids joining individual deliveries to the matches.
    """
    if within is not None and not group_cols:
        deliveries = prefilter_if_broadcastable(deliveries, within, "match_id")
    per_match = deliveries.groupBy("match_id", player_col).agg(
        *alias_columns(sum_exprs)
    )
    if within is not None:
        per_match = per_match.join(
            within.select("match_id", *group_cols),
            "match_id",
            "inner" if group_cols else "left_semi",
        )
    return per_match.groupBy(*group_cols, player_col).agg(
        count("*").alias("matches_played"), *sum_columns(sum_exprs)
    )


def batting_figures(
    deliveries: DataFrame,
    within: DataFrame | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute all batting measures per batter. Every delivery counts as a ball faced, including wides.

    Reports select from this result, and Spark prunes any unused measures and input columns.
    """
    sum_exprs = {
        "runs": F.sum("batsman_runs"),
        "balls_faced": count("*"),
        "fours": measures.fours(),
        "sixes": measures.sixes(),
        "dismissals": measures.dismissals(),
    }
    return _aggregate_player_totals(
        deliveries, "batter", sum_exprs, within, group_cols
    ).withColumns(
        {
            "strike_rate": measures.strike_rate("runs", "balls_faced"),
            "average": ratio("runs", "dismissals"),
        }
    )


def bowling_figures(
    deliveries: DataFrame,
    within: DataFrame | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute all bowling measures per bowler.

    There are two economy measures: ``economy_rate`` excludes all extras, and ``economy`` includes wides and no-balls.
    """
    sum_exprs = {
        "wickets": measures.bowler_wickets(),
        "balls_bowled": measures.legal_balls(),
        "runs_off_the_bat": measures.runs_off_the_bat(),
        "runs_conceded": measures.runs_charged(),
    }
    return _aggregate_player_totals(
        deliveries, "bowler", sum_exprs, within, group_cols
    ).withColumns(
        {
            "economy_rate": measures.runs_per_over("runs_off_the_bat", "balls_bowled"),
            "economy": measures.runs_per_over("runs_conceded", "balls_bowled"),
            "bowling_average": ratio("runs_conceded", "wickets"),
            "strike_rate": ratio("balls_bowled", "wickets"),
        }
    )


def run_scorers(
    deliveries: DataFrame, min_runs: int = 1000, within: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``orange_cap``, unsorted."""
    leaders = batting_figures(deliveries, within).filter(col("runs") >= min_runs)
    return leaders.select(
        "batter",
        "matches_played",
        col("runs").alias("total_runs"),
        "fours",
        "sixes",
        "strike_rate",
    )


def wicket_takers(
    deliveries: DataFrame, min_wickets: int = 50, within: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``purple_cap``, unsorted."""
    leaders = bowling_figures(deliveries, within).filter(col("wickets") >= min_wickets)
    return leaders.select("bowler", "matches_played", "wickets", "economy_rate")


def orange_cap(
    deliveries: DataFrame, min_runs: int = 1000, within: DataFrame | None = None
) -> DataFrame:
    """Return the career batting leaderboard."""
    return run_scorers(deliveries, min_runs, within).orderBy(
        desc("total_runs"), "batter"
    )


def purple_cap(
    deliveries: DataFrame, min_wickets: int = 50, within: DataFrame | None = None
) -> DataFrame:
    """Return the career bowling leaderboard."""
    return wicket_takers(deliveries, min_wickets, within).orderBy(
        desc("wickets"), "bowler"
    )


def orange_cap_by_season(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the top run scorer of each season, breaking ties by name."""
    sort_order = [desc_nulls_last("runs"), asc_nulls_last("batter")]
    return (
        first_per_group(
            batting_figures(deliveries, matches, ["season"]), ["season"], sort_order
        )
        .withColumnsRenamed({"batter": "orange_cap_winner", "runs": "total_runs"})
        .select(
            "season", "orange_cap_winner", "total_runs", "matches_played", "strike_rate"
        )
        .orderBy(desc_nulls_first("season"))
    )


def purple_cap_by_season(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the top wicket taker of each season, breaking ties by lowest rounded economy rate, then name."""
    sort_order = [
        desc("wickets"),
        asc_nulls_last("economy_rate"),
        asc_nulls_last("bowler"),
    ]
    return (
        first_per_group(
            bowling_figures(deliveries, matches, ["season"]), ["season"], sort_order
        )
        .select(
            "season",
            col("bowler").alias("purple_cap_winner"),
            "wickets",
            "matches_played",
            "economy_rate",
        )
        .orderBy(desc_nulls_first("season"))
    )


def _prefix_with_phase(phase: Phase, *col_names: str) -> list[Column]:
    return [col(name).alias(f"{phase.name}_{name}") for name in col_names]


def phase_batting_stats(
    deliveries: DataFrame, phase: Phase, min_runs: int, within: DataFrame | None = None
) -> DataFrame:
    """Return the batting leaders for a range of overs, with scoring columns prefixed by the phase name."""
    leaders = batting_figures(deliveries.filter(phase.holds_ball()), within).filter(
        col("runs") >= min_runs
    )
    scoring_cols = _prefix_with_phase(phase, "runs", "balls_faced", "strike_rate")
    report = leaders.select(
        "batter",
        "matches_played",
        *scoring_cols,
        "dismissals",
        *_prefix_with_phase(phase, "average"),
    )
    return report.orderBy(desc(f"{phase.name}_runs"), "batter")


def phase_bowling_stats(
    deliveries: DataFrame,
    phase: Phase,
    min_wickets: int,
    within: DataFrame | None = None,
) -> DataFrame:
    """Return the bowling leaders for a range of overs, with measure columns prefixed by the phase name."""
    leaders = bowling_figures(deliveries.filter(phase.holds_ball()), within).filter(
        col("wickets") >= min_wickets
    )
    measure_cols = _prefix_with_phase(
        phase,
        "wickets",
        "balls_bowled",
        "runs_conceded",
        "economy",
        "bowling_average",
        "strike_rate",
    )
    return leaders.select("bowler", "matches_played", *measure_cols).orderBy(
        desc(f"{phase.name}_wickets"), "bowler"
    )


def powerplay_batting_stats(
    deliveries: DataFrame, min_runs: int = 300, within: DataFrame | None = None
) -> DataFrame:
    return phase_batting_stats(deliveries, POWERPLAY, min_runs, within)


def powerplay_bowling_stats(
    deliveries: DataFrame, min_wickets: int = 15, within: DataFrame | None = None
) -> DataFrame:
    return phase_bowling_stats(deliveries, POWERPLAY, min_wickets, within)


def death_overs_batting_stats(
    deliveries: DataFrame, min_runs: int = 300, within: DataFrame | None = None
) -> DataFrame:
    return phase_batting_stats(deliveries, DEATH_OVERS, min_runs, within)


def death_overs_bowling_stats(
    deliveries: DataFrame, min_wickets: int = 20, within: DataFrame | None = None
) -> DataFrame:
    return phase_bowling_stats(deliveries, DEATH_OVERS, min_wickets, within)
