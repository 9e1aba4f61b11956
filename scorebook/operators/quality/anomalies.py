"""Anomaly detection for matches with likely scoring errors in their ball-by-ball data.

A match is flagged if it fails a validation rule, such as a total that is not the sum of its parts, or if one of
its event counts is an outlier for the season.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    lit,
    log,
    percentile,
    signum,
    sort_array,
    sqrt,
    struct,
    when,
)

from scorebook.distributed.joins import join_skewed
from scorebook.functions import measures
from scorebook.functions.arithmetic import all_not_null, alias_columns, sum_columns
from scorebook.schemas import INNINGS_KEY
from scorebook.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _event_count_aggregates() -> dict[str, Column]:
    runs = col("batsman_runs")
    return {
        "dot_balls": count_if(runs == 0),
        "singles": count_if(runs == 1),
        "twos_and_threes": count_if(runs.isin(2, 3)),
        "fours": measures.fours(),
        "sixes": measures.sixes(),
        "wickets": F.sum("is_wicket"),
        "extras": F.count("extra_type"),
        "missing_values": count_if(
            ~all_not_null("over_no", "batter", "bowler", "batsman_runs", "total_runs")
        ),
    }


def _invalid_ball_conditions() -> dict[str, Column]:
    runs = col("batsman_runs").cast("long")
    extras = col("extra_runs")
    return {
        "total_does_not_add_up": runs + extras != col("total_runs"),
        "negative_runs": (runs < 0) | (extras < 0),
        "runs_off_a_wide": (col("extra_type") == "wides") & (runs > 0),
        "dismissal_without_wicket": all_not_null("player_dismissed")
        & (col("is_wicket") == 0),
        "impossible_over": ~col("over_no").between(0, measures.DEATH_OVERS.last_over),
    }


def _aggregate_match_counts(deliveries: DataFrame) -> DataFrame:
    """Aggregate ball and event counts per match, and list the failed validation rules in ``faults``."""
    counts = {"balls": F.count("*"), **_event_count_aggregates()}
    dismissed = count_if(
        (col("is_wicket") == 1) & (col("dismissal_kind") != "retired hurt")
    )
    over_checks = {
        name: bool_or(condition)
        for name, condition in _invalid_ball_conditions().items()
    }
    over_checks["over_listed_twice"] = (
        count_if(all_not_null("over_no") & (col("ball") == 1)) > 1
    )
    innings_checks = {name: bool_or(name) for name in over_checks}
    innings_checks["too_many_wickets"] = (
        F.sum("dismissed") > measures.WICKETS_PER_INNINGS
    )
    failed_checks = array_compact(
        array(*[when(bool_or(name), name) for name in innings_checks])
    )
    return (
        deliveries.groupBy(*INNINGS_KEY, "over_no")
        .agg(*alias_columns(counts | over_checks), dismissed.alias("dismissed"))
        .groupBy(*INNINGS_KEY)
        .agg(*sum_columns(counts), *alias_columns(innings_checks))
        .groupBy("match_id")
        .agg(*sum_columns(counts), failed_checks.alias("faults"))
    )


def _poisson_deviance_residual(count: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, which is like a z-score but also suits rare events and short matches."""
    deviance = 2 * (
        when(count > 0, count * log(count / expected)).otherwise(0.0) - count + expected
    )
    return signum(count - expected) * sqrt(greatest(deviance, lit(0.0)))


def flag_unusual_matches(
    matches: DataFrame, deliveries: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return ``anomaly_score``, ``flagged`` and the review ``reasons`` for each match that has deliveries.

    Event rates and overdispersion are estimated per season, the latter from quartiles to be robust to outliers.
    The anomaly score is the match's largest absolute robust z-score across event types.
    """
    seasons = matches.select("match_id", "season")
    match_counts = materialize(
        _aggregate_match_counts(deliveries).join(seasons, "match_id", "left")
    )
    events = match_counts.unpivot(
        ["match_id", "season", "balls"],
        list(_event_count_aggregates()),
        "event",
        "count",
    )
    events = events.withColumn("peers", struct("season", "event"))
    rates = events.groupBy("peers").agg((F.sum("count") / F.sum("balls")).alias("rate"))
    residuals = join_skewed(events, rates, "peers").withColumn(
        "surprise", _poisson_deviance_residual(col("count"), col("rate") * col("balls"))
    )

    # Rounding reduces cardinality, which makes exact, deterministic quartiles cheap to compute.
    quartiles = percentile(F.round("surprise", 2), [0.25, 0.5, 0.75])
    robust_stddev = greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(1.0))
    baselines = residuals.groupBy("peers").agg(
        quartiles[1].alias("centre"), robust_stddev.alias("spread")
    )
    z_score = (col("surprise") - col("centre")) / col("spread")
    outlier_label = when(
        F.abs(z_score) >= threshold,
        concat(when(z_score > 0, "many_").otherwise("few_"), "event"),
    )
    scores = join_skewed(residuals, baselines, "peers").groupBy("match_id")
    scores = scores.agg(
        F.max(F.abs(z_score)).alias("anomaly_score"),
        sort_array(collect_list(outlier_label)).alias("oddities"),
    )

    reasons = concat("faults", "oddities")
    return match_counts.join(scores, "match_id").select(
        "match_id",
        "season",
        col("balls").alias("delivery_count"),
        "anomaly_score",
        (array_size(reasons) > 0).alias("flagged"),
        array_join(reasons, ",").alias("reasons"),
    )
