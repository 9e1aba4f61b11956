"""Team ratings adjusted for opponent strength."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    inline,
    lit,
    log,
    struct,
    when,
)

from scorebook.distributed import linear
from scorebook.distributed.joins import union_all
from scorebook.functions import measures
from scorebook.functions.arithmetic import clamp, null_to_zero, sigmoid
from scorebook.schemas import DOUBLE, INT, LONG, TEXT, make_struct
from scorebook.sources.file_formats import empty_frame
from scorebook.sources.scratch import materialize, materialize_with_metrics

MAX_NEWTON_STEPS = 100

INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
YEARLY_RATINGS_SCHEMA = make_struct(
    team=TEXT, year=INT, match_count=LONG, rating_before=DOUBLE, rating_after=DOUBLE
)


def _aggregate_head_to_head(matches: DataFrame, *keys: Column) -> DataFrame:
    """Aggregate match count and score by team, opponent and ``keys``. A win scores 1, a loss 0 and no winner 0.5."""
    sides = [
        struct(col(a).alias("team"), col(b).alias("opponent"))
        for a, b in (("team1", "team2"), ("team2", "team1"))
    ]
    winner = col("winner")
    score = (
        when(winner == col("team"), 1.0)
        .when(winner == col("opponent"), 0.0)
        .otherwise(0.5)
    )
    both_sides = matches.filter(measures.has_distinct_teams()).select(
        "*", inline(array(*sides))
    )
    return both_sides.groupBy("team", "opponent", *keys).agg(
        count("*").alias("matches"), F.sum(score).alias("score")
    )


def _with_both_ratings(pairings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``rating`` and ``opponent_rating``. Both joins use the same lookup plan, so Spark computes it once."""
    lookup = ratings.select(col("team").alias("rated"), col("rating").alias("found"))
    for join_key, rating_col in (("team", "rating"), ("opponent", "opponent_rating")):
        pairings = pairings.join(lookup, col(join_key) == col("rated"), "left")
        pairings = pairings.withColumnRenamed("found", rating_col).drop("rated")
    return pairings


def team_strength_ratings(
    matches: DataFrame, prior_wins: int = 5, tolerance: float = 2e-3
) -> DataFrame:
    """Fit a Bradley-Terry model, where a team of strength s beats one of strength t with probability s / (s + t).

    As a prior, each team gets ``prior_wins`` wins and as many losses against a team of strength 1. This keeps the
    strengths of unbeaten teams finite and separate leagues comparable. Log-strengths are fitted by Newton's method to
    within ``tolerance``. The standard fixed-point update would need hundreds of iterations for teams with many matches.
    """
    pairings = materialize(
        _aggregate_head_to_head(matches.filter(measures.has_valid_winner()))
    )
    played = col("match_count")
    wins = col("wins")
    rating = col("rating")
    team_totals = pairings.groupBy("team").agg(
        F.sum("matches").alias("match_count"), F.sum("score").alias("wins")
    )
    ratings = materialize(
        team_totals.withColumn(
            "rating", log((wins + prior_wins) / (played - wins + prior_wins))
        )
    )

    win_prob = sigmoid(rating - col("opponent_rating"))
    prior_win_prob = sigmoid(rating)
    prior_curvature = 2 * prior_wins * prior_win_prob * (1 - prior_win_prob)
    for _ in range(MAX_NEWTON_STEPS):
        rated_pairings = materialize(
            _with_both_ratings(pairings, ratings).withColumns(
                {
                    "expected": col("matches") * win_prob,
                    "weight": -col("matches") * win_prob * (1 - win_prob),
                }
            )
        )
        equations, metrics = materialize_with_metrics(
            rated_pairings.groupBy(col("team").alias("node"), "rating").agg(
                F.sum("matches").alias("match_count"),
                F.sum("score").cast("long").alias("wins"),
                (
                    F.sum("score")
                    - F.sum("expected")
                    + prior_wins * (1 - 2 * prior_win_prob)
                ).alias("constant"),
                (prior_curvature - F.sum("weight")).alias("diagonal"),
                prior_curvature.alias("margin"),
            ),
            error=F.max(F.abs("constant") / col("margin")),
        )
        if (metrics["error"] or 0.0) <= tolerance:
            return equations.select(
                col("node").alias("team"), played, wins, exp(rating).alias("strength")
            )
        off_diagonal = rated_pairings.select(
            col("opponent").alias("source"), col("team").alias("target"), "weight"
        )
        # Far from convergence, an approximate solve is sufficient. Clamp the step to avoid overshooting.
        steps = linear.solve(
            equations,
            partial(linear.times, off_diagonal),
            max(metrics["error"] / 30, tolerance / 2),
        )
        step = clamp("solution", -1.0, 1.0)
        ratings = steps.select(
            col("node").alias("team"), (rating + step).alias("rating")
        )
    raise linear.NotConvergedError(
        f"team strengths did not settle in {MAX_NEWTON_STEPS} steps"
    )


def team_ratings_by_year(
    matches: DataFrame, responsiveness: float = 200.0
) -> DataFrame:
    """Compute Elo ratings, updated yearly by ``responsiveness`` times the mean of actual minus expected score.

    Each year depends on the previous one, so years run sequentially. Within a year, all teams are rated in parallel.
    """
    eligible = matches.filter(
        col("match_date").isNotNull()
        & (measures.has_valid_winner() | (col("result_type") == "tie"))
    )
    pairings, metrics = materialize_with_metrics(
        _aggregate_head_to_head(
            eligible, F.year("match_date").alias("year")
        ).sortWithinPartitions("year"),
        years=collect_set("year"),
    )
    rating_diff = coalesce("opponent_rating", lit(INITIAL_RATING)) - coalesce(
        "rating", lit(INITIAL_RATING)
    )
    residual = col("score") - col("matches") / (
        1 + F.pow(lit(10.0), rating_diff / RATING_SCALE)
    )
    rating_before = coalesce(F.max("rating"), lit(INITIAL_RATING))
    yearly_aggs = [
        F.sum("matches").alias("match_count"),
        rating_before.alias("rating_before"),
        (
            rating_before
            + null_to_zero(responsiveness * F.sum("surprise") / F.sum("matches"))
        ).alias("rating_after"),
    ]
    latest = empty_frame(matches.sparkSession, YEARLY_RATINGS_SCHEMA)
    history = [latest]
    for year in sorted(metrics["years"]):
        ratings = latest.select("team", col("rating_after").alias("rating"))
        rated_pairings = _with_both_ratings(
            pairings.filter(col("year") == year), ratings
        )
        results = rated_pairings.select("team", "matches", residual.alias("surprise"))
        latest = materialize(
            results.unionByName(ratings, allowMissingColumns=True)
            .groupBy("team")
            .agg(*yearly_aggs)
        )
        history.append(latest.withColumn("year", lit(year)))
    return union_all(history).filter(col("match_count").isNotNull())
