"""Bootstrap confidence intervals for strike rates, with the match as the resampling unit.

Matches with the same runs and balls are interchangeable, so Spark first aggregates each career into distinct scores
and their frequencies. That is a few thousand rows regardless of career length. Each resample is then one multinomial
draw over those scores, which is equivalent to sampling individual matches with replacement.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from scorebook.functions.arithmetic import total

_INTERVALS_SCHEMA = "batter string, match_count long, strike_rate double, rate_low double, rate_high double"


def _collect_career_scores(deliveries: DataFrame, min_runs: int) -> DataFrame:
    """Collect each qualifying batter's ``scores`` (runs, balls, matches), sorted to be independent of partitioning."""
    matches = col("matches")
    return (
        deliveries.filter(col("batter").isNotNull())
        .groupBy("batter", "match_id")
        .agg(total("batsman_runs").alias("runs"), count("*").alias("balls"))
        .groupBy("batter", "runs", "balls")
        .agg(count("*").alias("matches"))
        .groupBy("batter")
        .agg(
            F.sum(matches).alias("match_count"),
            F.sum(matches * col("runs")).alias("career_runs"),
            F.sum(matches * col("balls")).alias("career_balls"),
            sort_array(collect_list(struct("runs", "balls", "matches"))).alias(
                "scores"
            ),
        )
        .filter(col("career_runs") >= min_runs)
        .withColumn("strike_rate", 100 * col("career_runs") / col("career_balls"))
    )


def strike_rate_intervals(
    deliveries: DataFrame,
    min_runs: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
    resamples: int = 1000,
) -> DataFrame:
    """Return the strike rate and its percentile bootstrap interval for each batter with at least ``min_runs`` runs."""
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_interval(
        scores: pa.ListScalar, batter_seed: pa.Int64Scalar
    ) -> np.ndarray:
        runs, balls, matches = (column.to_numpy() for column in scores.values.flatten())
        rng = np.random.default_rng(batter_seed.as_py() % 2**64)
        draws = rng.multinomial(matches.sum(), matches / matches.sum(), resamples)
        return np.quantile(100.0 * (draws @ runs) / (draws @ balls), quantiles)

    def bootstrap_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = np.reshape(
                list(map(compute_interval, batch["scores"], batch["seed"])), (-1, 2)
            ).T
            yield batch.drop_columns(["scores", "seed"]).append_column(
                "rate_low", low
            ).append_column("rate_high", high)

    seed_col = xxhash64(lit(seed), "batter").alias("seed")
    careers = _collect_career_scores(deliveries, min_runs).select(
        "batter", "match_count", "strike_rate", "scores", seed_col
    )
    return careers.mapInArrow(bootstrap_batches, _INTERVALS_SCHEMA)
