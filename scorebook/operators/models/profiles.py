"""Batter similarity and clustering based on scoring profiles rather than run totals."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count_if,
    lit,
    stddev_pop,
)

from scorebook.distributed.neighbours import distance, nearest_neighbours
from scorebook.functions import measures
from scorebook.sources.scratch import materialize_with_metrics

SHARES = ("dots", "fours", "sixes", "dismissals")
MIN_BALLS = 300

_PROFILES_PER_TASK = 200_000
_MIN_TASKS = 8
_CLUSTERING_ATTEMPTS = 5


def build_scoring_profiles(
    deliveries: DataFrame, min_balls: int = MIN_BALLS
) -> tuple[DataFrame, int]:
    """Return the standardised ``SHARES`` of batters who faced at least ``min_balls`` balls, and the batter count."""
    counts = (
        count_if(col("batsman_runs") == 0),
        measures.fours(),
        measures.sixes(),
        measures.dismissals(),
    )
    shares, metrics = materialize_with_metrics(
        deliveries.filter(col("batter").isNotNull())
        .groupBy("batter")
        .agg(
            F.count("*").alias("balls_faced"),
            *[
                (count / F.count("*")).alias(name)
                for name, count in zip(SHARES, counts)
            ],
        )
        .filter(col("balls_faced") >= min_balls),
        batters=F.count("*"),
        **{f"{name}_mean": avg(name) for name in SHARES},
        **{f"{name}_spread": stddev_pop(name) for name in SHARES},
    )
    standardised = {
        name: _standardise(name, metrics[f"{name}_mean"], metrics[f"{name}_spread"])
        for name in SHARES
    }
    return shares.withColumns(standardised), metrics["batters"]


def _standardise(name: str, mean: float | None, stddev: float | None) -> Column:
    """Return the z-score of a column, or 0 if the column is constant.

    The statistics are rounded for reproducibility, because the last digits of a parallel sum depend on task order.
    """
    if (stddev or 0.0) < 1e-14:
        return lit(0.0)
    return (col(name) - float(f"{mean:.12e}")) / float(f"{stddev:.12e}")


def similar_batters(
    deliveries: DataFrame, num_neighbours: int = 5, min_balls: int = MIN_BALLS
) -> DataFrame:
    """Find each qualifying batter's nearest neighbours by scoring profile."""
    profiles, _ = build_scoring_profiles(deliveries, min_balls)
    return nearest_neighbours(profiles, "batter", SHARES, num_neighbours)


def batter_style_clusters(
    deliveries: DataFrame, k: int = 4, min_balls: int = MIN_BALLS, seed: int = 0
) -> DataFrame:
    """Cluster batters into ``k`` styles with k-means and compute each batter's distance to their cluster centroid."""
    profiles, num_batters = build_scoring_profiles(deliveries, min_balls)
    clustered = (
        _assign_clusters(profiles, num_batters, k, seed)
        if num_batters
        else profiles.withColumn("style", lit(0))
    )
    centroids = clustered.groupBy("style").agg(
        *[avg(name).alias(f"mean_{name}") for name in SHARES]
    )
    dist = distance(
        [col(name) for name in SHARES], [col(f"mean_{name}") for name in SHARES]
    )
    return clustered.join(broadcast(centroids), "style").select(
        "batter", "balls_faced", "style", dist.alias("distance")
    )


def _assign_clusters(
    profiles: DataFrame, num_batters: int, k: int, seed: int
) -> DataFrame:
    """Add the k-means cluster label as ``style``.

    Rows are repartitioned and sorted first, because k-means initialisation depends on partitioning and row order.
    """
    num_partitions = max(num_batters // _PROFILES_PER_TASK, _MIN_TASKS)
    partitioned = profiles.repartition(num_partitions, "batter").sortWithinPartitions(
        "batter"
    )
    points = VectorAssembler(inputCols=list(SHARES), outputCol="features").transform(
        partitioned
    )
    for attempt in range(_CLUSTERING_ATTEMPTS):
        k_means = KMeans(
            k=k, seed=seed + attempt, initSteps=2 + attempt, maxIter=200, tol=5e-3
        )
        model = k_means.setPredictionCol("style").fit(points)
        clustered, metrics = materialize_with_metrics(
            model.transform(points).drop("features"), used=collect_set("style")
        )
        if len(metrics["used"]) == k or model.summary.trainingCost < 1e-12:
            break
    return clustered
