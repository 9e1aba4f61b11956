"""Iterative join-based graph algorithms. Each pass is written to the checkpoint directory to avoid recomputation."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from scorebook.distributed.joins import join_skewed
from scorebook.sources.scratch import materialize, materialize_with_metrics

ENDPOINT_COLUMNS = ("source", "target")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (source, target) edge in both directions, preserving the other columns."""
    return edges.unionByName(
        edges.withColumns({"source": col("target"), "target": col("source")})
    )


def assign_node_ids(nodes: DataFrame) -> DataFrame:
    """Add a unique numeric ``node`` id. Iterative joins are much faster on numeric keys than on names."""
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def _distinct_edges(raw_edges: DataFrame) -> tuple[DataFrame, int]:
    edges = raw_edges.filter(col("source") != col("target"))
    edges = edges.select(
        least(*ENDPOINT_COLUMNS).alias("source"),
        greatest(*ENDPOINT_COLUMNS).alias("target"),
    ).distinct()
    materialized, metrics = materialize_with_metrics(edges, count=count("*"))
    return materialized, metrics["count"]


def _select_representatives(edges: DataFrame, seed: int, hops: int) -> DataFrame:
    """Set each node's ``component`` to the node with the smallest seeded hash within ``hops`` hops."""

    def hash_priority(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("number"), col(endpoint).alias("holder")
        )

    def min_per_node(candidates: DataFrame, priority: Column) -> DataFrame:
        endpoints = candidates.select(
            explode(array(*ENDPOINT_COLUMNS)).alias("node"), priority.alias("ticket")
        )
        return endpoints.groupBy("node").agg(F.min("ticket").alias("ticket"))

    best = min_per_node(edges, least(*map(hash_priority, ENDPOINT_COLUMNS)))
    for _ in range(hops - 1):
        best = min_per_node(
            join_skewed(
                symmetrize_edges(edges), best.toDF("source", "ticket"), "source"
            ),
            col("ticket"),
        )
    return best.select("node", col("ticket.holder").alias("component"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        col("node").alias("_node"), col("component").alias("_leader")
    )
    joined = df.join(lookup, col(column) == col("_node"), "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)


def connected_components(
    nodes: DataFrame, id_col: str, raw_edges: DataFrame, hops: int = 3
) -> DataFrame:
    """Add a ``component`` column to ``nodes`` containing a representative node of each connected component.

    Uses randomized contraction: each pass merges every node into the nearby node with the smallest hash.
    The graph shrinks by a constant factor regardless of topology, so even a long chain needs O(log n) passes
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The first pass searches one
    hop. Later passes run on a much smaller graph and search ``hops`` hops to converge faster.
    """
    contractions = []
    edges, edge_count = _distinct_edges(raw_edges)
    while edge_count:
        mapping = materialize(
            _select_representatives(
                edges, len(contractions), hops if contractions else 1
            )
        )
        contractions.append(mapping)
        edges, edge_count = _distinct_edges(
            _relabel(_relabel(edges, "source", mapping), "target", mapping)
        )

    labelled = nodes.withColumn("component", col(id_col))
    if not contractions:
        return labelled
    final_mapping = contractions.pop()
    for mapping in reversed(contractions):
        final_mapping = _relabel(mapping, "component", final_mapping)
    return _relabel(labelled, "component", final_mapping)


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve (source, target) pointers to terminal nodes. Returns the columns source, target, steps and ended.

    Sources must be unique. A node is terminal if it points to itself or to nothing; ``ended`` is false for chains
    that reach a cycle. Pointer jumping doubles the distance covered in each pass. If a pass resolves no new chain,
    only cycles remain, because a longer terminating chain would have a suffix short enough to resolve in that pass.
    """
    has_next = col("source") != col("target")
    chains = pointers.select(
        *ENDPOINT_COLUMNS,
        has_next.cast("long").alias("steps"),
        (~has_next).alias("ended")
    )
    prev_unresolved = None
    while True:
        successors = chains.select(
            col("source").alias("_at"),
            struct("target", "steps", "ended").alias("_onward"),
        )
        extended = chains.join(successors, col("target") == col("_at"), "left").select(
            "source",
            coalesce("_onward.target", "target").alias("target"),
            (col("steps") + coalesce("_onward.steps", lit(0))).alias("steps"),
            coalesce("_onward.ended", lit(True)).alias("ended"),
        )
        chains, metrics = materialize_with_metrics(
            extended, open=count_if(~col("ended"))
        )
        if metrics["open"] in (0, prev_unresolved):
            return chains
        prev_unresolved = metrics["open"]


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-3,
    steps_per_pass: int = 8,
) -> DataFrame:
    """Add a PageRank ``score`` to nodes from ``assign_node_ids``.

    Each (source, target) edge has its transition probability in ``chance``. Iterates x = 1 + damping * P'x, whose
    solution is proportional to PageRank even with dangling nodes, so the steps of a pass need no global sum between
    them and share one shuffle of the edges. Stops once the maximum relative change, extrapolated as a geometric
    series, is within ``tolerance``.
    """
    # Zero-probability self-loops retain every node and its previous value in each step.
    self_loops = nodes.select("node", "node", lit(0.0))
    weights = materialize(
        edges.select(*ENDPOINT_COLUMNS, (damping * col("chance")).alias("share")).union(
            self_loops
        )
    )
    aggs = [
        expr("1 + sum(share * value) AS value"),
        expr("max(if(source = target, value, NULL)) AS previous"),
    ]
    ranks = nodes.select(
        col("node").alias("source"), lit(1 / (1 - damping)).alias("value")
    )
    error = math.inf
    while error > tolerance:
        remaining_steps = math.log(error / tolerance, 1 / damping)
        for _ in range(math.ceil(min(remaining_steps, steps_per_pass))):
            ranks = (
                join_skewed(weights, ranks, "source")
                .groupBy(col("target").alias("source"))
                .agg(*aggs)
            )
        ranks, metrics = materialize_with_metrics(
            ranks, change=expr("max(abs(1 - previous / value))"), total=F.sum("value")
        )
        error = (metrics["change"] or 0.0) * damping / (1 - damping)
    score = col("value") / lit(metrics["total"])
    return nodes.join(
        ranks.select(col("source").alias("node"), score.alias("score")), "node"
    )
