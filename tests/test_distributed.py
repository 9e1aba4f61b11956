"""Test the skew-resistant distributed operators against brute-force results on inputs with a hot key."""

import itertools
import math
import random
import threading
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    sqrt,
    struct,
)

from scorebook.distributed import graphs, linear, ordering
from scorebook.distributed.concurrency import run_concurrently
from scorebook.distributed.joins import join_skewed, join_salted, first_per_group
from scorebook.distributed.neighbours import nearest_neighbours
from tests.support import (
    assert_rows_equal,
    count_rows_by_value,
    make_df,
    get_executed_plan,
)


@pytest.fixture(scope="module")
def sequences() -> dict[str | None, list[tuple[int, int | None]]]:
    """Return (place, value) lists per key. The large keys span several partitions and include long runs."""
    rng = random.Random(3)
    lengths = {
        "hot": 900,
        None: 400,
        "steady": 400,
        **{f"k{i}": rng.randint(1, 9) for i in range(40)},
    }
    values = {key: [rng.choice([1, 2, None])] for key in lengths}
    for key, length in lengths.items():
        while len(values[key]) < length:
            values[key].append(
                rng.choice([1, 2, None])
                if key != "steady" and rng.random() < 0.5
                else values[key][-1]
            )
    return {key: list(enumerate(items, 1)) for key, items in values.items()}


@pytest.fixture
def rows(spark, sequences, as_if_large):
    records = [
        (key, position, value)
        for key, items in sequences.items()
        for position, value in items
    ]
    random.Random(4).shuffle(records)
    return make_df(spark, records, "key string, place long, value long")


def test_running_totals_carry_across_partitions(rows, sequences):
    totals_df = ordering.running_totals(
        rows, ["key"], ["place"], number=lit(1), total=col("value")
    )
    expected = [
        (key, position, position, total)
        for key, items in sequences.items()
        for position, total in enumerate(
            itertools.accumulate(value or 0 for _, value in items), 1
        )
    ]
    assert_rows_equal(totals_df.drop("value"), *expected)


def test_consecutive_runs_merge_across_partitions(rows, sequences):
    runs_df = ordering.consecutive_runs(rows, ["key"], ["place"], "value")
    expected = []
    for key, items in sequences.items():
        for run_no, (value, group) in enumerate(
            itertools.groupby(items, lambda item: item[1]), 1
        ):
            positions = [position for position, _ in group]
            expected.append(
                (key, value, run_no, len(positions), positions[0], positions[-1])
            )
    assert_rows_equal(
        runs_df.select(
            "key", "value", "run_no", "run_length", "first.place", "last.place"
        ),
        *expected,
    )


def test_moving_sum_spans_block_boundaries(rows, sequences):
    sums_df = ordering.moving_sum(
        rows.fillna(0), ["key"], "place", "value", 5, "recent", block_rows=7
    )
    expected = [
        (
            key,
            position,
            sum(value or 0 for _, value in items[max(position - 5, 0) : position]),
        )
        for key, items in sequences.items()
        for position, _ in items
    ]
    assert_rows_equal(sums_df.drop("value"), *expected)


def test_banded_row_numbers_have_no_gaps(rows):
    banded_df = rows.withColumns({"group": struct("key"), "band": floor(sqrt("place"))})
    numbered_df = ordering.banded_running_totals(
        banded_df, ["group"], "band", ["place"], number=lit(1)
    )
    assert count_rows_by_value(
        numbered_df.select("key", "place", "number")
    ) == count_rows_by_value(rows.select("key", "place", col("place").alias("number")))


def test_join_skewed_splits_hot_key_when_joining_own_aggregate(
    spark, settings, as_if_large
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    skewed_df = spark.range(0, 60000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, -1, id) AS key"
    )
    joined_df = join_skewed(
        skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("last")), "key"
    )
    aggregated_df = joined_df.groupBy("key", "last").agg(
        count("id").alias("rows"), F.sum("id")
    )
    assert sum(row.rows for row in aggregated_df.collect()) == 60000
    assert "skew=true" in get_executed_plan(aggregated_df)


def test_first_per_group_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 3 AS key")
    assert "row_number(), 1, Partial" in get_executed_plan(
        first_per_group(df, ["key"], ["id"])
    )


def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    edges = (
        [(node, node + 1) for node in range(149)]
        + [(200, node) for node in range(200, 300)]
        + [(None, 400)]
    )
    nodes_df = make_df(
        spark,
        [(node,) for node in [*range(150), *range(200, 300), 400, 401]],
        "node long",
    )
    components = defaultdict(set)
    for node, component in graphs.connected_components(
        nodes_df, "node", make_df(spark, edges, "source long, target long")
    ).collect():
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(150)),
        set(range(200, 300)),
        {400},
        {401},
    ]


def test_resolve_pointer_chains_finds_terminal_nodes_and_flags_cycles(spark):
    pointers = [(node, node + 1) for node in range(70)] + [
        (100, 101),
        (101, 102),
        (102, 103),
        (103, 101),
        (200, 201),
        (201, 201),
    ]
    resolved_df = graphs.resolve_pointer_chains(
        make_df(spark, pointers, "source long, target long")
    )
    expected = [(node, 70, 70 - node) for node in range(70)] + [
        (200, 201, 1),
        (201, 201, 0),
    ]
    assert_rows_equal(resolved_df.filter("ended").drop("ended"), *expected)
    assert_rows_equal(
        resolved_df.filter("NOT ended").select("source"), (100,), (101,), (102,), (103,)
    )


def test_linear_solver_matches_numpy_within_tolerance(spark):
    rng = np.random.default_rng(2)
    upper = np.triu(rng.normal(size=(12, 12)) * (rng.random((12, 12)) < 0.4), 1)
    upper[:, -1] = 0
    weights = upper + upper.T
    diagonal = np.abs(weights).sum(axis=1) + 0.1
    rhs = rng.normal(size=12)
    equations_df = make_df(
        spark,
        [(node, diagonal[node], rhs[node], 0.1) for node in range(12)],
        "node long, diagonal double, constant double, margin double",
    )
    off_diagonal_df = make_df(
        spark,
        [(i, j, weights[i, j]) for i, j in zip(*np.nonzero(weights))],
        "source long, target long, weight double",
    )
    solution = dict(
        linear.solve(equations_df, partial(linear.times, off_diagonal_df), 1e-4)
        .select("node", "solution")
        .collect()
    )
    assert [solution[node] for node in range(12)] == pytest.approx(
        np.linalg.solve(weights + np.diag(diagonal), rhs), abs=1e-4
    )


@pytest.mark.parametrize("size", [0, 1, 4, 700])
def test_nearest_neighbours_are_exact(spark, as_if_large, size):
    rng = random.Random(size)
    samplers = [
        lambda: rng.gauss(0, 1),
        lambda: rng.gauss(2, 0.01),
        lambda: 0.5,
        lambda: rng.gauss(0, 40),
    ]
    points = {}
    for i in range(size):
        sample = rng.choices(samplers, [30, 10, 20, 1])[0]
        points[f"p{i}"] = (sample(), sample(), sample())
    points_df = make_df(
        spark,
        [(name, *point) for name, point in points.items()],
        "name string, x double, y double, z double",
    )
    actual = nearest_neighbours(points_df, "name", "xyz", 5).collect()
    assert Counter(row.name for row in actual) == Counter(
        list(points) * min(5, size - 1)
    )
    assert len(
        {(row.name, row.neighbour) for row in actual if row.name != row.neighbour}
    ) == len(actual)
    distances = {
        name: sorted(math.dist(point, other) for other in points.values())
        for name, point in points.items()
    }
    for name, rank, neighbour, distance in actual:
        assert (
            distance
            == pytest.approx(distances[name][rank])
            == math.dist(points[name], points[neighbour])
        )


def test_jobs_run_concurrently_and_propagate_exceptions(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, [barrier.wait, barrier.wait])) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_join_salted_preserves_rows_and_spreads_hot_key_across_partitions(
    spark, as_if_large
):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id > 2 THEN 'hot' WHEN id > 0 THEN string(id) END AS key"
    )
    lookup_df = make_df(
        spark, [("hot", 1), ("1", 2), ("unused", 3)], "key string, value int"
    )
    actual = (
        join_salted(skewed_df, lookup_df, "key", col("id"))
        .select("value", spark_partition_id())
        .collect()
    )
    assert Counter(value for value, _ in actual) == {1: 2997, 2: 1, None: 2}
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 600
