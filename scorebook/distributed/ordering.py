"""Running totals, row numbers and consecutive runs over ordered groups of any size.

A standard window sorts each group in a single task. These functions split groups into slices, process them in
parallel, and compute the carry from preceding slices using one summary row per slice. Slices come either from
range partitioning, which supports any ordering, or from a band (bucket) the caller derives from the sort key.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from scorebook.functions.arithmetic import ColumnOrName, alias_columns, null_to_zero
from scorebook.sources.scratch import materialize

_SLICE = "_slice"


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and add a slice id. Boundaries are randomly sampled, so materialize before reusing the result."""
    return rows.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )


def _compute_carries(
    summaries: DataFrame, keys: Sequence[str], slice_key: str, exprs: dict[str, Column]
) -> DataFrame:
    """Compute the ``_carry`` struct for every slice after a key's first, given one summary row per key and slice."""
    has_previous = row_number().over(Window.partitionBy(*keys).orderBy(slice_key)) > 1
    carries = summaries.select(
        *keys,
        slice_key,
        when(has_previous, struct(*alias_columns(exprs))).alias("_carry"),
    )
    return carries.filter(col("_carry").isNotNull())


def _compute_slice_offsets(
    rows: DataFrame, keys: Sequence[str], slice_key: str, exprs: dict[str, Column]
) -> DataFrame:
    summaries = rows.groupBy(*keys, slice_key).agg(
        *[F.sum(expr).alias(name) for name, expr in exprs.items()]
    )
    preceding_window = before(Window.partitionBy(*keys).orderBy(slice_key))
    return _compute_carries(
        summaries,
        keys,
        slice_key,
        {name: F.sum(name).over(preceding_window) for name in exprs},
    )


def _with_range_carries(
    sliced: DataFrame, keys: Sequence[str], carries: DataFrame
) -> DataFrame:
    """Broadcast-join the carries onto their slices.

    Only a partition's first key can continue from the previous one, so at most one row per partition is broadcast.
    """
    join_key = struct(_SLICE, *keys)
    return sliced.join(
        broadcast(carries.select(join_key.alias("_place"), "_carry")),
        join_key == col("_place"),
        "left",
    )


def _with_local_running_sums(
    rows: DataFrame, slice_window: WindowSpec, exprs: dict[str, Column]
) -> DataFrame:
    return rows.withColumns(
        {
            name: F.sum(expr).over(cumulative_window(slice_window))
            for name, expr in exprs.items()
        }
    )


def _add_carry(names: Iterable[str]) -> list[Column]:
    return [
        (null_to_zero(name) + null_to_zero(f"_carry.{name}")).alias(name)
        for name in names
    ]


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **exprs: Column,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named expression.

    ``order_by`` must be a total order within each group. Null keys form a group; empty ``keys`` gives a global total.
    """
    sliced = materialize(_range_partition(rows, keys, order_by))
    local_sums = _with_local_running_sums(
        sliced, Window.partitionBy(*keys, _SLICE).orderBy(*order_by), exprs
    )
    with_offsets = _with_range_carries(
        local_sums, keys, _compute_slice_offsets(sliced, keys, _SLICE, exprs)
    )
    return with_offsets.select(*rows.columns, *_add_carry(exprs))


def banded_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    band: str,
    order_by: Sequence[ColumnOrName],
    **exprs: Column,
) -> DataFrame:
    """Compute ``running_totals`` ordered by ``band``, then ``order_by``. Scans the input twice without materializing.

    The keys and the band must be non-null; wrap nullable columns in a struct.
    """
    local_sums = _with_local_running_sums(
        rows, Window.partitionBy(*keys, band).orderBy(*order_by), exprs
    )
    with_offsets = local_sums.join(
        _compute_slice_offsets(rows, keys, band, exprs), [*keys, band], "left"
    )
    return with_offsets.select(*rows.columns, *_add_carry(exprs))


def moving_sum(
    rows: DataFrame,
    keys: Sequence[str],
    index_col: str,
    value_col: str,
    width: int,
    output_col: str,
    block_rows: int = 4096,
) -> DataFrame:
    """Add a rolling sum of ``value_col`` over the current row and the preceding ``width - 1`` rows.

    ``index_col`` must contain consecutive row numbers. Groups are split into blocks, and each block's trailing rows
    are replicated into the next block.
    """
    block_rows = max(block_rows, width)
    own_block = floor(col(index_col) / block_rows)
    last_block = floor((col(index_col) + width - 1) / block_rows)
    rolling_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(index_col)
        .rowsBetween(1 - width, Window.currentRow)
    )
    return (
        rows.withColumn("_block", explode(sequence(own_block, last_block)))
        .withColumn(output_col, F.sum(value_col).over(rolling_window))
        .filter(col("_block") == own_block)
        .drop("_block")
    )


def consecutive_runs(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per run of consecutive rows with the same ``value_col`` in a group (gaps and islands).

    The output has the keys, ``value_col``, ``run_no`` (from 1 in each group), ``run_length``, and the ``order_by``
    columns of the run's first and last row as the structs ``first`` and ``last``.
    """
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    current = struct(value_col)
    position = struct(*order_by)
    boundaries = (
        _range_partition(rows.select(*keys, *order_by, value_col), keys, order_by)
        .select(
            _SLICE,
            *keys,
            *order_by,
            value_col,
            row_number().over(slice_window).alias("_row"),
            (~current.eqNullSafe(lag(current).over(slice_window))).alias("_starts"),
            (~current.eqNullSafe(lead(current).over(slice_window))).alias("_ends"),
        )
        .filter(col("_starts") | col("_ends"))
    )
    boundary = struct("_row", position.alias("position"))
    partial_runs = (
        boundaries.withColumn(
            "_end",
            when(col("_ends"), boundary).otherwise(lead(boundary).over(slice_window)),
        )
        .filter("_starts")
        .select(
            _SLICE,
            *keys,
            value_col,
            position.alias("first"),
            col("_end.position").alias("last"),
            (col("_end._row") - col("_row") + 1).alias("run_length"),
            row_number().over(slice_window).alias("_piece"),
        )
    )
    return _merge_partial_runs(materialize(partial_runs), keys, value_col)


def _merge_partial_runs(
    partial_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge runs that span slice boundaries and assign run numbers."""
    window = Window.partitionBy(*keys).orderBy(_SLICE)
    continues_run = null_to_zero(
        (col("opening") == lag("closing").over(window)).cast("int")
    )
    summaries = (
        partial_runs.groupBy(_SLICE, *keys)
        .agg(
            count("*").alias("pieces"),
            min_by(struct(value_col), "_piece").alias("opening"),
            max_by(struct(value_col), "_piece").alias("closing"),
        )
        .withColumn("fused", continues_run)
    )
    run_offset = F.sum("pieces").over(before(window)) - F.sum("fused").over(
        cumulative_window(window)
    )
    return (
        _with_range_carries(
            partial_runs,
            keys,
            _compute_carries(summaries, keys, _SLICE, {"runs": run_offset}),
        )
        .groupBy(
            *keys,
            value_col,
            (col("_piece") + null_to_zero("_carry.runs")).alias("run_no"),
        )
        .agg(
            F.sum("run_length").alias("run_length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
