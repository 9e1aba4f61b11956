"""Exact k-nearest-neighbour search for low-dimensional data, without an all-pairs comparison.

1. Deduplicate points with identical coordinates into one site, so duplicates add no search cost.
2. Use each site's neighbours along a Z-order curve to find a radius guaranteed to contain enough other points.
3. Search that radius on a grid whose cell width is close to the radius. Dense regions use fine grids and sparse
   regions use coarse grids, and every search is an equi-join on the cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
)

from scorebook.distributed.joins import join_skewed, top_per_group
from scorebook.functions.arithmetic import clamp
from scorebook.sources.scratch import materialize_with_metrics

# Coordinates should be standardised. The Z-order curve covers this span; results outside it are still exact.
_CURVE_SPAN = 16.0
_CURVE_BITS = 60
_CURVE_NEIGHBOURS = 24

# Grid cells are 2^level wide. The coarsest level covers any standardised data.
_FINEST_LEVEL, _COARSEST_LEVEL = -24, 24


def distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return sqrt(sum((x - y) * (x - y) for x, y in zip(a, b)))


def _coordinates(site: Column, axes: Sequence[str]) -> list[Column]:
    return [site[axis] for axis in axes]


def _z_order_code(axes: Sequence[str]) -> Column:
    bits = _CURVE_BITS // len(axes)
    quantized = ", ".join(
        f"CAST(least(greatest(site.{axis} / {_CURVE_SPAN}D + 0.5D, 0D), 1D) * {2**bits - 1} AS BIGINT)"
        for axis in axes
    )
    spread_bits = " + ".join(
        f"shiftleft(tick & {1 << bit}, {bit * (len(axes) - 1)})" for bit in range(bits)
    )
    return expr(
        f"aggregate(array({quantized}), 0L, (code, tick) -> 2 * code + {spread_bits})"
    )


def _with_search_radius(sites: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Add a search ``radius`` containing at least ``k`` other sites, and the corresponding grid ``level``."""
    half_window = _CURVE_NEIGHBOURS + k
    z_order_window = (
        Window.partitionBy("stretch")
        .orderBy("z")
        .rowsBetween(-half_window, half_window)
    )
    query_coords = _coordinates(F.col("site"), axes)
    distances = sort_array(
        transform(
            "nearby", lambda other: distance(query_coords, _coordinates(other, axes))
        )
    )
    radius = coalesce(get(distances, k) * (1 + 1e-9), lit(2.0**_COARSEST_LEVEL))
    return (
        sites.withColumn("z", _z_order_code(axes))
        .repartitionByRange("z", "site")
        .withColumn("stretch", spark_partition_id())
        .withColumn("nearby", collect_list("site").over(z_order_window))
        .select(*sites.columns, radius.alias("radius"))
        .withColumn("level", greatest(ceil(log2("radius")), lit(_FINEST_LEVEL)))
    )


def _find_nearest_points(sites: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Return each site's ``k + 1`` nearest points as ``nearest``, including points at the site itself."""
    sites, metrics = materialize_with_metrics(
        _with_search_radius(sites, axes, k), levels=collect_set("level")
    )
    width = F.pow(lit(2.0), "level")
    radius = F.col("radius")
    query_coords = _coordinates(F.col("site"), axes)
    candidate_coords = _coordinates(F.col("other"), axes)
    cell_cols = [f"cell_{axis}" for axis in axes]

    search_cells = sites.select("site", "radius", "level")
    for col, x in zip(cell_cols, query_coords):
        cell_range = sequence(floor((x - radius) / width), floor((x + radius) / width))
        search_cells = search_cells.withColumn(col, explode(cell_range))
    closest_in_cell = [
        clamp(x, F.col(col) * width, (F.col(col) + 1) * width)
        for col, x in zip(cell_cols, query_coords)
    ]
    search_cells = search_cells.filter(
        distance(query_coords, closest_in_cell) <= radius
    )

    levels = array(*[lit(level) for level in sorted(metrics["levels"])]).cast(
        "array<long>"
    )
    grid_index = sites.select(
        F.col("site").alias("other"), "names", explode(levels).alias("level")
    )
    grid_index = grid_index.withColumns(
        {col: floor(x / width) for col, x in zip(cell_cols, candidate_coords)}
    )

    candidates = (
        search_cells.join(grid_index, ["level", *cell_cols])
        .withColumn("distance", distance(query_coords, candidate_coords))
        .filter(F.col("distance") <= radius)
        .select("site", "distance", explode("names").alias("neighbour"))
    )
    nearest = top_per_group(
        candidates, ["site"], ["distance", "neighbour"], k + 1, "rank"
    )
    return nearest.groupBy("site").agg(
        sort_array(collect_list(struct("distance", "neighbour"))).alias("nearest")
    )


def nearest_neighbours(
    points: DataFrame, id_col: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours, excluding itself.

    ``id_col`` must be unique. The output columns are ``id_col``, neighbour_rank, neighbour and distance.
    """
    point_sites = points.select(id_col, struct(*axes).alias("site"))
    capped_points = top_per_group(point_sites, ["site"], [id_col], k + 1, "copy")
    sites = capped_points.groupBy("site").agg(collect_list(id_col).alias("names"))
    neighbours = F.slice(
        F.filter("nearest", lambda entry: entry["neighbour"] != F.col(id_col)), 1, k
    )
    return (
        join_skewed(point_sites, _find_nearest_points(sites, axes, k), "site")
        .select(id_col, posexplode(neighbours).alias("position", "entry"))
        .select(
            id_col,
            (F.col("position") + 1).cast("long").alias("neighbour_rank"),
            "entry.neighbour",
            "entry.distance",
        )
    )
