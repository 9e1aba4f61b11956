"""Joins and top-N selection for potentially skewed keys, such as teams, players and grounds."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, least, lit, pmod, row_number, xxhash64


def join_skewed(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle and no downstream
    operator relies on its partitioning. Joining on an expression of the key instead of the bare column ensures both.
    """
    renamed_lookup = lookup.withColumnsRenamed({key: f"_by_{key}" for key in keys})
    join_condition = [
        least(key, key) == least(f"_by_{key}", f"_by_{key}") for key in keys
    ]
    return df.join(renamed_lookup, join_condition, how).drop(
        *[f"_by_{key}" for key in keys]
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column, num_salts: int = 1024
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting each key into ``num_salts`` buckets by ``salt_by``.

    Each lookup row is replicated only for the salts that occur for its key. ``df`` is scanned twice.
    """
    salt_col = f"_salt_of_{key}"
    salted = df.withColumn(salt_col, pmod(xxhash64(salt_by), lit(num_salts)))
    salted_lookup = salted.select(key, salt_col).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, salt_col], "left").drop(salt_col)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``limit`` rows per input task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
