"""Size-based query planning helpers that use Spark's statistics without triggering a job."""

from pyspark.sql import DataFrame, SparkSession


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The most that one task of a file scan is to read: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file bytes for a scan, or a very large value if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark would broadcast the frame in a join, under ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame, max_bytes: int) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``max_bytes`` and automatic broadcasts are enabled."""
    broadcast_enabled = _get_sql_conf(df).autoBroadcastJoinThreshold() >= 0
    return (
        df.hint("broadcast")
        if broadcast_enabled and estimated_bytes(df) <= max_bytes
        else df
    )


def prefilter_if_broadcastable(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop unmatched rows ahead of a later join with ``lookup``, if the semi-join needs no shuffle."""
    keys = lookup.select(key)
    return df.join(keys, key, "left_semi") if fits_broadcast(keys) else df


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores if the scan alone would leave most of them idle.

    Match documents compress so well that a single split can take seconds to parse. Inputs large
    enough to saturate the cluster are returned unchanged to avoid a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * estimated_bytes(df) < cores * _get_sql_conf(df).filesOpenCostInBytes():
        return df.repartition(cores, key)
    return df
