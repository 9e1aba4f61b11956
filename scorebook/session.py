"""Build a SparkSession tuned for Scorebook's jobs."""

from pyspark.sql import SparkSession

# These settings only affect performance, not results.
DEFAULT_SETTINGS = {
    "spark.app.name": "scorebook",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delivery tables are highly compressible, so even a small input split justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # Iterative and streaming jobs repeat the same stages, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master, memory and checkpoint directory come from ``spark-submit``."""
    return SparkSession.builder.config(
        map=DEFAULT_SETTINGS | (settings or {})
    ).getOrCreate()
