"""Register Scorebook's published files as external tables in the session catalog."""

import os
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from scorebook.sources.storage import escape_glob


def quote_identifier(*parts: str) -> str:
    """Return a qualified SQL identifier, backtick-quoting each part to allow special characters."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_path_glob(paths: Sequence[str]) -> str:
    """Build one glob that matches exactly these paths, since a table can have only one location."""
    if len(paths) == 1:
        return escape_glob(paths[0])
    common_dir = os.path.commonprefix(paths).rpartition("/")[0]
    return f"{escape_glob(common_dir)}/{{{','.join(escape_glob(path[len(common_dir) + 1 :]) for path in paths)}}}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {_text(location)}"
    )


def set_table_location(
    spark: SparkSession,
    database: str,
    table_name: str,
    schema: StructType,
    paths: Sequence[str],
) -> None:
    """Point an external Parquet table at these paths, creating it if needed. No data is copied, moved or deleted."""
    qualified_name = quote_identifier(database, table_name)
    location = _text(_build_path_glob(paths))
    if spark.catalog.tableExists(qualified_name):
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
    else:
        spark.sql(
            f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )
