"""Register the warehouse as a catalog database so SQL clients can query its tables and report views by name.

Catalog entries persist if a metastore is configured; otherwise they last only until the application ends.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    lit,
    pmod,
    posexplode,
    shiftright,
    when,
)

from scorebook.distributed.joins import union_all
from scorebook.functions.arithmetic import null_to_zero, total
from scorebook.operators.reports.view_definitions import VIEW_DEFINITIONS
from scorebook.schemas import DELIVERY_TABLE, MATCH_TABLE, WAREHOUSE_SCHEMAS
from scorebook.sources.catalog import create_database, quote_identifier
from scorebook.sources.store import Store, Snapshot

TABLE_NAMES = {MATCH_TABLE: "matches", DELIVERY_TABLE: "deliveries"}

_INTEGER_TYPES = ("int", "bigint")
_WORD_BITS = 6


def publish_named_tables(warehouse: Store, database: str) -> Snapshot:
    """Register the warehouse as ``matches`` and ``deliveries``, creating the database and tables if needed.

    The database name is saved in the warehouse metadata. Each later refresh, merge or delete updates the table
    locations on publish, and a failed job leaves them unchanged. Other tables in the database are not affected.
    """
    create_database(warehouse.spark, database, str(warehouse.root))
    draft = warehouse.draft()
    for name, schema in WAREHOUSE_SCHEMAS.items():
        draft.create(name, schema)
    return draft.publish(database=database, table_names=TABLE_NAMES)


def publish_persistent_views(spark: SparkSession, database: str) -> list[str]:
    """Create or replace the sixteen ``vw_`` views over the database's tables. The views are not materialized."""
    qualified_names = {
        name: quote_identifier(database, name) for name in TABLE_NAMES.values()
    }
    for view_name, definition in VIEW_DEFINITIONS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(database, view_name)} AS {definition.format(**qualified_names)}"
        )
    return list(VIEW_DEFINITIONS)


def _read_table(client: SparkSession, database: str, table_name: str) -> DataFrame:
    return client.sql(f"SELECT * FROM {quote_identifier(database, table_name)}")


def _unpivot_columns(df: DataFrame, cols_by_pos: dict[int, Column]) -> DataFrame:
    """Unpivot the given columns into one (pos, value) row per cell."""
    cells = df.select(posexplode(array(*cols_by_pos.values())).alias("place", "value"))
    return cells.select(lit(list(cols_by_pos))[col("place")].alias("pos"), "value")


def _count_text_values(cells: DataFrame) -> DataFrame:
    """Count cells by column and value, so each task shuffles a value only once. Nulls form their own group."""
    counts = cells.groupBy("pos", "value").count()
    return counts.select(
        "pos", "count", col("value").isNotNull().cast("int").alias("different")
    )


def _count_integer_values(cells: DataFrame) -> DataFrame:
    """Count cells and distinct integers using 64-bit bitmaps, so a task does not need one entry per ID."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("value", lit(2**_WORD_BITS)).cast("int")
    )
    buckets = cells.groupBy("pos", shiftright("value", _WORD_BITS).alias("word"))
    return buckets.agg(
        count("*").alias("count"),
        null_to_zero(bit_count(bit_or(bit_mask))).alias("different"),
    ).drop("word")


def _count_column_values(df: DataFrame) -> DataFrame:
    """Return the cell ``count`` and distinct count (``different``, 0 for nulls) of disjoint groups in each column."""
    integer_cols, string_cols = {}, {}
    for pos, (column, dtype) in enumerate(df.dtypes):
        if dtype in _INTEGER_TYPES:
            integer_cols[pos] = col(column).cast("long")
        else:
            string_cols[pos] = col(column).cast("string")
    return _count_integer_values(_unpivot_columns(df, integer_cols)).unionByName(
        _count_text_values(_unpivot_columns(df, string_cols))
    )


def _profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    column_positions = df.sparkSession.range(len(df.columns)).select(
        col("id").cast("int").alias("pos")
    )
    column_name, data_type = (
        lit(list(values))[col("pos")] for values in zip(*df.dtypes)
    )
    return (
        _count_column_values(df)
        .unionByName(column_positions, allowMissingColumns=True)
        .groupBy("pos")
        .agg(
            lit(table_name).alias("table_name"),
            column_name.alias("column_name"),
            (col("pos") + 1).alias("column_no"),
            data_type.alias("data_type"),
            total("count").alias("row_count"),
            total(when(col("different") == 0, col("count"))).alias("null_count"),
            total("different").alias("distinct_count"),
        )
        .drop("pos")
    )


def profile_tables(client: SparkSession, database: str) -> DataFrame:
    """Return the data type and the row, null and distinct counts of each column in both catalog tables."""
    return union_all(
        _profile_columns(_read_table(client, database, name), name)
        for name in TABLE_NAMES.values()
    )


def view_totals(client: SparkSession, database: str) -> DataFrame:
    """Return control totals for each persistent view: row count and sum of integer columns other than ``match_id``."""

    def compute_control_totals(view_name: str) -> DataFrame:
        view_df = _read_table(client, database, view_name)
        integer_cols = [
            column
            for column, dtype in view_df.dtypes
            if dtype in _INTEGER_TYPES and column != "match_id"
        ]
        return view_df.agg(
            lit(view_name).alias("view_name"),
            count("*").alias("row_count"),
            sum(map(total, integer_cols)).alias("integer_total"),
        )

    return union_all(map(compute_control_totals, VIEW_DEFINITIONS))
