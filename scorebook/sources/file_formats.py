"""Reader and writer options for lossless round trips through each supported file format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from scorebook.sources.storage import escape_glob

# CSV follows the convention of SQL databases: a null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark also reads "" as null unless nullValue is set to a sentinel that never appears in the data.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"multiLine": "true", "nullValue": "\0null\0"}

WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS, "json": {}, "orc": {}}
READ_OPTIONS = WRITE_OPTIONS | {"csv": _CSV_READ_OPTIONS}
FILE_FORMATS = tuple(WRITE_OPTIONS)

# Field metadata marking a column that stores an entire match in each row.
LARGE_VALUE_METADATA = {"bulky": True}
_LARGE_ROWS_PER_GROUP = 256


def get_write_options(schema: StructType, file_format: str) -> dict:
    """Return the writer options for a schema and file format.

    Spark decodes thousands of rows from a Parquet row group at once, so schemas with a ``LARGE_VALUE_METADATA``
    column are written with small row groups.
    """
    if file_format == "parquet" and any(
        field.metadata == LARGE_VALUE_METADATA for field in schema
    ):
        return {"parquet.block.row.count.limit": _LARGE_ROWS_PER_GROUP}
    return WRITE_OPTIONS[file_format]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def write_files(
    rows: DataFrame, folder: str, file_format: str, partition: str | None = None
) -> None:
    """Write ``rows`` to ``folder``, which must not exist yet, optionally partitioned by the ``partition`` column."""
    rows.write.options(**get_write_options(rows.schema, file_format)).save(
        folder, file_format, partitionBy=partition
    )


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType, file_format: str
) -> DataFrame:
    if not paths:
        return empty_frame(spark, schema)
    reader = (
        spark.read.format(file_format)
        .options(**READ_OPTIONS[file_format])
        .schema(schema)
    )
    return reader.load([escape_glob(path) for path in paths])
