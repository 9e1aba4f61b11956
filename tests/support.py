"""Helpers for building small test inputs and comparing results."""

import json
import threading
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebook import schemas
from scorebook.sources.tables import TABLE_SCHEMAS

# Synthetic strings that often fail to round-trip through file formats.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "é𝒳",
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    "\\N",
    "null",
    "#x",
    "\t",
]


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def matches(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(
        spark,
        [{"match_id": match_id, **row} for match_id, row in enumerate(rows, 1)],
        schemas.MATCHES_SCHEMA,
    )


def deliveries(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = dict(
        match_id=1,
        inning=1,
        over_no=0,
        ball=1,
        batsman_runs=0,
        extra_runs=0,
        total_runs=0,
        is_wicket=0,
    )
    records = [
        {"delivery_id": delivery_id, **defaults, **row}
        for delivery_id, row in enumerate(rows, 1)
    ]
    return make_df(spark, records, schemas.DELIVERIES_SCHEMA)


def make_ball(runs: int, **ball) -> dict:
    """Build a delivery with ``runs`` off the bat. An extras keyword such as ``wides=1`` adds to the total."""
    extra_type = next(
        (name for name in ("wides", "noballs", "byes") if name in ball), None
    )
    extra_runs = ball.pop(extra_type, 0)
    return {
        "batsman_runs": runs,
        "extra_runs": extra_runs,
        "total_runs": runs + extra_runs,
        "extra_type": extra_type,
        **ball,
    }


def make_raw_matches(
    spark: SparkSession, documents: dict[int, dict | str]
) -> DataFrame:
    rows = [
        (match_id, doc if isinstance(doc, str) else json.dumps(doc))
        for match_id, doc in documents.items()
    ]
    return make_df(spark, rows, schemas.RAW_MATCHES_SCHEMA)


def document(*runs_per_ball: int, day: str = "2020-05-01", **info) -> dict:
    """Build a single-innings match document with the given runs off the bat for each delivery."""
    balls = [
        {"batter": "A", "bowler": "X", "runs": {"batter": runs, "total": runs}}
        for runs in runs_per_ball
    ]
    return {
        "info": {"dates": [day], "teams": ["Owls", "Larks"], **info},
        "innings": [{"team": "Owls", "overs": [{"over": 0, "deliveries": balls}]}],
    }


def write_landing_files(landing_dir: Path, files: dict[str, dict | bytes]) -> str:
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            content if isinstance(content, bytes) else json.dumps(content).encode()
        )
    return str(landing_dir)


def count_rows_by_value(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset, with timestamps as microseconds and floats rounded to nine decimal places."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*[column.to_pylist() for column in columns])
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_rows_equal(actual_df: DataFrame, *expected: tuple) -> None:
    assert count_rows_by_value(actual_df) == Counter(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(query).df()


def assert_equals_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert actual_df.columns == expected.column_names
    actual_counts = count_rows_by_value(actual_df)
    expected_counts = count_rows_by_value(expected)
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class ShuffleLossInjector(threading.Thread):
    """Unregister each shuffle's map outputs once, as soon as it completes, to force its map tasks to rerun."""

    def __init__(self, spark):
        super().__init__(daemon=True)
        self._tracker = spark._jsc.sc().env().mapOutputTracker()
        self._executor = spark._jsc.sc().env().executorId()
        self._stopping = threading.Event()
        self._seen = self._shuffles()
        self.stolen = 0

    def _shuffles(self) -> set[int]:
        return set(
            map(int, self._tracker.shuffleStatuses().keySet().mkString(" ").split())
        )

    def run(self) -> None:
        while not self._stopping.wait(0.005):
            for shuffle_id in self._shuffles() - self._seen:
                status = self._tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    status.get().removeOutputsOnExecutor(self._executor)
                    self._tracker.incrementEpoch()
                    self._seen.add(shuffle_id)
                    self.stolen += 1

    def __enter__(self) -> None:
        self.start()

    def __exit__(self, *exc_info) -> None:
        self._stopping.set()
        self.join()
        assert self.stolen
