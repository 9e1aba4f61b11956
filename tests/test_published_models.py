"""Tests for models published from the warehouse: catalog tables and views, lineups and the dashboard star schema."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from scorebook import plain_sql, schemas
from scorebook.operators.reports.catalog import REPORT_VIEWS, build_report
from scorebook.plans import lineups, named_database, queries, star_schema
from scorebook.plans import warehouse as warehouses
from scorebook.sources.store import Store
from scorebook.sources.tables import Tables
from tests.support import (
    assert_equals_sql,
    assert_rows_equal,
    deliveries,
    document,
    connect_duckdb,
    make_df,
    matches,
    get_executed_plan,
    make_raw_matches,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "it's a [warehouse]"))


@pytest.fixture
def database() -> str:
    return f"league_{uuid.uuid4().hex}"


def test_persistent_views_match_report_schemas_and_rows(
    spark, data_dir, warehouse, database
):
    tables = Tables(spark, data_dir)
    warehouses.init_warehouse_from_parquet(
        warehouse, {name: tables.path(name) for name in schemas.WAREHOUSE_SCHEMAS}
    )
    named_database.publish_named_tables(warehouse, database)
    assert named_database.publish_persistent_views(spark, database) == list(
        REPORT_VIEWS
    )
    client_session = spark.newSession()
    for name in REPORT_VIEWS:
        view_df = client_session.table(f"{database}.{name}")
        assert view_df.dtypes == build_report(name, *tables.warehouse).dtypes
        assert_equals_sql(
            view_df, data_dir, plain_sql.statement(name.removeprefix("vw_"))
        )


def test_view_totals_scans_deliveries_three_times(
    spark, warehouse, database, settings, as_if_large
):
    settings({"spark.sql.adaptive.enabled": False})
    warehouses.load_warehouse(
        warehouse,
        matches(spark, {"stage": "Final"}),
        deliveries(spark, {}, {"over_no": 19}),
    )
    named_database.publish_named_tables(warehouse, database)
    named_database.publish_persistent_views(spark, database)
    plan = (
        named_database.view_totals(spark, database)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count(f"FileScan parquet spark_catalog.{database}.deliveries[") == 3


def test_catalog_table_profile_matches_sql_after_load_and_rebuild(spark, odd_dir):
    connection, expected = connect_duckdb(odd_dir), []
    for table, published_name in named_database.TABLE_NAMES.items():
        for stage, query in (
            ("loaded", f"FROM {table}"),
            ("rebuilt", plain_sql.statement(f"rebuilt_{published_name}")),
        ):
            table_pdf = connection.sql(query).df()
            for position, field in enumerate(schemas.WAREHOUSE_SCHEMAS[table], 1):
                counts = (
                    len(table_pdf),
                    table_pdf[field.name].isna().sum(),
                    table_pdf[field.name].nunique(),
                )
                expected.append(
                    (
                        stage,
                        published_name,
                        field.name,
                        position,
                        field.dataType.simpleString(),
                        *counts,
                    )
                )
    assert_rows_equal(queries.publish_named_tables(spark, odd_dir), *expected)


def test_profile_counts_distinct_ids_exactly_without_one_group_per_id(
    spark, warehouse, database, settings
):
    def get_max_aggregate_rows(node) -> int:
        output_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName().endswith("Aggregate")
            else 0
        )
        return max(
            [
                output_rows,
                *[
                    get_max_aggregate_rows(node.children().apply(i))
                    for i in range(node.children().size())
                ],
            ]
        )

    settings({"spark.sql.adaptive.enabled": False})
    ids = [*range(-3200, 3200), -(2**63), 2**63 - 1]
    deliveries_df = deliveries(
        spark,
        *[{"delivery_id": key} for key in ids],
        {"delivery_id": 63, "over_no": None},
    )
    warehouses.load_warehouse(warehouse, matches(spark), deliveries_df.coalesce(2))
    named_database.publish_named_tables(warehouse, database)
    profile_df = named_database.profile_tables(spark, database)
    counts = {
        (row.table_name, row.column_name): row[-3:] for row in profile_df.collect()
    }
    assert counts["deliveries", "delivery_id"] == (len(ids) + 1, 0, len(ids))
    assert counts["deliveries", "over_no"] == (len(ids) + 1, 1, 1)
    assert counts["matches", "match_id"] == (0, 0, 0)
    assert (
        0
        < get_max_aggregate_rows(profile_df._jdf.queryExecution().executedPlan())
        < len(ids) / 10
    )


def test_persistent_view_totals_match_sql_after_load_merge_and_delete(spark, small_dir):
    connection = connect_duckdb(small_dir)
    expected = []
    merge_sources = {
        schemas.MATCH_TABLE: "{{build_matches}}",
        schemas.DELIVERY_TABLE: "{{build_deliveries}}",
    }
    query_builders = {
        "loaded": lambda name: f"FROM {name}",
        "merged": lambda name: f"FROM {name} ANTI JOIN {merge_sources[schemas.MATCH_TABLE]} USING (match_id) "
        f"UNION ALL BY NAME FROM {merge_sources[name]}",
        "deleted": lambda name: f"FROM {name} ANTI JOIN match_removals USING (match_id)",
    }
    for stage, build_query in query_builders.items():
        for name in schemas.WAREHOUSE_SCHEMAS:
            connection.register(
                name,
                connection.sql(
                    plain_sql.expand_includes(build_query(name))
                ).to_arrow_table(),
            )
        for view in REPORT_VIEWS:
            rows = (
                connection.sql(plain_sql.statement(view.removeprefix("vw_")))
                .to_arrow_table()
                .to_pylist()
            )
            int_values = [
                value
                for row in rows
                for name, value in row.items()
                if type(value) is int and name != "match_id"
            ]
            expected.append((stage, view, len(rows), sum(int_values)))
    assert_rows_equal(queries.lasting_report_views(spark, small_dir), *expected)


def test_lineups_deduplicate_players_and_normalize_team_names(spark):
    players = {
        "Owls": [None, "A", "", "B", "A"],
        "Hawks": ["B", 7],
        "": ["X"],
        "Wrens": '["W"]',
        "Larks": {"L": []},
    }
    raw_documents = {
        1: document(players=players),
        2: document(players=["A"]),
        3: '{"info": {"players": {"Larks": ["dropped"], "Larks": ["A"]}}}',
        404: document(players=players),
    }
    matches_df = matches(spark, {"season": "2020"}, {}, {})
    deliveries_df = deliveries(
        spark, {"batter": "A", "bowler": "X"}, {"match_id": 2, "batter": "B"}
    )
    assert_rows_equal(
        lineups.build_lineups(
            make_raw_matches(spark, raw_documents),
            matches_df,
            deliveries_df,
            make_df(spark, [("Owls", "Hawks")], schemas.TEAM_ALIASES_SCHEMA),
        ),
        (1, "Hawks", "A", 2, "2020", True),
        (1, "Hawks", "B", 1, "2020", False),
        (1, "Hawks", "7", 2, "2020", False),
        (1, None, "X", 1, "2020", True),
        (3, "Larks", "A", 1, None, False),
    )


def test_dimensions_have_ordered_surrogate_keys_and_unknown_member(spark, warehouse):
    matches_df = matches(
        spark,
        {
            "season": "2020",
            "team1": "b",
            "winner": "É",
            "venue": "Oval",
            "player_of_match": "Z",
        },
        {"venue": "Oval", "city": "Ely"},
        {"city": "Ely"},
    )
    delivery_rows = [
        {"batting_team": "C", "bowling_team": "b", "batter": "Z"},
        {"match_id": 404, "batter": ""},
    ]
    star_store = star_schema.build_star_schema(
        matches_df, deliveries(spark, *delivery_rows), warehouse
    )
    assert_rows_equal(star_store.read("teams"), *enumerate([None, "C", "b", "É"]))
    assert_rows_equal(star_store.read("players"), *enumerate([None, "", "Z"]))
    assert_rows_equal(
        star_store.read("grounds"),
        (0, None, None),
        (1, "Oval", "Ely"),
        (2, "Oval", None),
    )
    key_columns = (
        "season",
        "ground_key",
        "batting_team_key",
        "bowling_team_key",
        "batter_key",
        "bowler_key",
    )
    assert_rows_equal(
        star_store.read(star_schema.FACT_TABLE).select(*key_columns),
        ("2020", 2, 1, 2, 2, 0),
        (None, 0, 0, 0, 1, 0),
    )


def test_fact_table_resolves_dimension_keys_without_sorting(
    spark, tmp_path, as_if_large
):
    plans = {}

    class PlanCapturingStore(Store):
        def write(self, name, df):
            plans[name] = get_executed_plan(df)
            return super().write(name, df)

    matches_df = matches(spark, {"match_id": 0, "season": "2020", "venue": "Oval"})
    deliveries_df = deliveries(
        spark,
        {"match_id": 0, "batter": "A"},
        {"match_id": 0, "delivery_id": 5000, "batter": "B"},
    )
    unmatched_df = deliveries(spark, {"delivery_id": 2, "batter": "C"}).withColumn(
        "match_id", lit(None).cast("long")
    )
    star_store = star_schema.build_star_schema(
        matches_df,
        deliveries_df.union(unmatched_df),
        PlanCapturingStore(spark, str(tmp_path)),
    )
    fact_df = star_store.read(star_schema.FACT_TABLE).select(
        "delivery_id", "season", "ground_key", "batter_key"
    )
    assert_rows_equal(fact_df, (1, "2020", 1, 1), (5000, "2020", 1, 2), (2, None, 0, 3))
    assert "Sort" not in plans[star_schema.FACT_TABLE]


def test_surrogate_keys_stay_distinct_on_hash_collision(spark, warehouse, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: F.hash(column) * 0)
    deliveries_df = deliveries(spark, {"batter": "A", "bowler": "B"}, {"batter": "B"})
    fact_df = star_schema.build_star_schema(
        matches(spark, {}), deliveries_df, warehouse
    ).read(star_schema.FACT_TABLE)
    assert_rows_equal(fact_df.select("batter_key", "bowler_key"), (1, 2), (2, 0))
