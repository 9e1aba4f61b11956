"""Compare every query that has a plain SQL equivalent against DuckDB, on regular and edge-case tables."""

import pytest

from scorebook import plain_sql
from scorebook.operators.analysis import innings
from scorebook.query_index import discover_queries
from tests.support import assert_equals_sql, get_executed_plan

QUERIES = discover_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in plain_sql.find_sql_files()]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    plan = get_executed_plan(result_df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    assert_equals_sql(result_df, data_dir, plain_sql.statement(name))


@pytest.mark.parametrize(
    "name",
    [
        "partnerships",
        "chase_progress",
        "duplicate_matches",
        "career_progress",
        "player_team_history",
        "winning_streaks",
        "assign_delivery_id",
    ],
)
def test_order_dependent_query_matches_sql_with_many_partitions(
    spark, odd_dir, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(innings, "ID_BLOCK_BITS", 5)
    assert_equals_sql(QUERIES[name](spark, odd_dir), odd_dir, plain_sql.statement(name))
