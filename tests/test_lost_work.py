"""Test that results are unchanged when shuffle output is lost mid-job, as happens on executor loss."""

import pytest

from scorebook import plain_sql
from scorebook.query_index import discover_queries
from tests.support import ShuffleLossInjector, assert_equals_sql, count_rows_by_value

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name",
    ["career_progress", "player_team_history", "rebuild_warehouse", "stream_cap_race"],
)
def test_exact_queries_recover_from_shuffle_loss(spark, odd_dir, as_if_large, name):
    with ShuffleLossInjector(spark):
        assert_equals_sql(
            QUERIES[name](spark, odd_dir), odd_dir, plain_sql.statement(name)
        )


@pytest.mark.parametrize("name", ["similar_batters", "adjusted_player_rates"])
def test_iterative_queries_recover_from_shuffle_loss(spark, odd_dir, as_if_large, name):
    with ShuffleLossInjector(spark):
        recovered_counts = count_rows_by_value(QUERIES[name](spark, odd_dir))
    assert recovered_counts == count_rows_by_value(QUERIES[name](spark, odd_dir))
