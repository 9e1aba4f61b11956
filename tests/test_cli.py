"""End-to-end CLI tests using synthetic match files."""

import pytest

from scorebook import cli
from scorebook.sources.store import Store
from scorebook.sources.tables import Tables
from tests.support import (
    assert_rows_equal,
    deliveries,
    document,
    make_df,
    write_landing_files,
    matches,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output_dir = tmp_path_factory.mktemp("command") / "result"
        assert cli.main([*map(str, args), "--output", str(output_dir)]) == 0
        return spark.read.parquet(str(output_dir))

    return run_command


def test_load_upsert_delete_and_report(spark, run, tmp_path):
    raw_store_args = ("--raw-store", tmp_path / "raw")
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    initial_dir = write_landing_files(
        tmp_path / "monday",
        {
            "1.json": document(4),
            "2.json": document(1),
            "3.json": document(2, day="2021-01-01"),
        },
    )
    incremental_dir = write_landing_files(
        tmp_path / "tuesday", {"1.json": document(6), "4.json": document(3)}
    )
    make_df(spark, [(2,)], "match_id long").write.parquet(str(tmp_path / "requests"))

    run("refresh", initial_dir, *raw_store_args, *warehouse_args)
    assert run("publish", *warehouse_args, "--database", "working_day").count() == 18
    assert_rows_equal(
        run("ingest", incremental_dir, *raw_store_args), (2, 2, 0, 1, 1, 1, 4)
    )
    assert_rows_equal(
        run("merge", *raw_store_args, *warehouse_args, "--from-drop", 2),
        ("inserted", 1),
        ("replaced", 1),
    )
    assert_rows_equal(
        run("delete", tmp_path / "requests", *warehouse_args),
        ("cricket_matches", 3, 3),
        ("deliveries", 3, 3),
    )
    assert_rows_equal(
        spark.newSession().sql(
            "SELECT sum(total_runs) FROM working_day.vw_season_trends"
        ),
        (11,),
    )
    assert_rows_equal(
        run("lineups", *raw_store_args, *warehouse_args), ("lineups", 0, 0)
    )
    assert_rows_equal(run("check", *warehouse_args).filter("violations > 0"))
    assert_rows_equal(
        run(
            "sql",
            "SELECT season, total_runs FROM vw_season_trends",
            *warehouse_args,
            "--seasons",
            2020,
        ),
        ("2020", 9),
    )
    assert_rows_equal(
        run("sample", *warehouse_args, "--target", tmp_path / "sample"),
        ("cricket_matches", 2, 2),
        ("deliveries", 2, 2),
    )
    export_summary_df = run(
        "export", *warehouse_args, "--target", tmp_path / "export", "--format", "csv"
    )
    assert_rows_equal(
        export_summary_df.filter("view_name = 'vw_season_trends'"),
        ("vw_season_trends", "csv", 2, 0),
    )
    assert_rows_equal(
        run("reset", *warehouse_args), ("cricket_matches", 0, 0), ("deliveries", 0, 0)
    )


def test_import_rejects_constraint_violations(spark, tmp_path, capsys):
    tables = {
        "matches": matches(spark, {}, {"match_id": 1}),
        "deliveries": deliveries(spark, {"match_id": 404}),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / name))
    assert (
        cli.main(
            [
                "import",
                *[f"--{name}={tmp_path / name}" for name in (*tables, "warehouse")],
            ]
        )
        == 1
    )
    assert "cricket_matches.key (1), deliveries.orphan (1)" in capsys.readouterr().err
    assert Store(spark, str(tmp_path / "warehouse")).version().number == 0


def test_stream_processes_available_data_and_stops(spark, run, odd_dir, tmp_path):
    feed_df = Tables(spark, odd_dir).ball_feed
    feed_df.write.parquet(str(tmp_path / "inbox"))
    scoreboard_df = run(
        "stream",
        "scoreboard",
        "--inbox",
        tmp_path / "inbox",
        "--target",
        tmp_path / "live",
    )
    assert (
        scoreboard_df.count() == feed_df.select("match_id", "inning").distinct().count()
    )


def test_named_query_prints_result(spark, small_dir, capsys):
    assert cli.main(["query", "toss_impact", "--data", small_dir]) == 0
    assert "toss_winner_win_percentage" in capsys.readouterr().out


def test_expected_failures_print_error_and_exit_nonzero(spark, tmp_path, capsys):
    assert (
        cli.main(["ingest", str(tmp_path), "--raw-store", str(tmp_path / "raw")]) == 1
    )
    assert cli.main(["check", "--warehouse", str(tmp_path)]) == 1
    stderr = capsys.readouterr().err
    assert "no *.json files" in stderr and "no published table" in stderr
