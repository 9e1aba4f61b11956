"""Test the batch jobs end to end on real directories. All match files, including the malformed ones, are synthetic."""

import json

import pytest
from pyspark.sql.functions import octet_length, spark_partition_id

from scorebook import plain_sql
from scorebook.operators.documents.rules import CleaningRules
from scorebook.plans import corrections, ingest, publishing, queries, rebuild, refresh
from scorebook.plans import warehouse as warehouses
from scorebook.schemas import (
    DELIVERY_TABLE,
    MATCH_TABLE,
    RAW_TABLE,
    TEAM_ALIASES_SCHEMA,
)
from scorebook.session import build_session
from scorebook.sources import match_files
from scorebook.sources import store as stores
from scorebook.sources.match_files import NoMatchFilesError, read_match_files
from scorebook.sources.storage import Location
from scorebook.sources.store import Store
from tests.support import (
    assert_equals_sql,
    assert_rows_equal,
    count_rows_by_value,
    deliveries,
    document,
    make_df,
    write_landing_files,
    matches,
    get_executed_plan,
    make_raw_matches,
)


class SimulatedCrash(Exception):
    pass


class RecordingStore(Store):
    """Store that records written tables and their plans, and crashes after a partial write of ``fatal_table``."""

    fatal_table = None

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.written, self.plans = [], []

    def write(self, name, df):
        if name == self.fatal_table:
            super().write(name, df.limit(1))
            raise SimulatedCrash
        self.written.append(name)
        self.plans.append(get_executed_plan(df))
        return super().write(name, df)


@pytest.fixture
def raw_store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "raw"))


@pytest.fixture
def warehouse(spark, tmp_path) -> RecordingStore:
    return RecordingStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def rules(spark) -> CleaningRules:
    return CleaningRules.defaults(spark)


@pytest.fixture
def large_drop(spark, tmp_path, monkeypatch, settings) -> tuple[str, int]:
    """Write enough equal-sized files to fill three tasks per core, and return the folder and file count."""
    file_count = 12 * spark.sparkContext.defaultParallelism
    content = json.dumps(document(4)).encode()
    monkeypatch.setattr(match_files, "BYTES_PER_TASK", 4 * len(content))
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    return (
        write_landing_files(
            tmp_path / "large", {f"{i}.json": content for i in range(file_count)}
        ),
        file_count,
    )


@pytest.fixture
def uneven_drop(spark, tmp_path, monkeypatch) -> tuple[str, int]:
    """Write files with skewed sizes (one in ten is much larger), and return the folder and total file count."""
    file_count = 20 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(match_files, "BYTES_PER_TASK", 25_000)
    files = {
        f"{i}.json": {"note": "x" * (1 if i % 10 else 10_000)}
        for i in range(file_count)
    }
    return write_landing_files(tmp_path / "uneven", files), file_count


def max_task_bytes(files_df) -> int:
    sizes_df = files_df.select(
        spark_partition_id().alias("task"), octet_length("doc").alias("size")
    )
    return max(size for _, size in sizes_df.groupBy("task").sum("size").collect())


@pytest.fixture
def reads(monkeypatch) -> list:
    """Capture the DataFrames that ``read_match_files`` returns to the ingest job during a test."""
    captured_dfs = []

    def read_and_capture(spark, folders):
        captured_dfs.append(read_match_files(spark, folders))
        return captured_dfs[-1]

    monkeypatch.setattr(ingest, "read_match_files", read_and_capture)
    return captured_dfs


def seed_raw_store(raw_store: Store, raw_df) -> None:
    draft = raw_store.draft()
    draft.replace(RAW_TABLE, raw_df)
    draft.publish()


def test_ingest_stores_valid_files_verbatim_and_reports_rejects(raw_store, tmp_path):
    text = ' {"note": "é\\u00e9"}\r\n'
    invalid_files = {
        "2.json": b"",
        "3.json": b"[]",
        "4.json": b'{"a": "\xff"}',
        "_5.json": b"{}",
        "notes (1) 5%.json": b"{}",
    }
    ignored_files = {"6.txt": b"{}", "nested/7.json": b"{}", "part=1/8.json": b"{}"}
    folder = write_landing_files(
        tmp_path / "drop [1]",
        {"1.json": text.encode(), "001.json": b"{}", **invalid_files, **ignored_files},
    )
    assert_rows_equal(ingest.ingest_folders(raw_store, [folder]), (1, 7, 5, 1, 0, 0, 1))
    assert_rows_equal(raw_store.read(RAW_TABLE), (1, text, 1, "1.json"))
    reasons = ["bad_json", "not_object", "bad_json", "bad_name", "bad_name"]
    assert_rows_equal(
        raw_store.read(ingest.REJECTED_FILES_TABLE).select("file_name", "reason"),
        *zip(invalid_files, reasons),
    )


def test_read_match_files_includes_hidden_and_empty_files_and_skips_subdirectories(
    spark, tmp_path
):
    top_level_files = {
        "1.json": b"{}",
        "2.json": b"",
        "_5.json": "é".encode(),
        ". 5%?.json": b"[1]",
    }
    nested_files = {
        "nested/7.json": b"{}",
        "part=1/8.json": b"{}",
        "_hidden/9.json": b"{}",
    }
    folders = {
        1: write_landing_files(tmp_path / "drop [1]", top_level_files | nested_files),
        2: write_landing_files(tmp_path / "two", {"_1.json": b"1"} | nested_files),
    }
    files_df = read_match_files(spark, folders)
    assert [
        path.rpartition("/")[2]
        for path in files_df.inputFiles()
        if "/2.json" not in path
    ] == ["1.json"]
    assert_rows_equal(
        files_df,
        (2, "_1.json", "1"),
        *[(1, name, content.decode()) for name, content in top_level_files.items()],
    )


def test_irregular_entries_excludes_regular_files(spark, tmp_path):
    folder = write_landing_files(
        tmp_path, {"1.json": b"{}", "2.json": b"", "_3": b"x", "sub/4.json": b"{}"}
    )
    assert sorted(
        entry.name for entry in Location(spark, folder).irregular_entries()
    ) == ["2.json", "_3", "sub"]


def test_ingest_upserts_whole_documents_and_is_idempotent(raw_store, tmp_path):
    first_folder = write_landing_files(
        tmp_path / "a",
        {"1.json": {"a": 1}, "2.json": {"a": 2}, "4.json": {}, "x.json": {}},
    )
    second_folder = write_landing_files(
        tmp_path / "b",
        {"1.json": {"a": 1}, "2.json": {"b": 2}, "3.json": {}, "4.json": b"{"},
    )
    ingest.ingest_folders(raw_store, [first_folder])
    assert_rows_equal(
        ingest.ingest_folders(raw_store, [second_folder]), (2, 4, 1, 1, 2, 1, 4)
    )
    assert_rows_equal(
        raw_store.read(RAW_TABLE).select("match_id", "doc"),
        (1, '{"a": 1}'),
        (2, '{"b": 2}'),
        (3, "{}"),
        (4, "{}"),
    )
    previous_version = raw_store.version()
    ingest.ingest_drops(raw_store, {1: first_folder, 2: second_folder})
    for table in (RAW_TABLE, ingest.REJECTED_FILES_TABLE):
        assert count_rows_by_value(raw_store.read(table)) == count_rows_by_value(
            previous_version.read(table)
        )


def test_ingest_aborts_on_folder_without_match_files(raw_store, tmp_path):
    folders = [
        write_landing_files(tmp_path / "a", {"1.json": {}}),
        write_landing_files(tmp_path / "b", {"1.JSON": {}}),
    ]
    with pytest.raises(NoMatchFilesError, match="no \\*.json files"):
        ingest.ingest_folders(raw_store, folders)
    assert raw_store.version().number == 0


def test_refresh_builds_reports_and_quarantines_whole_invalid_documents(
    spark, raw_store, warehouse, rules, tmp_path
):
    long_name_doc = document(1)
    long_name_doc["innings"][0]["overs"][0]["deliveries"].append({"bowler": "x" * 101})
    invalid_docs = {
        3: document(1, day="2020-13-01"),
        4: long_name_doc,
        5: document(teams=["x" * 101]),
        6: document(venue="x" * 201),
    }
    documents = {20: document(6), 10: document(4, 1), 15: {}, **invalid_docs}
    folders = [
        write_landing_files(tmp_path / "a", {"3.json": document(2)}),
        write_landing_files(
            tmp_path / "b",
            {f"{match_id}.json": doc for match_id, doc in documents.items()},
        ),
    ]
    audit_df = refresh.run_refresh_pipeline(raw_store, warehouse, rules, folders)
    assert_rows_equal(
        audit_df,
        (RAW_TABLE, 7, 7),
        (MATCH_TABLE, 3, 3),
        (DELIVERY_TABLE, 3, 2),
        (rebuild.REJECTED_DOCUMENTS_TABLE, 4, 4),
    )
    assert_rows_equal(
        spark.sql("SELECT * FROM vw_season_trends"), ("2020", 2, 11, 1, 1, 22.0)
    )
    assert_rows_equal(
        warehouse.read(DELIVERY_TABLE).select("delivery_id", "match_id", "total_runs"),
        (1, 10, 4),
        (2, 10, 1),
        (3, 20, 6),
    )
    reasons = ["bad_date", "too_long:bowler", "too_long:team1", "too_long:venue"]
    assert_rows_equal(
        warehouse.read(rebuild.REJECTED_DOCUMENTS_TABLE),
        *zip(invalid_docs, reasons, map(json.dumps, invalid_docs.values())),
    )


def test_rebuild_reads_and_parses_documents_once_without_shuffling_them(
    spark, raw_store, warehouse, rules, settings, as_if_large
):
    settings(
        {
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    long_alias_doc = document(1, teams=["Owls", "Wrens"])
    seed_raw_store(
        raw_store,
        make_raw_matches(spark, {7: document(1, 2), 8: long_alias_doc, 9: document(3)}),
    )
    aliases_df = make_df(spark, [("Wrens", "W" * 101)], TEAM_ALIASES_SCHEMA)
    version = rebuild.rebuild_warehouse(
        raw_store, warehouse, CleaningRules(aliases_df, rules.city_rules)
    )

    (scan_plan,) = [
        plan
        for plan in warehouse.plans
        if str(raw_store.root) in plan or "from_json" in plan
    ]
    assert (
        scan_plan.count("from_json(StructField(items") == 1
        and "partitioning" not in scan_plan
    )
    (parsed_path,) = [
        path for path in warehouse.superseded_paths() if "working_parsed" in path
    ]
    assert_rows_equal(
        spark.read.parquet(parsed_path).filter("doc IS NOT NULL").select("match_id"),
        (8,),
    )
    assert_rows_equal(
        version.read(rebuild.REJECTED_DOCUMENTS_TABLE),
        (8, "too_long:team2", json.dumps(long_alias_doc)),
    )
    assert_rows_equal(
        version.read(DELIVERY_TABLE).select("delivery_id", "match_id"),
        (1, 7),
        (2, 7),
        (3, 9),
    )


def test_failed_rebuild_keeps_published_version_and_resumes_from_checkpoint(
    spark, raw_store, warehouse, rules
):
    warehouses.load_warehouse(warehouse, matches(spark, {}), deliveries(spark, {}))
    seed_raw_store(
        raw_store, make_raw_matches(spark, {7: document(1, 2), 8: document(3)})
    )
    warehouse.fatal_table = DELIVERY_TABLE
    with pytest.raises(SimulatedCrash):
        rebuild.rebuild_warehouse(raw_store, warehouse, rules)
    assert_rows_equal(
        warehouses.load_audit(warehouse.version()),
        (MATCH_TABLE, 1, 1),
        (DELIVERY_TABLE, 1, 1),
    )

    restarted_store = RecordingStore(spark, str(warehouse.root))
    version = rebuild.rebuild_warehouse(raw_store, restarted_store, rules)
    assert restarted_store.written == [DELIVERY_TABLE]
    assert_rows_equal(
        warehouses.load_audit(version), (MATCH_TABLE, 2, 2), (DELIVERY_TABLE, 3, 2)
    )


def test_failed_rebuild_restarts_from_scratch_when_rules_change(
    spark, raw_store, warehouse, rules
):
    seed_raw_store(raw_store, make_raw_matches(spark, {7: document(1)}))
    warehouse.fatal_table = DELIVERY_TABLE
    with pytest.raises(SimulatedCrash):
        rebuild.rebuild_warehouse(raw_store, warehouse, rules)
    warehouse.fatal_table = None
    updated_rules = CleaningRules(
        make_df(spark, [("Owls", "Hawks")], TEAM_ALIASES_SCHEMA), rules.city_rules
    )
    rebuild.rebuild_warehouse(raw_store, warehouse, updated_rules)
    assert_rows_equal(warehouse.read(MATCH_TABLE).select("team1"), ("Hawks",))


def test_failed_rebuild_reruns_steps_whose_output_was_deleted(
    spark, raw_store, warehouse, rules
):
    seed_raw_store(raw_store, make_raw_matches(spark, {7: document(1)}))
    warehouse.fatal_table = DELIVERY_TABLE
    with pytest.raises(SimulatedCrash):
        rebuild.rebuild_warehouse(raw_store, warehouse, rules)
    warehouse.fatal_table = None
    for path in warehouse.superseded_paths():
        Location(spark, path).remove()
    version = rebuild.rebuild_warehouse(raw_store, warehouse, rules)
    assert_rows_equal(
        warehouses.load_audit(version), (MATCH_TABLE, 1, 1), (DELIVERY_TABLE, 1, 1)
    )


def test_merge_upserts_whole_matches_and_preserves_other_delivery_ids(
    spark, warehouse, rules
):
    deliveries_df = deliveries(
        spark, *[{"match_id": match_id} for match_id in (1, 2, 2, 3, 4, 9)]
    )
    warehouses.load_warehouse(warehouse, matches(spark, {}, {}, {}, {}), deliveries_df)
    corrections_df = make_raw_matches(
        spark, {2: document(6), 3: {}, 4: "not json", 9: document(1, 4)}
    )
    actions_df = corrections.merge_corrected_matches(warehouse, corrections_df, rules)
    assert_rows_equal(actions_df, (2, "replaced"), (3, "replaced"), (9, "inserted"))
    merged_version = warehouse.version()
    merged_deliveries_df = merged_version.read(DELIVERY_TABLE).select(
        "delivery_id", "match_id", "total_runs"
    )
    assert_rows_equal(
        merged_deliveries_df, (1, 1, 0), (5, 4, 0), (7, 2, 6), (8, 9, 1), (9, 9, 4)
    )
    assert_rows_equal(
        merged_version.read(rebuild.REJECTED_DOCUMENTS_TABLE),
        (4, "bad_json", "not json"),
    )

    corrections.merge_corrected_matches(warehouse, corrections_df, rules)
    for table in merged_version.tables:
        assert count_rows_by_value(
            warehouse.read(table).drop("delivery_id")
        ) == count_rows_by_value(merged_version.read(table).drop("delivery_id"))


@pytest.mark.parametrize(
    "name", ["rebuild_warehouse", "merge_corrected_matches", "delete_matches"]
)
def test_jobs_match_sql_without_broadcast_joins(
    spark, odd_dir, monkeypatch, as_if_large, name
):
    monkeypatch.setattr(stores, "SMALL_FILE_BYTES", 0)
    assert_equals_sql(
        getattr(queries, name)(spark, odd_dir), odd_dir, plain_sql.statement(name)
    )


def test_register_views_triggers_no_spark_jobs(spark):
    tables = matches(spark, {}), deliveries(spark, {})
    spark.sparkContext.setJobGroup("views", "publishing the views")
    try:
        view_names = publishing.register_views(*tables)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("views") == []
    assert len(view_names) == 16 and all(map(spark.catalog.tableExists, view_names))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_report_folders_contain_only_latest_successful_export(
    spark, tmp_path, file_format
):
    def export(**reports):
        return publishing.export_reports(spark, reports, str(tmp_path), file_format)

    def read_exported_report(name: str):
        reader = (
            spark.read.format(file_format)
            .options(header=True, recursiveFileLookup=True)
            .schema("id long")
        )
        return reader.load(str(tmp_path / file_format / name))

    write_landing_files(
        tmp_path / file_format, {"notes.txt": b"not part of any export"}
    )
    export(vw_one=spark.range(5), vw_two=spark.range(1))
    latest_export = export(vw_one=spark.range(7, 9), vw_two=spark.range(0))
    with pytest.raises(Exception, match="broken report"):
        export(
            vw_one=spark.range(3),
            vw_two=spark.range(1).selectExpr(
                "bigint(raise_error('broken report')) AS id"
            ),
        )

    assert_rows_equal(read_exported_report("vw_one"), (7,), (8,))
    assert_rows_equal(read_exported_report("vw_two"))
    assert_rows_equal(
        publishing.describe_export(latest_export, file_format).drop("file_format"),
        ("vw_one", 2, 0),
        ("vw_two", 0, 0),
    )
    assert sorted(path.name for path in (tmp_path / file_format).iterdir()) == [
        "notes.txt",
        "vw_one",
        "vw_two",
    ]


def test_refresh_reads_large_drop_in_tasks_of_bounded_size(
    spark, raw_store, warehouse, rules, large_drop, reads
):
    folder, file_count = large_drop
    refresh.run_refresh_pipeline(raw_store, warehouse, rules, [folder])
    assert_rows_equal(
        spark.table("vw_season_trends"),
        ("2020", file_count, 4 * file_count, file_count, 0, 24.0),
    )
    assert max_task_bytes(*reads) <= match_files.BYTES_PER_TASK


def test_ingest_bounds_task_size_across_multiple_drops(raw_store, large_drop, reads):
    folder, file_count = large_drop
    summary_df = ingest.ingest_folders(raw_store, [folder, folder])
    assert_rows_equal(
        summary_df,
        (1, file_count, 0, file_count, 0, 0, file_count),
        (2, file_count, 0, 0, file_count, 0, file_count),
    )
    assert max_task_bytes(*reads) <= match_files.BYTES_PER_TASK


def test_tasks_are_sized_by_actual_file_size(spark, large_drop):
    folder, file_count = large_drop
    files_df = read_match_files(spark, {1: folder})
    assert files_df.count() == file_count
    assert max_task_bytes(files_df) == match_files.BYTES_PER_TASK


def test_ingest_bounds_task_size_with_skewed_file_sizes(raw_store, uneven_drop, reads):
    folder, file_count = uneven_drop
    assert_rows_equal(
        ingest.ingest_folders(raw_store, [folder]),
        (1, file_count, 0, file_count, 0, 0, file_count),
    )
    assert max_task_bytes(*reads) <= match_files.BYTES_PER_TASK


def test_ingest_runs_when_session_is_reused_with_different_startup_config(
    raw_store, tmp_path
):
    build_session({"spark.executor.memory": "2g"})
    assert_rows_equal(
        ingest.ingest_folders(
            raw_store, [write_landing_files(tmp_path / "a", {"1.json": {}})]
        ),
        (1, 1, 0, 1, 0, 0, 1),
    )


def test_read_match_files_respects_smaller_split_size_and_preserves_session_config(
    spark, uneven_drop, settings
):
    folder, file_count = uneven_drop
    settings({"spark.sql.files.maxPartitionBytes": "12k"})
    original_conf = spark.conf.getAll
    files_df = read_match_files(spark, {1: folder})
    assert files_df.count() == file_count
    assert max_task_bytes(files_df) <= 12 * 2**10
    assert files_df.sparkSession is spark and spark.conf.getAll == original_conf
