"""Tests for store publishing, partial rewrites, file formats and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, date_from_unix_date, length, lit

from scorebook.distributed.concurrency import run_concurrently
from scorebook.sources import scratch
from scorebook.sources import store as stores
from scorebook.sources.file_formats import FILE_FORMATS, write_files
from scorebook.sources.storage import Location
from scorebook.sources.store import ConcurrentWriteError, MissingTableError, Store
from tests.support import (
    EDGE_CASE_STRINGS,
    assert_rows_equal,
    count_rows_by_value,
    make_df,
    get_executed_plan,
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a [store] at 100%"))


def ids(spark, *values):
    return make_df(spark, [(value,) for value in values], "match_id long").coalesce(1)


def test_draft_tables_are_not_visible_until_published(spark, store):
    draft = store.draft()
    draft.replace("one", ids(spark, 1))
    draft.replace("two", ids(spark, 2))
    with pytest.raises(MissingTableError):
        store.read("one")
    draft.publish()
    assert_rows_equal(store.read("one").union(store.read("two")), (1,), (2,))


def test_previous_versions_stay_readable_and_labels_are_inherited(spark, store):
    for value, labels in ((1, {"source": "first"}), (2, {})):
        draft = store.draft()
        draft.replace("table", ids(spark, value))
        draft.publish(**labels)
    assert_rows_equal(store.version(1).read("table"), (1,))
    assert_rows_equal(store.read("table"), (2,))
    assert store.version().labels == {"source": "first"}
    assert store.superseded_paths() == store.version(1).paths("table")


def test_publishing_stale_draft_raises_concurrent_write_error(spark, store):
    first_draft = store.draft()
    stale_draft = store.draft()
    first_draft.replace("table", ids(spark, 1))
    first_draft.publish()
    with pytest.raises(ConcurrentWriteError):
        stale_draft.publish()
    assert_rows_equal(store.read("table"), (1,))


def test_publish_fails_if_manifest_is_created_after_existence_check(
    spark, tmp_path, monkeypatch
):
    manifest = Location(spark, str(tmp_path / "1.json"))
    manifest.publish_text("first")
    monkeypatch.setattr(Location, "exists", lambda location: False)
    with pytest.raises(FileExistsError):
        manifest.publish_text("second")
    assert manifest.read_text() == "first"


def test_publish_increments_latest_version_number(store):
    assert [store.draft().publish().number for _ in range(10)] == list(range(1, 11))


def test_append_requires_matching_file_format(spark, tmp_path):
    store = Store(spark, str(tmp_path), "csv")
    for value in (1, 2):
        draft = store.draft()
        draft.append("table", ids(spark, value))
        draft.publish()
    assert_rows_equal(store.read("table"), (1,), (2,))
    with pytest.raises(ValueError, match="csv table"):
        Store(spark, str(tmp_path)).draft().append("table", ids(spark, 3))


def test_replace_keys_finds_rows_across_different_bucket_counts(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "BUCKET_BYTES", 600)
    draft = store.draft()
    for _ in range(3):
        draft.append("table", ids(spark, None, *range(40)), key="match_id")
    assert len({part.buckets for part in draft.tables["table"].parts}) == 3
    change = draft.replace_keys("table", ids(spark, None, 5), ids(spark, 5))
    assert_rows_equal(change.before, *[(None,), (5,)] * 3)
    draft.publish()
    for path in store.superseded_paths():
        Location(spark, path).remove()
    assert_rows_equal(
        store.read("table"), (5,), *[(key,) for key in range(40) if key != 5] * 3
    )


def test_only_files_containing_changed_keys_are_rewritten(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "SMALL_FILE_BYTES", 0)
    draft = store.draft()
    draft.replace(
        "table",
        spark.range(0, 9, numPartitions=3).select(
            col("id").alias("match_id"), lit("old").alias("text")
        ),
    )
    files_before = set(draft.read("table").inputFiles())
    change = draft.rewrite_keys(
        "table",
        ids(spark, 4, 4, None, 77),
        lambda df: df.withColumn("text", lit("new")),
    )
    draft.publish()
    assert_rows_equal(change.before, (4, "old"))
    assert_rows_equal(change.after, (4, "new"))
    assert_rows_equal(
        store.read("table"), *[(key, "new" if key == 4 else "old") for key in range(9)]
    )
    assert len(files_before & set(store.read("table").inputFiles())) == 2


def test_table_wide_update_avoids_shuffle_and_later_update_rewrites_one_file(
    spark, store, monkeypatch, settings
):
    def spy_write_files(df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        write_files(df, *args, **kwargs)

    plans = []
    monkeypatch.setattr(stores, "write_files", spy_write_files)
    monkeypatch.setattr(stores, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(stores, "BUCKET_BYTES", 1000)
    settings({"spark.sql.autoBroadcastJoinThreshold": 1})
    draft = store.draft()
    draft.replace("table", spark.range(0, 400, numPartitions=4).toDF("match_id"))
    change = draft.replace_keys(
        "table",
        stores.distinct_match_ids(ids(spark, *range(0, 400, 10))),
        ids(spark, 10),
    )
    assert_rows_equal(change.after, (10,))
    assert "hashpartitioning" not in plans[-1] and "Sort" not in plans[-1]

    files_before = set(draft.read("table").inputFiles())
    draft.replace_keys("table", ids(spark, 7), ids(spark))
    assert len(files_before - set(draft.read("table").inputFiles())) == 1
    assert any(part.buckets > 1 for part in draft.tables["table"].parts)
    assert_rows_equal(
        draft.read("table"),
        (10,),
        *[(key,) for key in range(400) if key % 10 and key != 7]
    )


def test_compact_merges_small_files(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MAX_SMALL_FILES", 2)
    draft = store.draft()
    for value in range(3):
        draft.append("table", ids(spark, value))
    draft.compact()
    assert len(draft.read("table").inputFiles()) == 1
    assert_rows_equal(draft.read("table"), (0,), (1,), (2,))


def test_adopted_source_files_are_not_modified(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "SMALL_FILE_BYTES", 0)
    source_dir = tmp_path / "given"
    source_dir.mkdir()
    pq.write_table(ids(spark, 1, 2).toArrow(), source_dir / "all é [100%].parquet")
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    draft = store.draft()
    draft.adopt("table", str(source_dir), ids(spark).schema)
    draft.replace_keys("table", ids(spark, 1), ids(spark, 3))
    assert_rows_equal(draft.publish().read("table"), (2,), (3,))
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_adopt_rejects_partitioned_directory(spark, store, tmp_path):
    ids(spark, 1).write.parquet(str(tmp_path / "given" / "season=2020"))
    with pytest.raises(ValueError, match="subfolders"):
        store.draft().adopt("table", str(tmp_path / "given"), ids(spark).schema)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_edge_case_values_round_trip_in_every_file_format(spark, tmp_path, file_format):
    df = make_df(
        spark, [(text, text) for text in EDGE_CASE_STRINGS], "first string, last string"
    )
    df = df.select(
        "first",
        (length("first") / 7).alias("rate"),
        date_from_unix_date(length("first")).alias("day"),
        "last",
    )
    assert count_rows_by_value(
        Store(spark, str(tmp_path), file_format).draft().replace("table", df)
    ) == count_rows_by_value(df)


def test_intermediate_tables_are_written_to_checkpoint_directory(spark):
    materialized_df, metrics = scratch.materialize_with_metrics(
        spark.range(5), rows=count("*")
    )
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_SETTING)).as_uri()
    assert metrics == {"rows": 5}
    assert all(path.startswith(checkpoint_uri) for path in materialized_df.inputFiles())


def test_short_lived_scratch_deletes_only_tables_created_in_its_scope(spark):
    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.short_lived_scratch(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(1))]
        )
    assert [
        Location(spark, df.inputFiles()[0]).exists() for df in (unscoped_df, scoped_df)
    ] == [True, False]


def test_materialize_and_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def count_by_parity():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return (
            intermediate_dfs[0].groupBy(col("id") % 2).count().toDF("parity", "count")
        )

    assert_rows_equal(
        scratch.materialize_and_cleanup(spark, count_by_parity), (0, 2), (1, 1)
    )
    assert not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )
