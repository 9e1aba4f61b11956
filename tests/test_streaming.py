"""Tests for streaming jobs with out-of-order data, duplicates, and crashes before and after publishing."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, xxhash64

from scorebook import plain_sql, schemas
from scorebook.operators.documents.files import describe_documents
from scorebook.plans.ingest import REJECTED_FILES_TABLE, init_raw_store
from scorebook.sources import store as stores
from scorebook.sources.store import Draft, Store
from scorebook.sources.tables import Tables
from scorebook.streaming import ball_feed, match_files, runner
from scorebook.streaming.replay import replay
from tests.support import (
    assert_equals_sql,
    assert_rows_equal,
    document,
    make_df,
    matches,
)

FEED_JOBS = {
    "stream_current_balls": lambda tables: ball_feed.current_balls(),
    "stream_live_scoreboard": lambda tables: ball_feed.live_scoreboard(),
    "stream_cap_race": lambda tables: ball_feed.cap_race(tables.matches),
    "stream_scoring_windows": lambda tables: ball_feed.scoring_windows(),
    "stream_play_sessions": lambda tables: ball_feed.play_sessions(),
    "stream_correction_log": lambda tables: ball_feed.correction_log(),
}


class StreamHarness:
    """Write rows to an input directory and restart a streaming job to process all available data."""

    def __init__(self, job: runner.StreamJob, schema, store: Store, input_dir):
        self.job = job
        self.schema = schema
        self.store = store
        self.folder = str(input_dir)

    def catch_up(self) -> None:
        stream_df = runner.read_parquet_stream(
            self.store.spark, self.folder, self.schema
        )
        runner.start(
            self.job, stream_df, self.store, availableNow=True
        ).awaitTermination()

    def send(self, df) -> None:
        df.write.mode("append").parquet(self.folder)
        self.catch_up()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver_badly(store, tmp_path, monkeypatch):
    """Return a function that sends rows to a job in three overlapping, pseudorandom batches.

    The job crashes before publishing the second batch and just after publishing the third, and is restarted each time.
    """
    original_publish = Draft.publish
    monkeypatch.setattr(stores, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(stores, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(stores, "MAX_BUCKETS", 4)

    def crash_before_publish(draft, **labels):
        raise RuntimeError("crash")

    def crash_after_publish(draft, **labels):
        original_publish(draft, **labels)
        raise RuntimeError("crash")

    def run_with_faults(job, df):
        harness = StreamHarness(job, df.schema, store, tmp_path / "inbox")
        bucket = pmod(xxhash64(*df.columns), lit(10))
        harness.send(df.filter(bucket < 4).union(df.filter(bucket == 0)))
        for failing_publish, batch_filter in (
            (crash_before_publish, bucket.between(3, 7)),
            (crash_after_publish, (bucket > 6) | (bucket == 1)),
        ):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="crash"
            ):
                patch.setattr(Draft, "publish", failing_publish)
                harness.send(df.filter(batch_filter))
            harness.catch_up()
        return store.read(job.table)

    return run_with_faults


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_jobs_tolerate_out_of_order_data_and_crashes(
    spark, odd_dir, deliver_badly, name
):
    tables = Tables(spark, odd_dir)
    job = FEED_JOBS[name](tables)
    result_df = deliver_badly(job, tables.ball_feed)
    assert result_df.dtypes == make_df(spark, [], job.schema).dtypes
    assert_equals_sql(result_df, odd_dir, plain_sql.statement(name))


def test_season_trends_tolerate_out_of_order_data_and_crashes(
    spark, odd_dir, deliver_badly
):
    trends_df = deliver_badly(
        match_files.season_trends(), Tables(spark, odd_dir).match_files
    )
    assert_equals_sql(trends_df, odd_dir, plain_sql.statement("stream_season_trends"))


def test_match_correction_moves_stats_to_new_season(spark, store, tmp_path):
    harness = StreamHarness(
        match_files.season_trends(),
        schemas.MATCH_FILES_SCHEMA,
        store,
        tmp_path / "inbox",
    )
    batches = [
        (1, document(4), [("2020", 1, 4, 1, 0, 24.0)]),
        (3, document(6, 0, day="2021-01-01"), [("2021", 1, 6, 0, 1, 18.0)]),
        (2, document(1), [("2021", 1, 6, 0, 1, 18.0)]),
        (4, document(1, day="never"), []),
    ]
    for drop_no, doc, expected in batches:
        harness.send(
            make_df(
                spark,
                [("7.json", drop_no, None, json.dumps(doc))],
                schemas.MATCH_FILES_SCHEMA,
            )
        )
        assert_rows_equal(store.read("season_trends"), *expected)


def test_single_match_batch_reads_and_writes_only_affected_buckets(
    spark, store, tmp_path, monkeypatch
):
    def make_boundary_events(revision: int, runs: int, match_ids):
        ball = dict(
            inning=1,
            over_no=0,
            ball=1,
            batter="A",
            revision=revision,
            batsman_runs=runs,
        )
        return make_df(
            spark,
            [
                {"match_id": match_id, "message_id": match_id, **ball}
                for match_id in match_ids
            ],
            schemas.BALL_FEED_SCHEMA,
        )

    monkeypatch.setattr(stores, "BUCKET_BYTES", 100)
    monkeypatch.setattr(stores, "MAX_BUCKETS", 8)
    season_by_match = {match_id: str(2000 + match_id) for match_id in range(1, 21)}
    job = ball_feed.cap_race(
        matches(spark, *[{"season": season} for season in season_by_match.values()])
    )
    harness = StreamHarness(job, schemas.BALL_FEED_SCHEMA, store, tmp_path / "inbox")
    harness.send(make_boundary_events(0, 4, season_by_match))
    previous_version = store.version()
    original_scan = Store.scan
    scanned_buckets = set()

    def spy_scan(self, table):
        scanned_buckets.update(
            (part.folder.partition("/")[0], part.bucket, part.buckets)
            for part in table.parts
        )
        return original_scan(self, table)

    with monkeypatch.context() as patch:
        patch.setattr(Store, "scan", spy_scan)
        harness.send(make_boundary_events(1, 6, [7]))
    assert sorted(
        (name, num_buckets) for name, _, num_buckets in scanned_buckets
    ) == sorted((name, 8) for name in previous_version.tables)
    for name, table in store.version().tables.items():
        new_parts = [
            part
            for part in table.parts
            if part not in previous_version.tables[name].parts
        ]
        assert len(table.parts) > 5 and len(new_parts) == (
            0 if name == "match_seasons" else 1
        )
    leaders_df = store.read("cap_race").select("season", "total_runs")
    assert_rows_equal(
        leaders_df,
        *[
            (season, 6 if match_id == 7 else 4)
            for match_id, season in season_by_match.items()
        ]
    )


def test_empty_input_publishes_empty_table(spark, store):
    job = ball_feed.live_scoreboard()
    result_df = replay(
        job, make_df(spark, [], schemas.BALL_FEED_SCHEMA), "sent_at", store
    )
    assert (result_df.columns, result_df.count()) == (job.schema.names, 0)
