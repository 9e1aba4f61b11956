"""Streaming tables built from landed match files, read as rows of (drop_no, file_name, doc)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    is_valid_utf8,
    monotonically_increasing_id,
    posexplode_outer,
    when,
)

from scorebook.distributed.joins import first_per_group
from scorebook.distributed.sizing import repartition_if_small
from scorebook.functions import cleaning
from scorebook.operators.documents.files import match_id_from_filename, validate_files
from scorebook.operators.documents.flatten import all_deliveries
from scorebook.operators.documents.parsing import parse_documents
from scorebook.operators.reports.scoring import (
    SCORING_SUMS,
    match_scoring,
    aggregate_by_season,
    with_run_rate,
)
from scorebook.plans.ingest import load_validated_files
from scorebook.schemas import (
    DOUBLE,
    LONG,
    RAW_STORE_SCHEMA,
    RAW_TABLE,
    TEXT,
    make_struct,
)
from scorebook.sources.scratch import materialize
from scorebook.sources.store import Draft, distinct_match_ids
from scorebook.streaming.runner import StreamJob

SEASON_TRENDS_SCHEMA = make_struct(
    season=TEXT,
    total_matches=LONG,
    total_runs=LONG,
    total_fours=LONG,
    total_sixes=LONG,
    season_run_rate=DOUBLE,
)

_FILE_KEY = ["drop_no", "file_name"]
_FILE_COLUMNS = (*_FILE_KEY, "doc")


def ingest_files() -> StreamJob:
    """Build a job that loads the raw store and its quarantine. Late files never overwrite those from newer drops."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        load_validated_files(draft, materialize(validate_files(batch_df)))

    return StreamJob(RAW_TABLE, RAW_STORE_SCHEMA, _FILE_COLUMNS, process_batch)


def _compute_file_stats(files: DataFrame) -> DataFrame:
    """Compute each valid file's contribution to its season totals. Unloadable or delivery-free files contribute zeros.

    A duplicate file yields a duplicate row, which is much cheaper than deduplicating whole documents first.
    """
    candidate_files = match_id_from_filename(files).filter(
        col("match_id").isNotNull() & is_valid_utf8("doc")
    )
    balls = (
        parse_documents(
            repartition_if_small(candidate_files, "file_name").withColumn(
                "copy", monotonically_increasing_id()
            )
        )
        .filter(~col("reason").eqNullSafe("bad_json"))
        .withColumn("season", cleaning.season(col("info")))
        .select(
            "*",
            posexplode_outer(when(col("reason").isNull(), all_deliveries())).alias(
                "place", "delivery"
            ),
        )
        .withColumns(
            {
                "played": col("place").isNotNull().cast("int"),
                **cleaning.ball_details(col("delivery")),
            }
        )
    )
    file_stats = match_scoring(balls, *_FILE_KEY, "season", "played", "copy").drop(
        "copy"
    )
    return file_stats.withColumns(
        {name: col(name) * col("played") for name in SCORING_SUMS}
    ).drop("played")


def season_trends() -> StreamJob:
    """Build a job that maintains the season report. Replacing a match retracts its old stats from the season totals."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_stats = materialize(_compute_file_stats(batch_df))

        def upsert(existing_df: DataFrame) -> DataFrame:
            return first_per_group(
                existing_df.unionByName(batch_stats),
                ["match_id"],
                [desc(name) for name in _FILE_KEY],
            )

        draft.create("match_figures", batch_stats.schema)
        deltas = draft.rewrite_keys(
            "match_figures", distinct_match_ids(batch_stats), upsert
        ).net(["season"], SCORING_SUMS)
        draft.create("season_sums", deltas.schema)
        season_totals = aggregate_by_season(
            draft.read("season_sums").union(deltas)
        ).filter(col("total_matches") > 0)
        draft.replace(
            "season_trends", with_run_rate(draft.replace("season_sums", season_totals))
        )

    return StreamJob(
        "season_trends", SEASON_TRENDS_SCHEMA, _FILE_COLUMNS, process_batch
    )
