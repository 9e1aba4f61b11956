"""Reconciliation of match results and the live feed against official deliveries, and duplicate match detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scorebook.distributed.joins import join_skewed, first_per_group
from scorebook.functions import measures
from scorebook.functions.arithmetic import null_to_zero
from scorebook.operators.analysis.innings import (
    with_id_block,
    with_innings_running_totals,
)
from scorebook.operators.live import get_latest_messages
from scorebook.schemas import BALL_KEY
from scorebook.sources.scratch import materialize

FEED_COMPARISON_COLUMNS = ("batter", "bowler", "total_runs", "is_wicket")

_DIGEST_WORDS = 4


def result_reconciliation(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find matches whose recorded result or margin differs from the one derived from their two innings."""
    runs = null_to_zero("total_runs")
    first = col("first_innings_score")
    second = col("second_innings_score")
    scores = (
        deliveries.filter(measures.in_regular_innings())
        .groupBy("match_id")
        .agg(
            F.sum(measures.in_inning(1, runs)).alias("first_innings_score"),
            F.sum(measures.in_inning(2, runs)).alias("second_innings_score"),
            F.sum(measures.in_inning(2, col("is_wicket"))).alias("wickets_lost"),
        )
        .dropna()
    )
    result = (
        when(first > second, "runs").when(second > first, "wickets").otherwise("tie")
    )
    margin = when(first > second, first - second).when(
        second > first, measures.WICKETS_PER_INNINGS - col("wickets_lost")
    )
    return (
        matches.filter(measures.is_decided_on_field())
        .join(scores, "match_id")
        .filter(
            (result != col("result_type")) | ~margin.eqNullSafe(col("result_margin"))
        )
        .select(
            "match_id",
            "result_type",
            "result_margin",
            first,
            second,
            result.alias("derived_result"),
            margin.alias("derived_margin"),
        )
    )


def duplicate_matches(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find matches with the same date, teams and ball-by-ball first innings as a match with a lower ID.

    Deliveries are compared only for matches that share a date and teams, using a 256-bit digest of the
    runs at each position in the innings.
    """
    fixture = struct("match_date", sort_array(array("team1", "team2")).alias("teams"))
    fixtures = matches.dropna(subset=["match_date", "team1", "team2"]).select(
        "match_id", fixture.alias("fixture")
    )
    repeated_fixtures = fixtures.groupBy("fixture").count().filter(col("count") > 1)
    candidates = materialize(
        join_skewed(fixtures, repeated_fixtures, "fixture", how="left_semi")
    )

    first_innings = join_skewed(
        deliveries.filter(col("inning") == 1), candidates, "match_id", how="left_semi"
    )
    digests = [
        bit_xor(xxhash64(lit(seed), "place", null_to_zero("total_runs")))
        for seed in range(_DIGEST_WORDS)
    ]
    fingerprints = materialize(
        with_innings_running_totals(with_id_block(first_innings), place=lit(1))
        .groupBy("match_id")
        .agg(array(count("*"), *digests).alias("digest"))
        .join(candidates, "match_id")
        .select("match_id", struct("fixture", "digest").alias("account"))
    )
    groups = fingerprints.groupBy("account").agg(
        F.min("match_id").alias("kept_match_id"), count("*").alias("copy_count")
    )
    duplicates = join_skewed(fingerprints, groups, "account").filter(
        col("match_id") > col("kept_match_id")
    )
    return duplicates.select("match_id", "kept_match_id", "copy_count")


def feed_reconciliation(ball_feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find deliveries whose latest feed message differs from the official record, for matches in both sources."""
    values = struct(*FEED_COMPARISON_COLUMNS)
    common_ids = materialize(
        ball_feed.select("match_id").intersect(deliveries.select("match_id").distinct())
    )
    feed = get_latest_messages(join_skewed(ball_feed, common_ids, "match_id")).select(
        *BALL_KEY, values.alias("feed")
    )
    official_rows = join_skewed(
        deliveries.filter(col("over_no").isNotNull()), common_ids, "match_id"
    )
    official = first_per_group(official_rows, BALL_KEY, ["delivery_id"]).select(
        *BALL_KEY, values.alias("official")
    )
    feed_side = col("feed")
    official_side = col("official")
    status = (
        when(official_side.isNull(), "feed_only")
        .when(feed_side.isNull(), "official_only")
        .otherwise("differs")
    )
    return (
        feed.join(official, list(BALL_KEY), "full")
        .filter(~feed_side.eqNullSafe(official_side))
        .select(
            *BALL_KEY,
            status.alias("status"),
            feed_side["total_runs"].alias("feed_runs"),
            official_side["total_runs"].alias("official_runs"),
        )
    )
