"""Star schema for dashboards: a delivery fact table with team, player and ground dimensions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from scorebook.distributed.concurrency import run_concurrently
from scorebook.distributed.joins import join_skewed, join_salted
from scorebook.distributed.ordering import running_totals
from scorebook.functions.arithmetic import null_to_zero
from scorebook.sources.scratch import materialize
from scorebook.sources.store import Store, Snapshot

FACT_TABLE = "delivery_facts"
UNKNOWN_KEY = 0

# Source columns that reference each role-playing dimension.
MATCH_ROLES = {
    "team": ("team1", "team2", "toss_winner", "winner"),
    "player": ("player_of_match",),
}
BALL_ROLES = {
    "team": ("batting_team", "bowling_team"),
    "player": ("batter", "bowler", "non_striker", "player_dismissed"),
}

_GROUND_COLUMNS = ("venue", "city")
_MEASURES = (
    "inning",
    "over_no",
    "ball",
    "batsman_runs",
    "extra_runs",
    "total_runs",
    "is_wicket",
    "dismissal_kind",
    "extra_type",
)
_BLOCK_BITS = 10
_BLOCK_KEY = ["spell_match", "spell_block"]


def _block_key_columns() -> list[Column]:
    """Return the key columns that split each match into blocks of at most 1,024 deliveries.

    A block references few players and never becomes a hot key, however large the match.
    """
    key_cols = col("match_id"), shiftright("delivery_id", _BLOCK_BITS)
    return [null_to_zero(key_col) for key_col in key_cols]


def _build_dimension(df: DataFrame, key_name: str) -> DataFrame:
    """Deduplicate rows, assign surrogate keys from 1 in ascending order, and add an all-null unknown member."""
    attribute_cols = df.columns
    members = df.filter(col(attribute_cols[0]).isNotNull()).distinct()
    keyed_members = running_totals(
        members,
        [],
        [asc_nulls_last(name) for name in attribute_cols],
        **{key_name: lit(1)},
    )
    unknown_member = df.sparkSession.range(
        UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
    ).toDF(key_name)
    return unknown_member.unionByName(keyed_members, allowMissingColumns=True)


def _extract_distinct_members(
    df: DataFrame, role_cols: Sequence[str], dim_name: str, *extra_cols: Column
) -> DataFrame:
    return (
        df.select(*extra_cols, explode(array(*role_cols)).alias(dim_name))
        .filter(col(dim_name).isNotNull())
        .distinct()
    )


def _make_join_key_encoder(
    dimension: DataFrame, dim_name: str
) -> Callable[[str], Column]:
    """Return a join key encoder that hashes names, or leaves them unchanged if any members' hashes collide."""
    hash_collisions = (
        dimension.groupBy(xxhash64(dim_name)).count().filter(col("count") > 1)
    )
    return xxhash64 if hash_collisions.isEmpty() else col


def _key_or_unknown(key_col: Column, role: str) -> Column:
    return coalesce(key_col, lit(UNKNOWN_KEY)).alias(f"{role}_key")


def build_star_schema(
    matches: DataFrame, deliveries: DataFrame, target_store: Store
) -> Snapshot:
    """Publish ``teams``, ``players``, ``grounds`` and ``delivery_facts`` in one snapshot, replacing earlier versions.

    Key 0 in each dimension represents a null name, null venue or missing match. Surrogate keys are first collected into
    a small lookup per block, so deliveries are joined once and never on a potentially skewed team or player column.
    Names are encoded as compact join keys and deliveries are not sorted, which shrinks the shuffle and avoids spills.
    """
    draft = target_store.draft()

    def build_block_lookup(dim_name: str) -> tuple[DataFrame, list[Column]]:
        """Write a dimension; return per-block maps from encoded name to surrogate key, and the encoded role columns."""
        block_members = materialize(
            _extract_distinct_members(
                deliveries, BALL_ROLES[dim_name], dim_name, *_block_key_columns()
            ).toDF(*_BLOCK_KEY, dim_name)
        )
        members = block_members.select(dim_name).union(
            _extract_distinct_members(matches, MATCH_ROLES[dim_name], dim_name)
        )
        dimension = draft.replace(
            f"{dim_name}s", _build_dimension(members, f"{dim_name}_key")
        )
        encode = _make_join_key_encoder(dimension, dim_name)
        keyed_members = join_skewed(
            block_members.withColumn(dim_name, encode(dim_name)),
            dimension.withColumn(dim_name, encode(dim_name)),
            dim_name,
        )
        key_map = map_from_entries(collect_list(struct(dim_name, f"{dim_name}_key")))
        block_lookup = (
            keyed_members.repartition(*_BLOCK_KEY)
            .groupBy(*_BLOCK_KEY)
            .agg(key_map.alias(dim_name))
        )
        return block_lookup, [encode(role).alias(role) for role in BALL_ROLES[dim_name]]

    def build_match_lookup() -> DataFrame:
        grounds = draft.replace(
            "grounds", _build_dimension(matches.select(*_GROUND_COLUMNS), "ground_key")
        )
        ground_struct = struct(*_GROUND_COLUMNS).alias("ground")
        match_attributes = matches.select(
            "match_id", "season", "match_date", ground_struct
        )
        return join_salted(
            match_attributes,
            grounds.select(ground_struct, "ground_key"),
            "ground",
            col("match_id"),
        ).drop("ground")

    (team_lookup, team_role_cols), (player_lookup, player_role_cols), match_lookup = (
        run_concurrently(
            target_store.spark,
            [
                lambda: build_block_lookup("team"),
                lambda: build_block_lookup("player"),
                build_match_lookup,
            ],
        )
    )
    blocks = deliveries.select(*_block_key_columns()).toDF(*_BLOCK_KEY).distinct()
    enriched_blocks = blocks.join(
        match_lookup.withColumnRenamed("match_id", "spell_match"), "spell_match", "left"
    )
    lookups = materialize(
        enriched_blocks.join(team_lookup, _BLOCK_KEY, "left").join(
            player_lookup, _BLOCK_KEY, "left"
        )
    )
    foreign_keys = [
        _key_or_unknown(try_element_at(dim_name, col(role)), role)
        for dim_name, roles in BALL_ROLES.items()
        for role in roles
    ]
    encoded_deliveries = deliveries.select(
        "delivery_id", "match_id", *team_role_cols, *player_role_cols, *_MEASURES
    )
    join_condition = [
        key_col == col(name) for key_col, name in zip(_block_key_columns(), _BLOCK_KEY)
    ]
    facts = encoded_deliveries.join(
        lookups.hint("shuffle_hash"), join_condition, "left"
    )
    # Deliveries with a null match ID share block keys with match 0 but must not inherit its season, date or ground.
    match_attribute_names = ("season", "match_date", "ground_key")
    facts = facts.withColumns(
        {
            name: when(col("match_id").isNotNull(), col(name))
            for name in match_attribute_names
        }
    )
    match_cols = (
        "match_id",
        "season",
        "match_date",
        _key_or_unknown(col("ground_key"), "ground"),
    )
    draft.replace(
        FACT_TABLE, facts.select("delivery_id", *match_cols, *foreign_keys, *_MEASURES)
    )
    return draft.publish()
