"""Backfill match lineups into a warehouse from the documents already in the raw store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    from_json,
    lit,
    map_keys,
    posexplode,
    size,
    try_variant_get,
)
from pyspark.sql.types import MapType, VariantType

from scorebook.operators.documents.rules import canonicalize_teams
from scorebook.plans.warehouse import read_warehouse
from scorebook.schemas import RAW_TABLE, TEXT, make_struct
from scorebook.sources.store import Store, Snapshot

LINEUP_TABLE = "lineups"

# Parse each team's value as a variant, so a non-array value does not break parsing for the other teams.
_PLAYERS_SCHEMA = make_struct(info=make_struct(players=MapType(TEXT, VariantType())))


def _extract_listed_players(raw_docs: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """(match_id, team, player, list_position) for every name under ``info.players``. A repeated key counts last."""
    players_by_team = from_json("doc", _PLAYERS_SCHEMA)["info"]["players"]
    parsed_docs = raw_docs.select(
        "match_id", explode(array(players_by_team)).alias("players")
    )
    entries = parsed_docs.select(
        "match_id", map_keys("players").alias("teams"), posexplode("players")
    )
    is_last_occurrence = ~array_contains(
        F.slice("teams", col("pos") + 2, size("teams")), col("key")
    )
    player_lists = entries.filter(is_last_occurrence).select(
        "match_id",
        col("key").alias("team"),
        try_variant_get("value", "$", "array<string>").alias("names"),
    )
    return (
        canonicalize_teams(player_lists, team_aliases, ["team"])
        .select("match_id", "team", posexplode("names").alias("index", "player"))
        .filter(col("player") != "")
        .groupBy("match_id", "team", "player")
        .agg((F.min("index") + 1).alias("list_position"))
    )


def build_lineups(
    raw_docs: DataFrame,
    matches: DataFrame,
    deliveries: DataFrame,
    team_aliases: DataFrame,
) -> DataFrame:
    """Return one row per loaded match, team and selected player, with the season and whether they batted or bowled."""
    player_col = explode(array("batter", "non_striker", "bowler")).alias("player")
    participants = (
        deliveries.select("match_id", player_col)
        .distinct()
        .withColumn("took_part", lit(True))
    )
    return (
        _extract_listed_players(raw_docs, team_aliases)
        .join(matches.select("match_id", "season"), "match_id")
        .join(participants, ["match_id", "player"], "left")
        .fillna({"took_part": False})
        .select("match_id", "team", "player", "list_position", "season", "took_part")
    )


def backfill_lineups(
    raw_store: Store, warehouse: Store, team_aliases: DataFrame
) -> Snapshot:
    """Create or replace the warehouse's ``lineups`` table without rewriting the other tables' files."""
    draft = warehouse.draft()
    draft.replace(
        LINEUP_TABLE,
        build_lineups(
            raw_store.read(RAW_TABLE), *read_warehouse(draft.base), team_aliases
        ),
    )
    return draft.publish()
