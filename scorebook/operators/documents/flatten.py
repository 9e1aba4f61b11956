"""Clean and flatten parsed documents (match_id, info, innings) into match and delivery rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    array_size,
    col,
    element_at,
    flatten,
    get,
    lit,
    posexplode,
    transform,
)

from scorebook.distributed.ordering import running_totals
from scorebook.distributed.sizing import fits_broadcast
from scorebook.functions import cleaning
from scorebook.functions.arithmetic import alias_columns, null_to_zero
from scorebook.operators.documents.parsing import scan_raw, scan_team_names
from scorebook.operators.documents.rules import (
    CleaningRules,
    filter_used_aliases,
    apply_renames,
    canonicalize_teams,
    collect_renames_by_match,
    with_city,
)
from scorebook.schemas import BALL_COLUMNS, BALL_KEY, MATCHES_SCHEMA
from scorebook.sources.scratch import materialize

TEAM_COLUMNS = ("team1", "team2", "toss_winner", "winner")
_INNINGS_TEAM_COLUMNS = ("batting_team", "team1", "team2")


def match_fields() -> list[Column]:
    """Return the cleaned match column expressions, excluding city. Team names still need a join to be canonicalized."""
    info = col("info")
    return [
        *cleaning.date_and_season(info),
        *alias_columns(cleaning.listed_teams(info)),
        info["toss"]["decision"].alias("toss_decision"),
        *cleaning.match_outcome(info),
        cleaning.player_of_match(info).alias("player_of_match"),
        info["venue"].alias("venue"),
        *cleaning.event_fields(info),
    ]


def build_matches(documents: DataFrame, rules: CleaningRules) -> DataFrame:
    """Build one cleaned match row per document, including matches with no deliveries."""
    flattened = with_city(documents, rules.city_rules).select(
        "match_id", "city", *match_fields()
    )
    return canonicalize_teams(flattened, rules.team_aliases, TEAM_COLUMNS).select(
        *MATCHES_SCHEMA.names
    )


def _flatten_arrays(arrays: Column) -> Column:
    return flatten(array_compact(arrays))


def _sum_array(numbers: Column) -> Column:
    return null_to_zero(aggregate(numbers, lit(0), lambda acc, x: acc + x))


def all_deliveries() -> Column:
    """Return all deliveries in a document as a single array, in playing order."""
    return _flatten_arrays(_flatten_arrays(col("innings.overs"))["deliveries"])


def _over_sizes() -> Column:
    """Return the number of deliveries in each over, as one array per innings."""
    return transform(
        "innings",
        lambda innings: transform(
            innings["overs"], lambda over: null_to_zero(array_size(over["deliveries"]))
        ),
    )


def delivery_count() -> Column:
    return _sum_array(_flatten_arrays(_over_sizes()))


def _over_starts(sizes: Column) -> Column:
    """Return each over's offset (the number of preceding deliveries in the match), as one array per innings."""

    def compute_offsets(over_sizes: Column, innings_index: Column) -> Column:
        initial_offsets = array(
            _sum_array(_flatten_arrays(F.slice(sizes, 1, innings_index)))
        )
        return aggregate(
            over_sizes,
            initial_offsets,
            lambda acc, size: array_append(acc, element_at(acc, -1) + size),
        )

    return transform(sizes, compute_offsets)


def explode_deliveries(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode to one row per delivery: match_id, inning, raw batting_team, over_no, ball and the nested delivery.

    ``inning`` and ``ball`` are 1-based array positions, so wides and no-balls can push ``ball`` past 6.
    ``place`` is the delivery's 1-based position within the match. ``passthrough_cols`` are preserved in the output.
    """
    match_cols = ["match_id", *passthrough_cols]
    return (
        documents.withColumn("sizes", _over_sizes())
        .withColumn("starts", _over_starts(col("sizes")))
        .select(*match_cols, "starts", posexplode("innings").alias("index", "innings"))
        .select(
            *match_cols,
            (col("index") + 1).alias("inning"),
            col("innings.team").alias("batting_team"),
            get("starts", col("index")).alias("starts"),
            "innings.overs",
        )
        .select(
            *match_cols,
            "inning",
            "batting_team",
            "starts",
            posexplode("overs").alias("index", "over"),
        )
        .select(
            *match_cols,
            "inning",
            "batting_team",
            get("starts", col("index")).alias("start"),
            "over.*",
        )
        .select("*", posexplode("deliveries").alias("index", "delivery"))
        .select(
            *match_cols,
            "inning",
            "batting_team",
            col("over").alias("over_no"),
            (col("index") + 1).alias("ball"),
            (col("start") + col("index") + 1).alias("place"),
            "delivery",
        )
    )


def _with_match_teams(documents: DataFrame) -> DataFrame:
    teams = cleaning.listed_teams(col("info"))
    return documents.withColumns(
        {team_col: teams[team_col] for team_col in _INNINGS_TEAM_COLUMNS[1:]}
    )


def _with_bowling_team(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "bowling_team", cleaning.bowling_side(*map(col, _INNINGS_TEAM_COLUMNS))
    ).drop(*_INNINGS_TEAM_COLUMNS[1:])


def innings_sides(documents: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Return the canonical teams for each innings: match_id, inning, batting_team, bowling_team."""
    innings = posexplode("innings.team").alias("inning", "batting_team")
    raw_teams = _with_match_teams(documents).select(
        "match_id", innings, *_INNINGS_TEAM_COLUMNS[1:]
    )
    return _with_bowling_team(
        canonicalize_teams(
            raw_teams.withColumn("inning", col("inning") + 1),
            team_aliases,
            _INNINGS_TEAM_COLUMNS,
        )
    )


def _flatten_with_raw_teams(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten documents into cleaned delivery rows, leaving the raw team names in ``_INNINGS_TEAM_COLUMNS``."""
    deliveries = explode_deliveries(
        _with_match_teams(documents), *passthrough_cols, *_INNINGS_TEAM_COLUMNS[1:]
    )
    return deliveries.withColumns(cleaning.ball_details(col("delivery")))


def _flatten_with_canonical_teams(raw: DataFrame, team_aliases: DataFrame) -> DataFrame:
    if not fits_broadcast(team_aliases):
        team_names = materialize(scan_team_names(raw))
        team_aliases = materialize(filter_used_aliases(team_names, team_aliases))
        if not fits_broadcast(team_aliases):
            raw_with_renames = raw.join(
                collect_renames_by_match(team_names, team_aliases), "match_id", "left"
            )
            return apply_renames(
                _flatten_with_raw_teams(scan_raw(raw_with_renames), "renames"),
                _INNINGS_TEAM_COLUMNS,
            )
    return canonicalize_teams(
        _flatten_with_raw_teams(scan_raw(raw)), team_aliases, _INNINGS_TEAM_COLUMNS
    )


def build_deliveries(raw: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Build one cleaned row per delivery from valid (match_id, doc) rows, without deduplicating or assigning IDs.

    Each document is fully parsed once. An alias table that is too large to broadcast is first filtered to the names
    in use. Only if it is still too large are the documents shuffled by ``match_id`` to join their per-match aliases.
    """
    return _with_bowling_team(_flatten_with_canonical_teams(raw, team_aliases)).select(
        *BALL_COLUMNS
    )


def with_id_offsets(matches: DataFrame, last_used_id: int = 0) -> DataFrame:
    """Keep matches with a positive ``delivery_count`` and add the ``id_offset`` after which their delivery IDs start.

    Only one row per match is sorted, by ``match_id``; each delivery ID is then the offset plus its position.
    """
    count = col("delivery_count")
    totals = running_totals(
        matches.filter(count > 0), [], ["match_id"], id_offset=count
    )
    return totals.withColumn("id_offset", col("id_offset") - count + last_used_id)


def _delivery_id() -> Column:
    return (col("id_offset") + col("place")).alias("delivery_id")


def numbered_deliveries(documents: DataFrame) -> DataFrame:
    """Build the deliveries table, including IDs, from documents with ``id_offset`` and ``renames`` columns."""
    deliveries = apply_renames(
        _flatten_with_raw_teams(documents, "id_offset", "renames"),
        _INNINGS_TEAM_COLUMNS,
    )
    return _with_bowling_team(deliveries).select(_delivery_id(), *BALL_COLUMNS)


def over_layout(documents: DataFrame) -> DataFrame:
    """Prune documents for ID assignment, replacing deliveries with placeholders while preserving array lengths."""

    def prune_over(over: Column) -> Column:
        return over.withField(
            "deliveries", array_repeat(lit(True), array_size(over["deliveries"]))
        )

    innings = transform(
        "innings",
        lambda inning: inning.withField(
            "overs", transform(inning["overs"], prune_over)
        ),
    )
    return documents.select(
        "match_id", innings.alias("innings"), delivery_count().alias("delivery_count")
    )


def assign_delivery_id(layout: DataFrame) -> DataFrame:
    """Return the ID and position of each delivery in an ``over_layout`` result. The input is scanned twice."""
    offsets = with_id_offsets(layout.select("match_id", "delivery_count")).drop(
        "delivery_count"
    )
    return explode_deliveries(layout.join(offsets, "match_id"), "id_offset").select(
        _delivery_id(), *BALL_KEY
    )
