"""Transformations that convert raw documents into warehouse rows with sequential ids.

Id assignment and quarantine are decided per match, but depend on all of its deliveries. Each document is therefore
parsed once into a row that the caller materializes. Validation and id offsets use only that table's small columns, and
the deliveries are then read back and assigned ids. Raw text is retained only for documents that may be rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    exists,
    get,
    inline,
    lit,
    pmod,
    struct,
    transform,
    when,
)

from scorebook.functions.cleaning import ball_details, longer_than
from scorebook.operators.documents import flatten
from scorebook.operators.documents.parsing import parse_documents
from scorebook.operators.documents.rules import (
    CleaningRules,
    all_team_names,
    apply_renames,
    resolve_team_name,
    collect_renames_by_match,
    with_city,
)
from scorebook.operators.quality.integrity import length_fault
from scorebook.schemas import (
    DEFAULT_LENGTH_LIMIT,
    DELIVERY_TABLE,
    MATCH_TABLE,
    MATCHES_SCHEMA,
    RAW_MATCHES_SCHEMA,
)
from scorebook.sources.file_formats import LARGE_VALUE_METADATA

_NAME_HASH_BUCKETS = 4096


def _first_error(errors: Column) -> Column:
    return get(array_compact(errors), 0)


def _name_hash(name: Column) -> Column:
    return pmod(F.hash(name), lit(_NAME_HASH_BUCKETS))


def parse_for_load(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse each document, storing its deliveries in ``play`` and summarizing them for ``validate_documents``.

    A team name's length can only be validated after alias resolution, which requires a join. ``doc`` is therefore also
    retained for documents that may fail that check, based on a bounded set of hashes of names that map to long ones.
    """
    errors = transform(
        flatten.all_deliveries(),
        lambda ball: length_fault(DELIVERY_TABLE, ball_details(ball)),
    )
    played = F.filter(
        "innings",
        lambda inning: exists(
            inning["overs"], lambda over: array_size(over["deliveries"]) > 0
        ),
    )
    summary = struct(
        transform(played, lambda inning: inning.dropFields("overs")).alias("innings"),
        flatten.delivery_count().alias("delivery_count"),
        _first_error(errors).alias("ball_fault"),
    )
    parsed = with_city(
        parse_documents(raw.select(*RAW_MATCHES_SCHEMA.names)), rules.city_rules
    ).select(
        "match_id",
        "doc",
        "reason",
        "info",
        "city",
        col("innings").alias("play"),
        inline(array(summary)),
    )

    long_aliases = rules.team_aliases.filter(
        longer_than(col("new_name"), DEFAULT_LENGTH_LIMIT)
    )
    long_alias_hashes = (
        long_aliases.select(collect_set(_name_hash(col("old_name"))))
        .scalar()
        .alias("risky")
    )
    may_exceed_limit = exists(
        all_team_names(),
        lambda name: longer_than(name, DEFAULT_LENGTH_LIMIT)
        | array_contains("risky", _name_hash(name)),
    )
    may_be_rejected = (
        coalesce("reason", "ball_fault", length_fault(MATCH_TABLE)).isNotNull()
        | may_exceed_limit
    )
    flattened = parsed.select("*", long_alias_hashes, *flatten.match_fields())
    pruned = flattened.withColumn("doc", when(may_be_rejected, col("doc")))
    return pruned.select(*parsed.columns).withMetadata("play", LARGE_VALUE_METADATA)


def validate_documents(
    parsed: DataFrame, rules: CleaningRules, enforce_limits: bool
) -> DataFrame:
    """Return one cleaned match row per document, with its delivery_count, renames and any rejection ``reason``."""
    renames = collect_renames_by_match(parsed, rules.team_aliases)
    flattened = parsed.join(renames, "match_id", "left").select(
        "*", *flatten.match_fields()
    )
    cleaned = apply_renames(flattened, flatten.TEAM_COLUMNS)
    if enforce_limits:
        innings_errors = transform(
            "innings.team",
            lambda team: length_fault(
                DELIVERY_TABLE, {"batting_team": resolve_team_name(team)}
            ),
        )
        cleaned = cleaned.withColumn(
            "reason",
            coalesce(
                "reason",
                length_fault(MATCH_TABLE),
                _first_error(innings_errors),
                "ball_fault",
            ),
        )
    return cleaned.select(*MATCHES_SCHEMA.names, "delivery_count", "renames", "reason")


def _filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNull())


def select_match_rows(validated: DataFrame) -> DataFrame:
    return _filter_valid(validated).select(*MATCHES_SCHEMA.names)


def build_quarantine_rows(parsed: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the rejected documents as (match_id, reason, doc)."""
    reasons = validated.filter(col("reason").isNotNull()).select("match_id", "reason")
    return reasons.join(
        parsed.filter(col("doc").isNotNull()).select(*RAW_MATCHES_SCHEMA.names),
        "match_id",
    )


def compute_delivery_offsets(validated: DataFrame, last_used_id: int = 0) -> DataFrame:
    """Return the delivery id offset and team renames for each valid match that has deliveries."""
    return flatten.with_id_offsets(
        _filter_valid(validated).select("match_id", "delivery_count", "renames"),
        last_used_id,
    )


def build_delivery_rows(parsed: DataFrame, offsets: DataFrame) -> DataFrame:
    documents = parsed.select("match_id", "info", col("play").alias("innings"))
    return flatten.numbered_deliveries(documents.join(offsets, "match_id"))
