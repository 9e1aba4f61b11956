"""Schemas for every table and document that Scorebook reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, INSTANT = DateType(), TimestampType()


def make_struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RAW_TABLE = "raw_matches"
MATCH_TABLE = "cricket_matches"
DELIVERY_TABLE = "deliveries"

MATCH_FILES_SCHEMA = make_struct(
    file_name=TEXT, drop_no=INT, landed_at=INSTANT, doc=TEXT
)

RAW_MATCHES_SCHEMA = make_struct(match_id=LONG, doc=TEXT)

# The raw store also records each document's source file for lineage.
RAW_STORE_SCHEMA = make_struct(match_id=LONG, doc=TEXT, drop_no=INT, file_name=TEXT)

MATCHES_SCHEMA = make_struct(
    match_id=LONG,
    season=TEXT,
    match_date=DATE,
    team1=TEXT,
    team2=TEXT,
    toss_winner=TEXT,
    toss_decision=TEXT,
    winner=TEXT,
    result_type=TEXT,
    result_margin=INT,
    player_of_match=TEXT,
    venue=TEXT,
    city=TEXT,
    match_no=INT,
    stage=TEXT,
)

_BALL_FIELDS = dict(
    match_id=LONG,
    inning=INT,
    batting_team=TEXT,
    bowling_team=TEXT,
    over_no=INT,
    ball=INT,
    batter=TEXT,
    bowler=TEXT,
    non_striker=TEXT,
    batsman_runs=INT,
    extra_runs=INT,
    total_runs=INT,
    is_wicket=INT,
    dismissal_kind=TEXT,
    player_dismissed=TEXT,
    fielder=TEXT,
    extra_type=TEXT,
)

BALL_COLUMNS = tuple(_BALL_FIELDS)

DELIVERIES_SCHEMA = make_struct(delivery_id=LONG, **_BALL_FIELDS)

BALL_FEED_SCHEMA = make_struct(
    message_id=LONG, **_BALL_FIELDS, revision=INT, bowled_at=INSTANT, sent_at=INSTANT
)

MATCH_REMOVALS_SCHEMA = make_struct(match_id=LONG, requested_at=INSTANT, reason=TEXT)

TEAM_ALIASES_SCHEMA = make_struct(old_name=TEXT, new_name=TEXT)

CITY_RULES_SCHEMA = make_struct(rule_no=LONG, venue_text=TEXT, city=TEXT)

INNINGS_KEY = ("match_id", "inning")
BALL_KEY = ("match_id", "inning", "over_no", "ball")

WAREHOUSE_SCHEMAS = {MATCH_TABLE: MATCHES_SCHEMA, DELIVERY_TABLE: DELIVERIES_SCHEMA}
PRIMARY_KEYS = {MATCH_TABLE: "match_id", DELIVERY_TABLE: "delivery_id"}

# Maximum length, in characters, of each warehouse string column.
DEFAULT_LENGTH_LIMIT = 100
LENGTH_LIMITS = {
    "season": 20,
    "toss_decision": 20,
    "result_type": 50,
    "venue": 200,
    "stage": 50,
    "dismissal_kind": 50,
    "extra_type": 50,
}


def get_length_limits(schema: StructType) -> dict[str, int]:
    """Return the length limit of each string column in a warehouse schema."""
    return {
        field.name: LENGTH_LIMITS.get(field.name, DEFAULT_LENGTH_LIMIT)
        for field in schema
        if field.dataType == TEXT
    }


MATCH_INFO_SCHEMA = make_struct(
    dates=ArrayType(TEXT),
    season=TEXT,
    teams=ArrayType(TEXT),
    toss=make_struct(winner=TEXT, decision=TEXT),
    outcome=make_struct(
        winner=TEXT, by=make_struct(runs=INT, wickets=INT), result=TEXT
    ),
    player_of_match=ArrayType(TEXT),
    venue=TEXT,
    city=TEXT,
    event=make_struct(match_number=TEXT, stage=TEXT),
)

_WICKET_SCHEMA = make_struct(
    kind=TEXT, player_out=TEXT, fielders=ArrayType(make_struct(name=TEXT))
)

# Extras use a map because the set of extra types is not fixed and their order matters.
_DELIVERY_SCHEMA = make_struct(
    batter=TEXT,
    bowler=TEXT,
    non_striker=TEXT,
    runs=make_struct(batter=INT, extras=INT, total=INT),
    extras=MapType(TEXT, TEXT),
    wickets=ArrayType(_WICKET_SCHEMA),
)

_INNINGS_SCHEMA = make_struct(
    team=TEXT,
    overs=ArrayType(make_struct(over=INT, deliveries=ArrayType(_DELIVERY_SCHEMA))),
)

MATCH_DOCUMENT_SCHEMA = make_struct(
    info=MATCH_INFO_SCHEMA, innings=ArrayType(_INNINGS_SCHEMA)
)
