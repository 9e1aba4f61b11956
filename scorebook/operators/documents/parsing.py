"""Parse raw match documents into nested records and flag invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from scorebook.functions import cleaning
from scorebook.functions.json_text import (
    is_json_object,
    try_parse_json,
    extract_parsed_object,
)
from scorebook.schemas import INT, MATCH_DOCUMENT_SCHEMA, TEXT, make_struct

_INT_MATCH_NUMBER_SCHEMA = make_struct(
    info=make_struct(event=make_struct(match_number=INT))
)
_TEAM_NAMES_SCHEMA = make_struct(
    info=make_struct(
        teams=ArrayType(TEXT),
        toss=make_struct(winner=TEXT),
        outcome=make_struct(winner=TEXT),
    ),
    innings=ArrayType(make_struct(team=TEXT)),
)


def parse_documents(raw: DataFrame) -> DataFrame:
    """Parse the ``doc`` column into ``info`` and ``innings``, and add a ``reason`` if it cannot be loaded.

    A valid document is parsed exactly once. The parse expression is wrapped in a generator because Spark would
    otherwise inline it into every filter that is applied to its result.
    """
    doc = col("doc")
    attempts = raw.select(
        "*", explode(array(try_parse_json(doc, MATCH_DOCUMENT_SCHEMA))).alias("attempt")
    )
    parsed = attempts.select(
        *raw.columns, extract_parsed_object(col("attempt"), doc).alias("document")
    )
    info = col("document.info")
    has_invalid_date = (
        cleaning.first_date_text(info).isNotNull() & cleaning.match_date(info).isNull()
    )
    parse_error = when(is_json_object(doc), "bad_type").otherwise("bad_json")
    reason = when(col("document").isNull(), parse_error).when(
        has_invalid_date, "bad_date"
    )
    result = struct(
        reason.alias("reason"),
        _nullify_quoted_signed_number(info, doc).alias("info"),
        "document.innings",
    )
    return parsed.select(*raw.columns, inline(array(result)))


def _nullify_quoted_signed_number(info: Column, doc: Column) -> Column:
    """Null out a match number like "-3". Only unquoted JSON integers may be signed, but both parse to the same string."""
    int_value = from_json(doc, _INT_MATCH_NUMBER_SCHEMA)["info"]["event"][
        "match_number"
    ]
    is_quoted = (
        info["event"]["match_number"].startswith("-").eqNullSafe(True)
        & int_value.isNull()
    )
    return when(
        is_quoted, info.withField("event.match_number", lit(None).cast("string"))
    ).otherwise(info)


def scan_raw(raw: DataFrame) -> DataFrame:
    """Return the valid documents of a raw table as nested records (match_id, info, innings)."""
    return parse_documents(raw).filter(col("reason").isNull()).drop("doc", "reason")


def reject_bad_documents(raw: DataFrame) -> DataFrame:
    return (
        parse_documents(raw)
        .filter(col("reason").isNotNull())
        .select("match_id", "reason")
    )


def scan_team_names(raw: DataFrame) -> DataFrame:
    """Parse only the team name fields into (match_id, info, innings), skipping deliveries and validation."""
    return raw.select("match_id", inline(array(from_json("doc", _TEAM_NAMES_SCHEMA))))
