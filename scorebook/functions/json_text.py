"""Strict JSON parsing with Spark's built-in parser.

``from_json`` stops at the end of the first value, so it accepts ``{} upload complete``. To detect trailing
content, the text is wrapped in a two-element array with a sentinel as the second element. The sentinel is the
sole trailing element only if the text is exactly one JSON value. It is a hash of the text, so the input cannot
spoof it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from scorebook.schemas import TEXT, make_struct

_SENTINEL_KEY = "__seal"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _sentinel_value(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(
        lit("["),
        text,
        lit(f',{{"{_SENTINEL_KEY}":"'),
        _sentinel_value(text),
        lit('"}]'),
    )


def _trailing_elements(items: Column) -> Column:
    return F.slice(items, 2, 2)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON object, ignoring surrounding whitespace."""
    sentinels = from_json(
        _wrap_with_sentinel(text),
        ArrayType(make_struct(**{_SENTINEL_KEY: TEXT})),
        _STRICT_JSON_OPTIONS,
    )[_SENTINEL_KEY]
    return text.rlike(r"\A[ \t\r\n]*+\{") & _trailing_elements(sentinels).eqNullSafe(
        array(_sentinel_value(text))
    )


def is_json_value(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON value of any type. Slower than ``is_json_object``."""
    items = from_json(_wrap_with_sentinel(text), ArrayType(TEXT), _STRICT_JSON_OPTIONS)
    return _trailing_elements(items).eqNullSafe(
        array(to_json(struct(_sentinel_value(text).alias(_SENTINEL_KEY))))
    )


def try_parse_json(text: Column, schema: StructType) -> Column:
    """Parse the text against ``schema`` in one pass. Pass the result to ``extract_parsed_object``."""
    item_schema = StructType(
        [*schema.fields, *make_struct(**{_SENTINEL_KEY: TEXT}).fields]
    )
    envelope = concat(lit('{"items":'), _wrap_with_sentinel(text), lit("}"))
    return from_json(
        envelope,
        make_struct(items=ArrayType(item_schema), unreadable=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def extract_parsed_object(parse_result: Column, text: Column) -> Column:
    """Extract the object from a ``try_parse_json`` result.

    Return null unless the text is exactly one strict JSON object that matches the schema.
    """
    items = parse_result["items"]
    has_valid_sentinel = _trailing_elements(items[_SENTINEL_KEY]) == array(
        _sentinel_value(text)
    )
    return when(parse_result["unreadable"].isNull() & has_valid_sentinel, get(items, 0))
