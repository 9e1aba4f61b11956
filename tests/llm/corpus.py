"""Helpers for building small document tables. All text, including the low-quality samples, is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

Row = tuple[int | None, str | None]

# Intermediate column names used by the operators, plus one name that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "key",
    "doc",
    "variant",
    "start",
    "stop",
    "shard",
    "fingerprint",
    "component",
    "label",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 !?",
    "Ünï𝒳code with wide\x1cspaces İ ß 語",
    "nul\x00inside  and\r\nline\n\nbreaks ",
    "it's <|endoftext|> we'll",
    "again " * 300,
    "x" * 3000,
]

_SYLLABLES = [
    "an",
    "ble",
    "ed",
    "er",
    "ing",
    "ly",
    "on",
    "re",
    "st",
    "th",
    "tion",
    "wh",
]


def prose(seed: int, words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate synthetic sentences with about 20 words per line. Different seeds share no long passages."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + (
            "."
            if i == words - 1
            else rng.choices([" ", ", ", ". ", ".\n"], [16, 1, 2, 1])[0]
        )
        for i in range(words)
    )


def junk(seed: int, words: int) -> str:
    """Generate low-quality text: menu-style separators, uppercase with exclamation marks, or repeated words."""
    text = prose(seed, words)
    if seed % 3 == 0:
        return text.replace(" ", " | ")
    if seed % 3 == 1:
        return text.upper().replace(" ", "!! ")
    return re.sub(r"(\w+) ", r"\1 \1 \1 ", text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[Row]:
    """Build rows covering null, empty and very long texts; null, negative and duplicate IDs; and duplicate rows."""
    shared_passage = prose(1, 60)
    return [
        *enumerate(EDGE_CASE_TEXTS, 100),
        *enumerate(EDGE_CASE_TEXTS, 200),
        (-5, shared_passage),
        (7, f"{prose(2, 30)} {shared_passage}"),
        (7, f"{prose(2, 30)} {shared_passage}"),
        (7, f"{prose(2, 30)} {prose(3, 40)}"),
        (None, shared_passage),
        (None, prose(4, 40)),
        (2**62, f"{prose(4, 40)} {prose(5, 40_000)} {shared_passage}"),
    ]


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add sentinel columns whose names collide with the operators' internal columns and ``output_columns``."""
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_columns)}
    )


def collect_columns(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns``, asserting that the internal-name sentinels from ``with_conflicting_columns`` are intact."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)
    return [tuple(_to_hashable(row[name]) for name in columns) for row in rows]


def assert_columns_equal(
    result_df: DataFrame, columns: tuple[str, ...], expected: list[tuple]
) -> None:
    assert Counter(collect_columns(result_df, *columns)) == Counter(
        map(_to_hashable, expected)
    )


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def find_marked_spans(mask: list[bool]) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]
