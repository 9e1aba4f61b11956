"""Tests for the prefix BPE encoder: parity with tiktoken, and incremental appends and edits."""

import base64
import random
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from scorebook.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from scorebook.llm.prefix_bpe import PrefixTable, Vocabulary
from scorebook.llm.queries import BYTE_RANKS, tokenizer_path
from tests.llm.corpus import (
    assert_columns_equal,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "====",
    "0",
    "00",
    "é",
    "語",
    "'",
    "'s",
    "ll",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=40
).map("".join)


@cache
def vocabulary(name: str = BYTE_RANKS) -> Vocabulary:
    return Vocabulary.parse(Path(tokenizer_path(name)).read_bytes())


@cache
def library(name: str = BYTE_RANKS, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def bpe(spark) -> ByteBpe:
    return ByteBpe(spark, tokenizer_path(BYTE_RANKS))


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
@given(text=TEXTS)
def test_prefix_table_matches_tiktoken(name, text):
    assert PrefixTable(vocabulary(name), text.encode()).ids() == library(
        name, "(?s).+"
    ).encode_ordinary(text)


def test_unreachable_token_is_never_emitted():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"cd": 258,
        b"abcd": 259,
    }
    assert PrefixTable(Vocabulary(ranks), b"abcd!").ids() == [
        ord("a"),
        256,
        ord("d"),
        ord("!"),
    ]


@given(
    TEXTS,
    TEXTS,
    st.integers(0, 60),
    st.integers(0, 20),
    st.sampled_from([b"", b"a" * 700, b"the end " * 90]),
)
def test_incremental_updates_match_full_rebuild(
    initial_text, replacement_text, start, length, suffix
):
    content = initial_text.encode() + suffix
    replacement = replacement_text.encode()
    start, stop = min(start, len(content)), min(start + length, len(content))
    table = PrefixTable(vocabulary(), initial_text.encode())
    table.append(suffix)
    table.replace(start, stop, replacement)
    assert (
        table.last_tokens
        == PrefixTable(
            vocabulary(), content[:start] + replacement + content[stop:]
        ).last_tokens
    )


def test_edit_recomputes_only_nearby_entries(monkeypatch):
    table = PrefixTable(vocabulary(), prose(1, 5000).encode())
    calls = []
    can_follow = vocabulary().can_follow
    monkeypatch.setattr(
        vocabulary(),
        "can_follow",
        lambda *pair: calls.append(pair) or can_follow(*pair),
    )
    table.replace(100, 105, b"changed")
    assert 0 < len(calls) < 2000


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, bpe):
    unicode_text = "".join(
        f"a{chr(codepoint)}1{chr(codepoint)}  "
        for codepoint in [*range(0x250), *range(0x2000, 0x2070), 0xFEFF]
    )
    rows = [*make_edge_case_rows(), (1, unicode_text)]
    encoded_df = bpe.encode_and_decode(
        with_conflicting_columns(documents(spark, rows), "ids", "decoded")
    )
    expected = [
        (doc_id, library().encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_columns_equal(encoded_df, ("doc_id", "ids", "decoded"), expected)
    assert_rows_equal(bpe.encode_and_decode(documents(spark, [])))


def test_edit_and_append_match_reencoded_text(spark, bpe):
    rng = random.Random(0)

    def generate_text(num_fragments: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=num_fragments))

    edits = [
        (generate_text(30), *sorted(rng.choices(range(70), k=2)), generate_text(i % 4))
        for i in range(400)
    ]
    edits_df = make_df(
        spark,
        [*edits, (None, 0, 0, None)],
        "text string, start int, stop int, new string",
    )
    ids_col, new_col = bpe.encode(), col("new")
    for row in edits_df.select(
        "*",
        bpe.edit(ids_col, col("start"), col("stop"), new_col),
        bpe.append(ids_col, new_col),
    ).collect():
        old_text, new_text = row.text or "", row.new or ""
        assert row[-2] == library().encode_ordinary(
            old_text[: row.start] + new_text + old_text[row.stop :]
        )
        assert row[-1] == library().encode_ordinary(old_text + new_text)


def test_unknown_ids_decode_to_null(spark, bpe):
    ids_df = make_df(
        spark,
        [([64, 65],), ([],), (None,), ([64, None],), ([-1],), ([10**6],)],
        "ids array<int>",
    )
    assert_rows_equal(
        ids_df.select(bpe.decode(col("ids"))), (b"ab",), (b"",), *[(None,)] * 4
    )
