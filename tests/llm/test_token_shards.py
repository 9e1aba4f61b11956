"""Round-trip tests for grammar compression and token shards."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorebook.llm import grammar
from scorebook.llm.queries import WORD_TOKENIZER, tokenizer_path
from scorebook.llm.text_encoders import TextEncoder, WordEncoder
from scorebook.llm.token_shards import read_documents, read_range, write_token_shards
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_rows_equal


@given(
    st.lists(st.integers(0, 2), max_size=300), st.integers(0, 300), st.integers(0, 300)
)
def test_extract_round_trips_any_slice(ids, bound_a, bound_b):
    compressed = grammar.compress(np.array(ids, int), min_uses=2, min_gain=0)
    start, stop = sorted(min(bound, len(ids)) for bound in (bound_a, bound_b))
    assert compressed.extract(0, len(compressed)).tolist() == ids
    assert compressed.extract(start, stop).tolist() == ids[start:stop]


def test_most_frequent_overlapping_pair_is_replaced_first():
    compressed = grammar.compress(
        np.array([1, 2, 3, 7, 1, 2, 3, 8, 2, 3, 9]), min_uses=2, min_gain=0
    )
    assert list(zip(compressed.lefts, compressed.rights, compressed.lengths)) == [
        (2, 3, 2),
        (1, 10, 3),
    ]
    assert compressed.sequence.tolist() == [11, 7, 11, 8, 10, 9]
    with pytest.raises(IndexError):
        compressed.extract(5, 12)


@pytest.mark.parametrize("period", [1, 2, 500])
def test_repetitive_ids_compress_to_small_grammar(period):
    ids = np.tile(
        np.random.default_rng(0).integers(0, 50_000, period), 100_000 // period
    )
    compressed = grammar.compress(ids)
    assert len(compressed.sequence) + 3 * len(compressed.lefts) < len(ids) / 40
    assert (compressed.extract(0, len(ids)) == ids).all()


def test_word_encoder_matches_text_encoder():
    tokenizer_json = Path(tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
    edge_cases = [
        "<|ENDOFTEXT|> a<|endoftext|>. J\u030c, IT'S. a.'s ΟΔΟΣ! ... \u0958. \u1100\u1161?",
        "",
    ]
    texts = pa.array(
        [
            *edge_cases,
            *[f"A{char}. {char}B!? x.{char} {char}" for char in map(chr, range(0x600))],
        ]
    )
    word_encoder = WordEncoder(tokenizer_json)
    text_encoder = TextEncoder(tokenizer_json)
    for batch in (texts[:700], texts[1:2], texts):
        assert [part.tolist() for part in word_encoder.encode(batch)] == [
            part.tolist() for part in text_encoder.encode(batch)
        ]


@pytest.mark.parametrize(
    "tokenizer_file, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_shards_store_all_token_ids_in_document_order(
    spark, tmp_path, as_if_large, tokenizer_file, by_word
):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "tokens [1]")
    tokenizer_json_path = tokenizer_path(tokenizer_file)
    write_token_shards(
        with_conflicting_columns(documents(spark, rows), "tie"),
        output_dir,
        tokenizer_json_path,
        1,
        by_word,
        shard_bytes=300,
    )
    stored_rows = sorted(
        read_documents(spark, output_dir).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(tokenizer_json_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [doc_id for doc_id, _ in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(ids) for _, ids in actual]
    ).tolist()

    chunks = sorted(read_range(spark, output_dir, 70, 3000).collect())
    assert len(chunks) > 1 and chunks[0].start == 70
    assert (
        b"".join(chunk.ids for chunk in chunks)
        == b"".join(row.ids for row in stored_rows)[4 * 70 : 4 * 3000]
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_token_shards(
        documents(spark, []), str(tmp_path), tokenizer_path(WORD_TOKENIZER), 1
    )
    assert_rows_equal(read_documents(spark, str(tmp_path)))
    assert_rows_equal(read_range(spark, str(tmp_path), 0, 10))
