"""Tests for the suffix index and byte-level deduplication against a brute-force sliding-window reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error

from scorebook.llm import anchors
from scorebook.llm.common import parcels
from scorebook.llm.common.columns import Corpus
from scorebook.llm.repeated_bytes import confirm_repeats, remove_repeated_bytes
from scorebook.llm.suffix_index import SuffixIndex
from tests.llm.corpus import (
    Row,
    assert_columns_equal,
    documents,
    make_edge_case_rows,
    prose,
    find_marked_spans,
    with_conflicting_columns,
)
from tests.support import ShuffleLossInjector, assert_rows_equal


def reference_remove_repeated_bytes(rows: list[Row], width: int) -> list[tuple]:
    def get_windows(doc_id: int | None, content: bytes) -> list[bytes]:
        return (
            []
            if doc_id is None
            else [content[pos : pos + width] for pos in range(len(content) - width + 1)]
        )

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window: dict[bytes, int] = {}
    for doc_id, content in encoded_rows:
        for window in get_windows(doc_id, content):
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    results = []
    for doc_id, content in encoded_rows:
        removed_mask, seen_windows = [False] * len(content), set()
        for pos, window in enumerate(get_windows(doc_id, content)):
            if min_id_by_window[window] < doc_id or window in seen_windows:
                removed_mask[pos : pos + width] = [True] * width
            seen_windows.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                kept_bytes,
                len(content),
                sum(removed_mask),
                find_marked_spans(removed_mask),
            )
        )
    return results


@given(st.lists(st.text("ab\x00", max_size=40), min_size=1), st.integers(24, 40))
def test_each_window_has_one_content_defined_anchor(fragments, width):
    texts = [(fragment * 3).encode() for fragment in fragments] + [
        "".join(fragments).encode()
    ]
    anchor_offsets, windows = {}, []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_WINDOWS_AT_ONCE", 50)
        patch.setattr(anchors, "_ANCHORS_AT_ONCE", 7)
        for batch in anchors.find_anchors(pa.array(texts), width):
            for row, start, stop, anchor_pos in zip(
                batch.rows, batch.starts, batch.stops, batch.places - batch.origins
            ):
                for pos in range(start, stop - width + 1):
                    windows.append((row, pos))
                    assert (
                        anchor_offsets.setdefault(
                            texts[row][pos : pos + width], anchor_pos - pos
                        )
                        == anchor_pos - pos
                    )
    assert windows == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - width + 1)
    ]


def test_deduplication_matches_reference_on_edge_cases(spark):
    passage = prose(9, 60)
    boundary_texts = [
        passage,
        f"#{passage[:99]}#",
        f"%{passage[150:250]}%",
        passage[:60],
        passage[60:120],
    ]
    split_multibyte_texts = [f"{prose(8, 30)}é", f"{prose(8, 30)}è"]
    rows = [
        *make_edge_case_rows(),
        *enumerate(boundary_texts + split_multibyte_texts, 10),
    ]
    deduped_df = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, rows), "n_bytes", "family")
    )
    assert_columns_equal(
        deduped_df,
        ("doc_id", "kept_bytes", "n_bytes", "n_removed", "removed_spans"),
        reference_remove_repeated_bytes(rows, 100),
    )


def test_index_levels_merge_geometrically_and_preserve_matches(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(parcels, "MAX_PARCELS", 2)
    rng, shared_phrase = random.Random(0), prose(0, 8)
    fragments = [prose(seed, 4) for seed in range(1, 30)]
    rows = [
        (
            doc_id,
            " ".join([*rng.choices(fragments, k=2), shared_phrase, prose(doc_id, 5)]),
        )
        for doc_id in range(100, 190)
    ]
    corpus = Corpus.measure(documents(spark, rows))
    texts_df = corpus.texts(col("text").cast("binary"))
    index_dir = str(tmp_path / "index")

    SuffixIndex.create(index_dir, texts_df, corpus.n_bytes, ranges=4, min_bytes=40)
    for batch_index, expected_levels in enumerate(
        [{1: 1}, {2: 2}, {1: 3, 2: 2}, {4: 4}, {1: 5, 4: 4}]
    ):
        index = SuffixIndex(spark, index_dir)
        with ShuffleLossInjector(spark):
            index.add(texts_df.filter(col("key.doc") % 5 == batch_index))
        assert index.levels() == expected_levels

    spans = confirm_repeats(texts_df, index.matches(), 40, family_pieces=5).collect()
    expected = {
        (doc_id, pos)
        for doc_id, *_, removed_spans in reference_remove_repeated_bytes(rows, 40)
        for bounds in removed_spans
        for pos in range(*bounds)
    }
    assert {
        (span.key.doc, pos) for span in spans for pos in range(span.start, span.stop)
    } == expected


def test_failed_batch_leaves_index_unchanged(spark, tmp_path):
    texts_df = Corpus.measure(documents(spark, [(1, prose(1, 50))])).texts(
        col("text").cast("binary")
    )
    index = SuffixIndex.create(str(tmp_path), texts_df, 300, ranges=2, min_bytes=100)
    with pytest.raises(Exception, match="unreadable"):
        index.add(
            texts_df.repartition(2).withColumn(
                "text", raise_error("unreadable").cast("binary")
            )
        )
    assert (index.batches, index.matches().count()) == (0, 0)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_bytes(documents(spark, [])))
