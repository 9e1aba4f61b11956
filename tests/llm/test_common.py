"""Tests for the helpers shared by the text operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from scorebook.llm.common import parcels
from scorebook.llm.common.arrays import merge_spans
from scorebook.llm.common.batches import bounded_slices, ship_library
from scorebook.llm.common.parcels import RecordKind, Route
from scorebook.llm.common.piece_cache import PieceCache
from scorebook.llm.common.samples import balanced_sample, labelled_sample
from scorebook.llm.common.words import split_words
from tests.llm.corpus import documents, find_marked_spans, words
from tests.support import assert_rows_equal, count_rows_by_value, make_df


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merge_spans_returns_maximal_spans_per_group(spans):
    groups, starts, lengths = np.array(spans, int).reshape(-1, 3).T
    first_indices, stops = merge_spans(starts, starts + lengths, groups)
    masks = [
        [any(g == group and s <= pos < s + n for g, s, n in spans) for pos in range(40)]
        for group in range(3)
    ]
    expected = [
        (group, *span)
        for group, mask in enumerate(masks)
        for span in find_marked_spans(mask)
    ]
    assert list(zip(groups[first_indices], starts[first_indices], stops)) == expected


@given(st.lists(st.text("ab \t\n\r\x0b\x0c\x1c\x85 "), min_size=1))
def test_splits_words_only_on_ascii_whitespace(texts):
    tokens, offsets = split_words(pa.array(["cut off", *texts])[1:])
    assert [
        tokens[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(words, texts))


def test_slices_are_bounded_without_splitting_oversized_text():
    texts = pa.array(["aa", "", "bb", "c" * 50, "d", "e"])
    assert [texts[chunk].to_pylist() for chunk in bounded_slices(texts, 4)] == [
        ["aa", "", "bb"],
        ["c" * 50],
        ["d", "e"],
    ]


def test_unpack_returns_only_records_of_matching_kind():
    kind = RecordKind("one", [("number", "i8"), ("tag", "S2")])
    other_kind = RecordKind("other", [("number", "i4")])
    records = kind.make(np.array([5, -1, 7]), np.array([b"a", b"bb", b"c"]))
    packed_batch = kind.pack(records, np.array([300, 2, 300]))
    mixed_table = pa.Table.from_batches(
        [packed_batch, other_kind.pack(other_kind.make(np.arange(2)), np.arange(2))]
    )
    assert packed_batch["shard"].to_pylist() == [2, 300]
    assert kind.unpack(mixed_table).tolist() == [(-1, b"bb"), (5, b"a"), (7, b"c")]


def test_routes_records_to_shards_with_bounded_fan_out(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_PARCELS", 4)
    ship_library(spark)
    kind = RecordKind("numbers", [("number", "i8")])
    route = Route.to(50)
    batches = [
        route.send(kind, kind.make(numbers), numbers % 50)
        for numbers in np.array_split(np.arange(1000), 7)
    ]
    routed_table = route.deliver(
        spark.createDataFrame(pa.Table.from_batches(batches)), kind
    ).toArrow()
    assert max(map(len, batches)) == 4
    for shard in range(50):
        shard_records = kind.unpack(
            routed_table.filter(np.asarray(routed_table["shard"]) == shard)
        )
        assert sorted(shard_records["number"]) == list(range(shard, 1000, 50))


@given(st.lists(st.lists(st.text("abc", max_size=4))))
def test_cache_encodes_all_pieces_when_over_capacity(batches):
    cache = PieceCache(
        lambda pieces: (
            np.array(list("".join(pieces).encode()), int),
            list(map(len, pieces)),
        ),
        100,
    )
    for pieces in batches:
        ids, offsets = cache.encode(pa.array(pieces, pa.string()))
        assert [
            bytes(ids[start:stop].tolist()).decode()
            for start, stop in zip(offsets, offsets[1:])
        ] == pieces


def test_labelled_sample_excludes_invalid_conflicting_and_unmatched_labels(spark):
    docs_df = documents(
        spark,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (6, 1),
        (None, 1),
    ]
    labels_df = make_df(spark, label_rows, "doc_id long, quality int")
    assert_rows_equal(
        labelled_sample(docs_df, labels_df, "quality", 10),
        (1, "a", True),
        (2, "", False),
    )
    assert labelled_sample(docs_df, labels_df, "quality", 1).count() == 1


def test_balanced_sample_preserves_minority_class(spark):
    df = spark.range(100).selectExpr(
        "if(id < 3, 'rare', 'common') AS label", "string(id) AS text"
    )
    sample_counts = count_rows_by_value(balanced_sample(df.union(df), 10))
    assert (
        sorted(label for _, label, _ in sample_counts.elements())
        == ["common"] * 7 + ["rare"] * 3
    )
    assert count_rows_by_value(balanced_sample(df.repartition(3), 10)) == sample_counts
