"""Tests for SimHash clustering against a brute-force pairwise reference."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from scorebook.llm import simhash
from tests.llm.corpus import (
    documents,
    collect_columns,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, make_df


def reference_simhash(text: str | None) -> int:
    tokens = words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def reference_clusters(nodes: set[int], radius: int) -> dict[int, frozenset]:
    return find_connected_components(
        nodes,
        [
            (a, b)
            for a in nodes
            for b in nodes
            if ((a ^ b) % 2**64).bit_count() <= radius
        ],
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    """Return (doc_id, text, fingerprint, component_id) for edge-case rows and sliding windows over one text."""
    sliding_window_rows = [
        (doc_id, " ".join(words(prose(7, 700))[2 * doc_id : 2 * doc_id + 600]))
        for doc_id in range(10, 50)
    ]
    rows = [
        *make_edge_case_rows(),
        *sliding_window_rows,
        (60, prose(1, 60).upper()),
        (61, "two words"),
        (None, "without any id"),
    ]
    fingerprints = [to_signed_int64(reference_simhash(text)) for _, text in rows]
    clusters = reference_clusters(set(fingerprints), 3)
    keyed_fingerprints = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    component_ids = {
        fp: min(
            (
                doc_id
                for doc_id, other_fp in keyed_fingerprints
                if other_fp in clusters[fp]
            ),
            default=None,
        )
        for fp in fingerprints
    }
    return [(*row, fp, component_ids[fp]) for row, fp in zip(rows, fingerprints)]


def test_groups_match_brute_force_reference(spark, expected):
    docs_df = with_conflicting_columns(
        documents(spark, [row[:2] for row in expected]), "component_id", "checksum"
    )
    assert_rows_equal(
        simhash.near_duplicate_groups(docs_df),
        *[(doc_id, fp, component_id) for doc_id, _, fp, component_id in expected]
    )


def test_deduplication_keeps_one_row_per_group(spark, expected):
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(
            documents(spark, [row[:2] for row in expected]), "keeper"
        )
    )
    clusters = reference_clusters({fp for _, _, fp, _ in expected}, 3)
    actual = [
        (doc_id, clusters[to_signed_int64(reference_simhash(text))])
        for doc_id, text in collect_columns(deduplicated_df, "doc_id", "text")
    ]
    assert Counter(actual) == Counter(
        {(component_id, clusters[fp]) for _, _, fp, component_id in expected}
    )


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_small_tiles_and_skewed_cells_preserve_components(spark, as_if_large, radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(40)]]
    sampled_centres = rng.choices(centres, k=200) + [centres[2]] * 100
    nodes = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
        for centre in sampled_centres
    }
    fingerprints_df = make_df(spark, [(node,) for node in nodes], "fingerprint long")
    edges = simhash.fingerprint_links(
        fingerprints_df, len(nodes), radius, cell_size=10, tile_size=3
    ).collect()
    assert find_connected_components(nodes, edges) == reference_clusters(nodes, radius)


def test_tile_pairs_are_pruned_by_popcount_difference():
    pairs = simhash.tile_pairs(
        np.array([10, 11, 14, 20, 24, 25]), radius=3, tile_size=2
    )
    assert [(left.start, right.start) for left, right in pairs] == [
        (0, 0),
        (0, 2),
        (2, 2),
        (4, 4),
    ]


@pytest.mark.parametrize("cells", [1, 10**6, 10**9])
def test_any_three_bit_difference_is_disjoint_from_some_mask(cells):
    rng = random.Random(0)
    masks = simhash.agreement_masks(3, cells)
    assert all(2 ** (mask % 2**64).bit_count() >= cells for mask in masks)
    for _ in range(2000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(diff_bits & mask == 0 for mask in masks)


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(simhash.near_duplicate_groups(documents(spark, [])))
