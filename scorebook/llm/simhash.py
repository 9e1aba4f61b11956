"""Near-duplicate document detection using SimHash and exact, tiled Hamming distance comparisons.

Distinct fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared with one vectorized
XOR and popcount, and is skipped if the tiles' popcounts already differ by more than the radius.

Comparing all tiles in a corpus would be quadratic, so fingerprints are first hashed into buckets (*cells*) of a few
thousand and tiled within each cell. Fingerprints within the radius match on at least one whole block of bits, and
each block is used as a bucketing key, so no matching pair is missed.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from scorebook.distributed.graphs import connected_components
from scorebook.distributed.joins import join_skewed, join_salted, top_per_group
from scorebook.llm.common.batches import ship_library, text_udf
from scorebook.llm.common.columns import temp_column_name, sanitize_text
from scorebook.sources.scratch import materialize, materialize_with_metrics

SEED = 42
FINGERPRINT_BITS = 64
TILE_SIZE = 256
CELL_SIZE = 8192

_HASHES_PER_BATCH = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[shift:] for shift in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(column: str = "text", shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, as a signed long, from the bits set in over half of the shingles' XXH64 hashes.

    Text is lowercased (ASCII only) and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms
    a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return text_udf(compute_fingerprints, "long")(sanitize_text(column))


def tile_pairs(
    popcounts: np.ndarray, radius: int, tile_size: int
) -> Iterator[tuple[slice, slice]]:
    """Yield the tile pairs that may contain a match, given the fingerprints' popcounts in ascending order."""
    for left_start in range(0, len(popcounts), tile_size):
        tile = slice(left_start, left_start + tile_size)
        candidate_stop = np.searchsorted(
            popcounts, int(popcounts[tile][-1]) + radius, "right"
        )
        for right_start in range(left_start, candidate_stop, tile_size):
            yield tile, slice(right_start, right_start + tile_size)


def _union_components(
    roots: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Union the given node pairs and return each node's root, the smallest node in its component."""
    while (disjoint := roots[sources] != roots[targets]).any():
        sources = roots[sources[disjoint]]
        targets = roots[targets[disjoint]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _link_cell(cell: pa.Table, radius: int, tile_size: int) -> pa.Table:
    """Return at most one edge per fingerprint, preserving the connected components of the cell's matching pairs."""
    fingerprints = np.sort(cell["fingerprint"].to_numpy()).view(np.uint64)
    fingerprints = fingerprints[
        np.argsort(np.bitwise_count(fingerprints), kind="stable")
    ]
    roots = np.arange(len(fingerprints))
    for left_tile, right_tile in tile_pairs(
        np.bitwise_count(fingerprints), radius, tile_size
    ):
        distances = np.bitwise_count(
            fingerprints[left_tile, None] ^ fingerprints[right_tile]
        )
        rows, columns = np.divmod(
            np.flatnonzero(distances <= radius), distances.shape[1]
        )
        roots = _union_components(
            roots, left_tile.start + rows, right_tile.start + columns
        )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    signed = fingerprints.view(np.int64)
    return pa.table({"source": signed[non_roots], "target": signed[roots[non_roots]]})


def agreement_masks(radius: int, n_cells: int) -> list[int]:
    """Return bit masks, as signed longs, such that any two fingerprints within the radius match on at least one.

    Of ``radius + n`` blocks, at least ``n`` match exactly. ``n`` is 1 unless more bits are needed to fill the cells.
    """
    n_matching = next(
        (
            n
            for n in range(1, 4)
            if 2 ** (FINGERPRINT_BITS * n // (radius + n)) >= n_cells
        ),
        4,
    )
    blocks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, radius + n_matching))
        for start in range(radius + n_matching)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, n_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def fingerprint_links(
    fingerprints: DataFrame,
    count: int,
    radius: int,
    cell_size: int = CELL_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (source, target) edges that connect, directly or transitively, all fingerprints within ``radius`` bits.

    The input holds about ``count`` distinct fingerprints. Oversized cells are split into slices, and each pair of
    slices is compared separately.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1} bits")
    ship_library(fingerprints.sparkSession)
    n_cells = max(math.ceil(count / cell_size), 1)
    cell_ids = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(n_cells))
        + mask_index * n_cells
        for mask_index, mask in enumerate(agreement_masks(radius, n_cells))
    ]
    bucketed = fingerprints.select(
        "fingerprint", explode(array(*cell_ids)).alias("cell")
    )
    slice_counts = bucketed.groupBy("cell").agg(
        ceil(F.count("*") / (2 * cell_size)).alias("slices")
    )
    n_slices = coalesce("slices", lit(1))
    sliced = join_skewed(
        bucketed, slice_counts.filter(col("slices") > 1), "cell", how="left"
    ).withColumns(
        {
            "own": pmod(F.hash("fingerprint"), n_slices),
            "other": explode(sequence(lit(0), n_slices - 1)),
        }
    )
    paired = sliced.select(
        "fingerprint", "cell", sort_array(array("own", "other")).alias("pair")
    )
    grouped = paired.groupBy("cell", "pair")
    return grouped.applyInArrow(
        lambda cell: _link_cell(cell, radius, tile_size), "source long, target long"
    )


def _with_representatives(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return (doc_id, checksum, fingerprint, keeper) per row. ``keeper`` is its group's first row, null ids last."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    rows = materialize(
        documents.select("doc_id", xxhash64("text").alias("checksum"), fingerprint)
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "checksum")
    nodes, metrics = materialize_with_metrics(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        count=F.count("*"),
    )
    edges = fingerprint_links(nodes, metrics["count"], radius)
    components = materialize(connected_components(nodes, "fingerprint", edges))
    representatives = components.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    lookup = join_salted(
        components, representatives, "component", col("fingerprint")
    ).select("fingerprint", "keeper")
    return join_salted(rows, lookup, "fingerprint", struct("doc_id", "checksum"))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``doc_id``, SimHash ``fingerprint`` and ``component_id``.

    Fingerprints at Hamming distance ``radius`` or less are linked, and ``component_id`` is the smallest id in the
    connected component. Null and empty texts have fingerprint 0, which is matched like any other. Texts are not
    truncated. Duplicate rows are preserved, and rows that share an id are clustered by their own texts. A component
    with only null ids has a null ``component_id``. Empty input gives empty output, and other columns are ignored.
    """
    rows = _with_representatives(documents, shingle_words, radius)
    return rows.select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each of the ``near_duplicate_groups``, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Any remaining tie is broken arbitrarily.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    representatives = (
        _with_representatives(documents, shingle_words, radius)
        .select("keeper.doc_id", "keeper.checksum")
        .distinct()
    )
    keyed = documents.withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("checksum"))
    )
    deduplicated = top_per_group(keyed, [key_col], ["doc_id"], 1, rank_col)
    return deduplicated.join(
        representatives.select(struct("doc_id", "checksum").alias(key_col)),
        key_col,
        "left_semi",
    ).drop(key_col, rank_col)
