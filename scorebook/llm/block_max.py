"""An inverted index with batched block-max WAND search.

Blocks are ranges of entry ids shared by all terms, as in Dimopoulos, Nepomnyachiy and Suel, "A candidate
filtering mechanism for fast top-k query processing on modern CPUs" (2013). Each (query, block) pair is therefore an
independent *lane*, and cursor updates can be vectorised across lanes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from scorebook.llm.common.arrays import (
    mark_changes,
    lengths_to_offsets,
    concatenate_ranges,
)

Hit = tuple[int, int, float]

_LANES_PER_BATCH = 1 << 14


class BlockMaxIndex:
    """An index of (term, entry, impact) postings. An entry's score is the sum of its impacts for the query terms."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 8,
    ):
        self._width = block_size
        self._blocks = int(entries.max(initial=0)) // block_size + 1
        keys = terms.astype(np.int64) * self._blocks * block_size + entries
        order = np.argsort(keys)
        self._keys = keys[order]
        self._slots = entries[order] % block_size
        self._impacts = impacts[order]

        block_starts = np.flatnonzero(mark_changes(self._keys // block_size))
        self._block_offsets = np.append(block_starts, len(keys))
        self._block_numbers = entries[order][block_starts] // block_size
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._term_offsets = lengths_to_offsets(np.bincount(terms[order][block_starts]))

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Hit]:
        """Yield every (query, entry, score) with a score of at least ``threshold``, which must be positive.

        The input must be distinct (query, term) pairs, sorted by query.
        """
        groups = queries // max(_LANES_PER_BATCH // self._blocks, 1)
        for start, stop in pairwise(
            [*np.flatnonzero(mark_changes(groups)), len(queries)]
        ):
            yield from self._search_group(
                queries[start:stop], terms[start:stop], threshold
            )

    def _search_group(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Hit]:
        """Prune lanes whose block maxima sum to less than the threshold, and search the rest with a cursor per term."""
        block_counts = self._term_offsets[terms + 1] - self._term_offsets[terms]
        blocks = concatenate_ranges(self._term_offsets[terms], block_counts)
        lanes = (
            np.repeat((queries - queries[0]) * self._blocks, block_counts)
            + self._block_numbers[blocks]
        )
        is_active = np.bincount(lanes, self._block_maxima[blocks]) >= threshold
        active_lanes = np.flatnonzero(is_active)
        selected = np.flatnonzero(is_active[lanes])
        for lane, slot, score in self._wand(
            (np.cumsum(is_active) - 1)[lanes[selected]], blocks[selected], threshold
        ):
            query, block = divmod(int(active_lanes[lane]), self._blocks)
            yield int(queries[0]) + query, block * self._width + slot, score

    def _wand(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[Hit]:
        """Run WAND, scoring only pivots: each lane's first entry whose cumulative upper bound reaches the threshold."""
        cursors = self._block_offsets[blocks]
        while len(cursors):
            slots = self._slots[cursors]
            n_lanes = lanes.max() + 1
            upper_bounds = np.bincount(
                lanes * self._width + slots,
                self._block_maxima[blocks],
                n_lanes * self._width,
            )
            pivots = (upper_bounds.reshape(n_lanes, -1).cumsum(axis=1) < threshold).sum(
                axis=1
            )

            gaps = pivots[lanes] - slots
            lagging = np.flatnonzero(gaps > 0)
            cursors[lagging] = np.searchsorted(
                self._keys, self._keys[cursors[lagging]] + gaps[lagging]
            )
            ends = self._block_offsets[blocks + 1]
            on_pivot = (cursors < ends) & (
                self._slots.take(cursors, mode="clip") == pivots[lanes]
            )
            scores = np.bincount(lanes[on_pivot], self._impacts[cursors[on_pivot]])
            hits = np.flatnonzero(scores >= threshold)
            yield from zip(hits.tolist(), pivots[hits].tolist(), scores[hits].tolist())

            cursors += on_pivot
            active = np.flatnonzero(cursors < ends)
            cursors = cursors[active]
            lanes = lanes[active]
            blocks = blocks[active]
