"""Content-defined suffix sampling for a sparse suffix array, so that identical text samples the same suffixes.

The *anchor* (minimizer) of each ``min_bytes`` window is the position whose next ``PREFIX_BYTES`` have the smallest
hash, with ties going to the leftmost (Grabowski and Raniszewski, "Sampled suffix array with minimizers", 2017).
Identical windows have their anchors at the same offset, so the sampled suffixes share a prefix. Adjacent windows
usually share an anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from scorebook.llm.common.arrays import (
    HASH_MULTIPLIER,
    mark_changes,
    distinct,
    lengths_to_offsets,
)

PREFIX_BYTES = 24

_WINDOWS_AT_ONCE = 1 << 15
_ANCHORS_AT_ONCE = 1 << 17
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Anchors:
    """Anchors in a batch of texts. Each has a *piece*: the byte range [start, stop) of its text that its windows cover.

    ``content`` holds the concatenated texts. ``places`` and ``origins`` are the offsets into ``content`` of each
    anchor and of the start of its text, respectively.
    """

    content: np.ndarray
    places: np.ndarray
    origins: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def prefixes(self) -> np.ndarray:
        """Return the first ``PREFIX_BYTES`` bytes of each anchor's suffix."""
        return (
            sliding_window_view(self.content, PREFIX_BYTES)[self.places]
            .view(f"S{PREFIX_BYTES}")
            .ravel()
        )

    def pieces(self) -> pa.Array:
        return extract_substrings(
            self.content, self.origins + self.starts, self.stops - self.starts
        )


def concatenate_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
    )[0]
    return np.frombuffer(concatenated.as_buffer(), np.uint8), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def extract_substrings(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping substrings of ``content`` as a binary array."""
    width = int(lengths.max(initial=1))
    windows = sliding_window_view(np.pad(content, (0, width)), width)[starts]
    substring_bytes = (
        windows
        if (lengths == width).all()
        else windows[np.arange(width) < lengths[:, None]]
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(substring_bytes),
    ]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _select_window_anchors(content: np.ndarray, min_bytes: int) -> np.ndarray:
    uint64_words = np.ndarray(len(content) - 7, "<u8", content, strides=(1,)).copy()
    n_prefixes = len(content) - PREFIX_BYTES + 1
    hashes = np.zeros(n_prefixes, np.uint64)
    for offset in range(0, PREFIX_BYTES, 8):
        hashes ^= hashes >> 32
        hashes += uint64_words[offset : offset + n_prefixes]
        hashes *= HASH_MULTIPLIER
    # Pack the position into the low 32 bits so the minimum identifies the leftmost position with the smallest hash.
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(n_prefixes, dtype=np.uint64)
    n_covered = 1
    n_candidates = min_bytes - PREFIX_BYTES + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)


def find_anchors(texts: pa.Array, min_bytes: int) -> Iterator[Anchors]:
    """Yield the anchors of all windows contained in a single text, in order and in size-limited batches."""
    content, offsets = concatenate_texts(texts)
    if len(content) < min_bytes:
        return
    blocks = []
    for start in range(0, len(content) - min_bytes + 1, _WINDOWS_AT_ONCE):
        window_anchors = _select_window_anchors(
            content[start : start + _WINDOWS_AT_ONCE + min_bytes - 1], min_bytes
        )
        run_starts = np.flatnonzero(mark_changes(window_anchors))
        blocks.append(np.array([run_starts, window_anchors[run_starts]]) + start)
    run_starts, run_anchors = np.hstack(blocks)

    # Also split runs of windows that share an anchor at the start of each text and after its last full window.
    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = distinct(np.concatenate([run_starts, offsets, window_ends]))
    for batch_start in range(0, len(boundaries) - 1, _ANCHORS_AT_ONCE):
        batch_bounds = boundaries[batch_start : batch_start + _ANCHORS_AT_ONCE + 1]
        rows = np.searchsorted(offsets, batch_bounds[:-1], "right") - 1
        is_within_text = batch_bounds[:-1] < window_ends[rows]
        starts = batch_bounds[:-1][is_within_text]
        ends = batch_bounds[1:][is_within_text]
        rows = rows[is_within_text]
        positions = run_anchors[np.searchsorted(run_starts, starts, "right") - 1]
        text_starts = offsets[rows]
        yield Anchors(
            content,
            positions,
            text_starts,
            rows,
            starts - text_starts,
            ends + min_bytes - 1 - text_starts,
        )
