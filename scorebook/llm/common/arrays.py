"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np

# Multiplicative hashing constant: 2**64 divided by the golden ratio. It is odd and has well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concatenate_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def gather(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated sequences selected by ``indices`` and their new offsets."""
    starts = offsets.take(indices)
    lengths = offsets.take(indices + 1) - starts
    return values.take(concatenate_ranges(starts, lengths)), lengths_to_offsets(lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def mark_changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def last_marked_indices(mask: np.ndarray) -> np.ndarray:
    """Return the index of the nearest true value at or before each position."""
    return np.flatnonzero(mask)[np.cumsum(mask) - 1]


def distinct(keys: np.ndarray) -> np.ndarray:
    """Return the distinct keys in ascending order. On large arrays, sorting is faster than hash-based ``numpy.unique``."""
    sorted_keys = np.sort(keys)
    return sorted_keys[mark_changes(sorted_keys)]


def mark_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return a mask of all occurrences of duplicated keys."""
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(~mark_changes(keys[order]))
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices - 1]] = True
    return mask


def merge_spans(
    starts: np.ndarray, stops: np.ndarray, *groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans [start, stop) within each group.

    For each merged span in order, return the index of its first input span and the merged stop position.
    """
    order = np.lexsort((starts, *groups))
    # Offset each group past the previous one so that a single running maximum works across all groups.
    group_offsets = (
        np.cumsum(mark_changes(*[group[order] for group in groups])) << 32
        if groups
        else 0
    )
    max_stops = np.maximum.accumulate(stops[order] + group_offsets)
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = (starts[order] + group_offsets)[1:] > max_stops[:-1]
    return order[is_new_span], (max_stops - group_offsets)[np.roll(is_new_span, -1)]
