"""Re-Pair grammars over token ids (Larsson and Moffat, "Off-line dictionary-based compression", 2000)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from scorebook.llm.common.arrays import (
    mark_changes,
    last_marked_indices,
    lengths_to_offsets,
    concatenate_ranges,
)

SYMBOL_DTYPE = np.dtype("<u4")
# Must be odd, so that multiplication permutes the 32-bit integers without collisions.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """Token ids compressed into a shorter ``sequence`` of grammar symbols.

    Symbols below ``terminals`` are token ids. Symbol ``terminals + n`` is a rule that produces ``lefts[n]`` followed by
    ``rights[n]``, and fully expands to ``lengths[n]`` token ids.
    """

    terminals: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(self.terminals, np.int32), self.lengths.astype(np.int32)]
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._widths[self.sequence])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range [start, stop), expanding only the symbols that overlap it."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"[{start}, {stop}) is not within the {len(self)} ids")
        ids = np.empty(stop - start, SYMBOL_DTYPE)
        first, last = np.searchsorted(self._offsets, [start + 1, stop])
        symbols = self.sequence[first - 1 : last]
        positions = self._offsets[first - 1 : last] - start
        is_full_range = len(ids) == len(self)
        while len(symbols):
            if not is_full_range:
                overlaps = (positions < len(ids)) & (
                    positions + self._widths[symbols] > 0
                )
                symbols = symbols[overlaps]
                positions = positions[overlaps]
            is_rule = symbols >= self.terminals
            terminal_indices = np.flatnonzero(~is_rule)
            rule_indices = np.flatnonzero(is_rule)
            ids[positions[terminal_indices]] = symbols[terminal_indices]
            rules = symbols[rule_indices] - self.terminals
            positions = positions[rule_indices]
            lefts = self.lefts.take(rules)
            symbols = np.concatenate([lefts, self.rights.take(rules)])
            positions = np.concatenate(
                [positions, positions + self._widths.take(lefts)]
            )
        return ids


def _sorted_pairs(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all adjacent pairs, encoded as ``left * n_symbols + right`` and sorted, with their start positions."""
    pairs = np.multiply(sequence[:-1], n_symbols, dtype=np.int64)
    pairs += sequence[1:]
    position_bits = len(pairs).bit_length()
    if n_symbols**2 << position_bits >= 2**63:
        positions = np.argsort(pairs)
        return pairs[positions], positions
    # Packing the position into the low bits and sorting in place is several times faster than argsort.
    pairs <<= position_bits
    pairs |= np.arange(len(pairs), dtype=np.int32)
    pairs.sort()
    positions = pairs.astype(np.int32) & ((1 << position_bits) - 1)
    pairs >>= position_bits
    return pairs, positions


def _frequent_pairs(
    sequence: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs that occur at least ``min_uses`` times, their counts, and their positions grouped by pair."""
    pairs, positions = _sorted_pairs(sequence, n_symbols)
    shifted = pairs[min_uses - 1 :]
    boundaries = np.flatnonzero(
        np.diff(pairs[: len(shifted)] == shifted, prepend=False, append=False)
    )
    starts = boundaries[::2]
    counts = boundaries[1::2] - boundaries[::2] + min_uses - 1
    return (
        pairs[starts],
        counts,
        positions[concatenate_ranges(starts, counts)].astype(np.intp),
    )


def _choose_pairs(
    sequence: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs to replace in one pass, their replacement counts, and the positions grouped by pair."""
    pairs, counts, positions = _frequent_pairs(sequence, n_symbols, min_uses)

    # Break ties by pair rather than by position, so all copies of a passage are rewritten identically.
    ranks = np.empty(len(pairs), np.int32)
    ranks[
        np.argsort(
            counts << 32 | np.arange(len(pairs), dtype=np.uint32) * _HASH_MULTIPLIER
        )
    ] = (np.arange(len(pairs)) + 1)
    priorities = np.zeros(len(sequence) + 1, np.int32)
    priorities[1:][positions] = np.repeat(ranks, counts)
    # In a run of identical symbols a pair overlaps itself, so skip every second occurrence.
    repeat_positions = np.flatnonzero(sequence[1:] == sequence[:-1])
    indices = np.arange(len(repeat_positions))
    priorities[1:][
        repeat_positions[
            (indices - last_marked_indices(mark_changes(repeat_positions - indices)))
            % 2
            == 1
        ]
    ] = 0

    is_local_max = (
        (priorities[1:-1] > priorities[:-2]) & (priorities[1:-1] > priorities[2:])
    )[positions]
    use_counts = np.add.reduceat(
        is_local_max, lengths_to_offsets(counts)[:-1], dtype=np.int32
    )
    selected = use_counts >= min_uses
    return (
        pairs[selected],
        use_counts[selected],
        positions.compress(is_local_max & np.repeat(selected, counts)),
    )


def compress(ids: np.ndarray, min_uses: int = 4, min_gain: float = 0.02) -> Grammar:
    """Build a grammar by repeatedly replacing frequent adjacent pairs with new symbols.

    Each pass replaces many pairs at once: every occurrence that is more frequent than both overlapping pairs, since
    sequential Re-Pair would have replaced it first. Storing a rule costs three integers, so a rule needs at least
    ``min_uses`` occurrences. Compression stops once a pass shrinks the sequence by a fraction of ``min_gain`` or less.
    """
    if min_uses < 2:
        raise ValueError("a rule must be used at least twice")
    sequence = np.array(ids, SYMBOL_DTYPE)
    n_terminals = int(sequence.max(initial=0)) + 1
    widths = np.ones(n_terminals, SYMBOL_DTYPE)
    rules = [np.empty((2, 0), SYMBOL_DTYPE)]
    while len(sequence) > 1:
        pairs, use_counts, positions = _choose_pairs(sequence, len(widths), min_uses)
        new_rules = np.array(np.divmod(pairs, len(widths)), SYMBOL_DTYPE)
        sequence[positions] = np.repeat(
            len(widths) + np.arange(len(pairs), dtype=SYMBOL_DTYPE), use_counts
        )
        rules.append(new_rules)
        widths = np.concatenate(
            [widths, widths[new_rules].sum(axis=0, dtype=SYMBOL_DTYPE)]
        )
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        if len(positions) <= min_gain * len(keep_mask):
            break
    return Grammar(n_terminals, *np.hstack(rules), widths[n_terminals:], sequence)
