"""Cache of token ids, so each distinct word is encoded only once. Most words in a batch are cache hits."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.common.arrays import gather, lengths_to_offsets

Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_PIECES_PER_CALL = 1000


class PieceCache:
    """Cache the token ids of text pieces.

    When the cache exceeds ``max_bytes``, the newer half is evicted, since pieces seen earlier tend to be more frequent.

    ``encoder`` returns the concatenated token ids of a list of pieces and the token count of each piece. Lookups search
    a sorted hash array and then compare the full string, which takes a fraction of the memory of a dict.
    """

    def __init__(self, encoder: Encoder, max_bytes: int = 64 << 20):
        self._encoder = encoder
        self._max_bytes = max_bytes
        self._pieces = pa.array([""])
        self._ids = np.empty(0, np.int32)
        self._offsets = np.zeros(2, np.int64)
        self._hashes = np.array([hash("")])
        self._numbers = np.zeros(1, np.int32)

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-piece offsets. Empty pieces produce no tokens."""
        dict_encoded = pieces.dictionary_encode()
        return gather(
            *self.encode_different(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy()
        )

    def encode_different(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but skip deduplication. Intended for pieces that are mostly distinct."""
        cache_indices = self._number(pieces)
        encoded = gather(self._ids, self._offsets, cache_indices)
        while len(self._pieces) > 1 and self._bytes() > self._max_bytes:
            self._keep_oldest(len(self._pieces) // 2)
        return encoded

    def _number(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and inserting any cache misses."""
        strings = pieces.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, strings), np.int64, len(strings))
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        cache_indices = np.empty(len(hashes), np.int32)
        cache_indices[order] = self._numbers.take(slots, mode="clip")
        is_miss = np.asarray(pc.not_equal(self._pieces.take(cache_indices), pieces))

        misses = strings[is_miss].tolist()
        if misses:
            encoded = [
                self._encoder(misses[i : i + _PIECES_PER_CALL])
                for i in range(0, len(misses), _PIECES_PER_CALL)
            ]
            ids, lengths = map(np.concatenate, zip(*encoded))
            cache_indices[is_miss] = len(self._pieces) + np.arange(len(misses))
            self._pieces = pa.concat_arrays([self._pieces, pieces.filter(is_miss)])
            self._offsets = np.append(
                self._offsets, len(self._ids) + lengths_to_offsets(lengths)[1:]
            )
            self._ids = np.concatenate([self._ids, ids], dtype=np.int32)
            slots = slots[is_miss[order]]
            miss_indices = order[is_miss[order]]
            self._hashes = np.insert(self._hashes, slots, hashes[miss_indices])
            self._numbers = np.insert(self._numbers, slots, cache_indices[miss_indices])
        return cache_indices

    def _bytes(self) -> int:
        return sum(
            array.nbytes
            for array in (
                self._pieces,
                self._ids,
                self._offsets,
                self._hashes,
                self._numbers,
            )
        )

    def _keep_oldest(self, count: int) -> None:
        keep_mask = self._numbers < count
        self._hashes, self._numbers = self._hashes[keep_mask], self._numbers[keep_mask]
        self._pieces, self._offsets = self._pieces[:count], self._offsets[: count + 1]
        self._ids = self._ids[: self._offsets[-1]]
