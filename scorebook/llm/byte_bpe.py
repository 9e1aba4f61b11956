"""Byte-level BPE encoding, decoding and exact incremental re-encoding of edited documents."""

from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, lit

from scorebook.llm.common.arrays import lengths_to_offsets
from scorebook.llm.common.batches import ship_library, make_struct_array, text_udf
from scorebook.llm.common.columns import sanitize_text, with_struct_fields
from scorebook.llm.common.piece_cache import PieceCache
from scorebook.llm.prefix_bpe import PrefixTable, Vocabulary

# GPT-2 style pre-tokenization pattern. It splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space after a non-whitespace character always starts a piece, regardless of the surrounding context.
_NEXT_BOUNDARY = regex.compile(r"\S ")
_PREVIOUS_BOUNDARY = regex.compile(r"\S ", regex.REVERSE)


class _Codec:
    """Executor-side tokenizer state, reused across tasks."""

    def __init__(self, rank_file: bytes, pattern: str):
        self._vocabulary = Vocabulary.parse(rank_file)
        self._split = regex.compile(pattern).findall
        self._cache = PieceCache(self._encode_pieces)
        tokens = map(
            self._vocabulary.spellings.get, range(max(self._vocabulary.spellings) + 1)
        )
        self._bytes = pa.array(
            [token and token.encode("latin-1") for token in tokens], pa.binary()
        )

    def _encode_piece(self, piece: str) -> list[int]:
        piece_bytes = piece.encode()
        token_id = self._vocabulary.ranks.get(piece_bytes.decode("latin-1"))
        return (
            PrefixTable(self._vocabulary, piece_bytes).ids()
            if token_id is None
            else [token_id]
        )

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(map(self._encode_piece, pieces))
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = pa.array(
            [self._split(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )
        ids, offsets = self._cache.encode(pieces.flatten())
        return pa.ListArray.from_arrays(
            offsets[pieces.offsets.to_numpy()].astype(np.int32), ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._bytes))), ids, None
        )
        offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._bytes.take(valid_ids), mask=id_lists.is_null()
            ),
            b"",
        )

    def edit(
        self, ids: np.ndarray, start: int, stop: int, replacement: str
    ) -> np.ndarray:
        tokens = self._bytes.take(ids)
        text = b"".join(tokens.to_pylist()).decode()
        start = min(max(start, 0), len(text))
        stop = min(max(stop, start), len(text))
        prev_match = _PREVIOUS_BOUNDARY.search(text, 0, start)
        next_match = _NEXT_BOUNDARY.search(text, stop)
        left = prev_match.start() + 1 if prev_match else 0
        right = next_match.start() + 1 if next_match else len(text)
        new_ids, _ = self._encode_pieces(
            self._split(text[left:start] + replacement + text[stop:right])
        )
        byte_offsets = [len(text[:position].encode()) for position in (left, right)]
        token_start, token_stop = np.searchsorted(
            lengths_to_offsets(pc.binary_length(tokens).to_numpy()), byte_offsets
        )
        return np.concatenate([ids[:token_start], new_ids, ids[token_stop:]])


@lru_cache(maxsize=1)
def _codec(rank_file: bytes, pattern: str) -> _Codec:
    return _Codec(rank_file, pattern)


class ByteBpe:
    """A byte-level BPE tokenizer for Spark columns. Its token ids match ``tiktoken`` without special tokens.

    ``rank_file`` is the path to a ``.tiktoken`` file on the driver. Its contents (about 1-2 MB) are broadcast.
    ``edit`` requires ``pattern`` to start a piece at every space that follows a non-whitespace character.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
    ):
        ship_library(spark)
        self._definition = spark.sparkContext.broadcast(
            (Path(rank_file).read_bytes(), pattern)
        )

    def _codec(self) -> _Codec:
        return _codec(*self._definition.value)

    def encode(self, column: str = "text") -> Column:
        """Encode each text to token ids in linear time, without truncation. Null or empty text gives an empty array."""
        return text_udf(lambda texts: self._codec().encode(texts), "array<int>")(
            sanitize_text(column)
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self._codec().decode(id_lists)

        return arrow_udf(decode_batch, "binary")(ids)

    def edit(
        self, ids: Column, start: Column, stop: Column, replacement: Column
    ) -> Column:
        """Return the token ids of an encoded text after replacing characters [start, stop).

        Only the words around the edit are re-encoded. Positions are zero-based and clamped to the text bounds;
        a null position means the end of the text. A null ``replacement`` or ``ids`` is treated as empty.
        """

        def edit_batch(
            replacements: pa.Array,
            id_lists: pa.Array,
            starts: pa.Array,
            stops: pa.Array,
        ) -> pa.Array:
            rows = zip(
                id_lists,
                starts.to_pylist(),
                stops.to_pylist(),
                replacements.to_pylist(),
            )
            edited_ids = [
                self._codec().edit(old_ids.values.to_numpy(), *edit_args)
                for old_ids, *edit_args in rows
            ]
            return pa.array(edited_ids, pa.list_(pa.int32()))

        positions = [coalesce(position, lit(2**31)) for position in (start, stop)]
        ids_or_empty = coalesce(ids, array()).cast("array<int>")
        return text_udf(edit_batch, "array<int>")(
            coalesce(replacement, lit("")), ids_or_empty, *positions
        )

    def append(self, ids: Column, suffix: Column) -> Column:
        """Return the token ids of an encoded text after appending ``suffix``, which may merge with its last tokens."""
        return self.edit(ids, lit(None), lit(None), suffix)

    def encode_and_decode(self, documents_df: DataFrame) -> DataFrame:
        """Add an ``ids`` column of token ids and a ``decoded`` column of their bytes for round-trip validation.

        Null or empty text gives empty outputs, and long text is never truncated. Only ``text`` is read, so document
        ids may be null or duplicated. Empty input produces empty output. Existing ``ids`` and ``decoded`` columns
        are overwritten.
        """

        def round_trip_batch(texts: pa.Array) -> pa.StructArray:
            ids = self._codec().encode(texts)
            return make_struct_array(ids=ids, decoded=self._codec().decode(ids))

        return with_struct_fields(
            documents_df,
            text_udf(round_trip_batch, "ids array<int>, decoded binary")(
                sanitize_text()
            ),
        )
