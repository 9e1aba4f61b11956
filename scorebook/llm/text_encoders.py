"""Encode batches of texts as token ids using the ``tokenizers`` library."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scorebook.llm.common.arrays import gather, lengths_to_offsets, concatenate_ranges
from scorebook.llm.common.piece_cache import PieceCache
from scorebook.llm.common.words import Words

# Latin, Greek and Cyrillic letters that remain letters after normalization and lowercasing.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x500))
    if letter.lower().isalpha() and unicodedata.is_normalized("NFC", letter)
)
# Punctuation that cannot start a contraction or a special token.
_PUNCTUATION = '!"#$%&)*,.:;?'


class TextEncoder:
    """Encoder that tokenizes each text in full. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        ids = list(map(self._ids, texts.to_pylist()))
        return np.concatenate(ids), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


class WordEncoder(TextEncoder):
    """Encoder that tokenizes word by word and caches the results.

    The tokenizer must lowercase, drop whitespace, split punctuation from letters and mark the end of each word. A
    word's ids are then independent of context, case and trailing punctuation, so each distinct word is tokenized only
    once, which gives the same ids many times faster.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(
                "only a tokenizer that marks word ends can be applied word by word"
            )
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True
        self._stems, self._rests = PieceCache(self._encode_stems), PieceCache(
            self._encode_any, 16 << 20
        )

    def _encode_stems(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode all stems as one text. Each stem is a single word, so end-of-word tokens mark the boundaries."""
        ids = self._ids(" ".join(stems))
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _encode_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        word_ids = np.array(encoding.word_ids, np.int32)
        return np.array(encoding.ids, np.int32), np.bincount(
            word_ids, minlength=len(words)
        )

    def _encode_spellings(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word as a *stem* of letters plus a punctuation *suffix*, or whole if it has any other form."""
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        can_split = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(words),
        )
        stem_ids, stem_offsets = self._stems.encode_different(
            pc.if_else(can_split, pc.ascii_lower(stems), "")
        )
        suffix_ids, suffix_offsets = self._rests.encode(
            pc.if_else(can_split, suffixes, words)
        )
        bounds = np.column_stack([stem_offsets, suffix_offsets + len(stem_ids)])
        interleaved_indices = concatenate_ranges(
            bounds[:-1].ravel(), np.diff(bounds, axis=0).ravel()
        )
        return (
            np.concatenate([stem_ids, suffix_ids])[interleaved_indices],
            stem_offsets + suffix_offsets,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        ids, offsets = gather(*self._encode_spellings(words.vocabulary), words.ids)
        return ids, offsets[words.offsets]
