"""Vectorised word and line splitting for text batches, and count features for the quality models."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from scorebook.llm.common.arrays import (
    HASH_MULTIPLIER,
    distinct,
    lengths_to_offsets,
    concatenate_ranges,
    segment_sums,
)

# Characters that are common in markup, tables and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "others",
    "small_letters",
    "capitals",
    "digits",
    "symbols",
    "stops",
    "exclamations",
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. ``ids`` indexes ``vocabulary``; ``offsets`` marks where each text starts."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start position and 64-bit fingerprint of every n-gram of ``width`` words."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]
        fingerprints = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for shift in range(width):
            fingerprints *= HASH_MULTIPLIER
            fingerprints += hashes[shift : shift + len(fingerprints)]
        window_counts = np.maximum(self.counts - width + 1, 0)
        rows = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = concatenate_ranges(0, window_counts)
        return rows, starts, fingerprints[self.offsets[rows] + starts]

    def profile(self) -> dict[str, np.ndarray]:
        """Return per-text counts of words, distinct words, consecutive duplicate words and characters by class."""
        n_texts = len(self.counts)
        keys = np.repeat(np.arange(n_texts) << 32, self.counts) | self.ids
        by_class = {
            name: segment_sums(counts[self.ids], self.offsets)
            for name, counts in self._class_counts().items()
        }
        return by_class | {
            "characters": sum(by_class.values()),
            "words": self.counts,
            "different_words": np.bincount(distinct(keys) >> 32, minlength=n_texts),
            "stutters": np.bincount(
                keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_texts
            ),
        }

    def _class_counts(self) -> dict[str, np.ndarray]:
        """Count the characters of each class in every vocabulary word."""
        classes = _build_char_class_table()[
            code_points("".join(self.vocabulary.to_numpy(zero_copy_only=False)))
        ]
        offsets = lengths_to_offsets(pc.utf8_length(self.vocabulary).to_numpy())
        return {
            name: segment_sums(classes == class_id, offsets)
            for class_id, name in enumerate(CHARACTER_CLASSES)
        }


@dataclass(frozen=True)
class Lines:
    """Flattened non-blank lines of a batch, with per-text offsets."""

    texts: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        lines = pc.split_pattern(texts, "\n")
        has_word = (
            pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
        )
        return cls(
            lines.flatten().filter(has_word),
            lengths_to_offsets(has_word)[lines.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def repeats(self) -> np.ndarray:
        """Return a mask of the lines that duplicate an earlier line in the same text."""
        keys = (
            np.repeat(np.arange(len(self.counts)) << 32, self.counts)
            | self.texts.dictionary_encode().indices
        )
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def unicode_categories() -> np.ndarray:
    """Return the Unicode general category (e.g. ``Lu``) of every code point."""
    return np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "U2"
    )


@cache
def _build_char_class_table() -> np.ndarray:
    categories = unicode_categories()
    class_members = {
        "small_letters": np.isin(categories.astype("U1"), ["L", "M"]),
        "capitals": categories == "Lu",
        "digits": categories == "Nd",
        "symbols": code_points(SYMBOLS),
        "stops": code_points(".,;:"),
        "exclamations": code_points("!?"),
    }
    table = np.zeros(len(categories), np.uint8)
    for name, characters in class_members.items():
        table[characters] = CHARACTER_CLASSES.index(name)
    return table
