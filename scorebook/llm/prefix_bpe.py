"""Byte-pair encoding (BPE) by dynamic programming over prefixes, without replaying the merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Of all tokens that match the end of a prefix,
exactly one can therefore follow the last token of the preceding prefix. A table of these last tokens determines the
encoding of every prefix.

Bytes are represented as Latin-1 strings, one character per byte, because the Aho-Corasick automaton requires strings.
"""

import base64
import math
from functools import cache, lru_cache

import ahocorasick

# Sentinel for the last token of the empty prefix.
START = -1


class Vocabulary:
    """A BPE vocabulary with ranks as token ids. Each token is one of the 256 bytes or merges two lower-rank tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.spellings = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, ranks))
        self.endings = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.endings.add_word(token, (rank, len(token)))
        self.endings.make_automaton()
        self.halves = cache(self._halves)
        self.can_follow = lru_cache(maxsize=1 << 18)(self._can_follow)

    @classmethod
    def parse(cls, content: bytes) -> "Vocabulary":
        """Parse the contents of a ``.tiktoken`` file, which has one base64 token and its rank per line."""
        fields = content.split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2], strict=True)
            }
        )

    def _halves(self, token: int) -> tuple[int, ...] | None:
        """Return the pair that merges into ``token``, an empty tuple for a single byte, or None if it is unreachable."""
        token_text = self.spellings[token]
        if len(token_text) == 1:
            return ()
        for split_index in range(1, len(token_text)):
            pair = self.ranks.get(token_text[:split_index]), self.ranks.get(
                token_text[split_index:]
            )
            if None not in pair and all(
                self._exists_before(subtoken, token) for subtoken in pair
            ):
                if self._stay_apart(*pair, until=token):
                    return pair
        return None

    def _exists_before(self, token: int, rank: float) -> bool:
        return (
            len(self.spellings[token]) == 1
            or token < rank
            and self.halves(token) is not None
        )

    def _stay_apart(self, left: int, right: int, until: float) -> bool:
        """Return True if no merge ranked below ``until`` crosses the boundary between two tokens.

        Undoes the tokens' merges in reverse order. For each pair spanning the boundary, another merge must have
        consumed one side before the pair could merge. Rank ties are broken in favour of the leftmost merge.
        """
        while (
            self.ranks.get(self.spellings[left] + self.spellings[right], math.inf)
            >= until
        ):
            if self.halves(left) and (left > right or not self.halves(right)):
                until, left = left, self.halves(left)[1]
            elif self.halves(right):
                until, right = right + 1, self.halves(right)[0]
            else:
                return True
        return False

    def _can_follow(self, previous: int, token: int) -> bool:
        return self.halves(token) is not None and (
            previous == START or self._stay_apart(previous, token, math.inf)
        )


class PrefixTable:
    """A byte string and the last token of each of its prefixes, updated incrementally on every edit."""

    def __init__(self, vocabulary: Vocabulary, content: bytes = b""):
        self._vocabulary = vocabulary
        self._text = content.decode("latin-1")
        self.last_tokens = [START]
        self._fill(len(content))

    def _fill(self, length: int) -> None:
        """Extend the table to cover the first ``length`` bytes. The automaton yields the tokens ending at each byte."""
        last_tokens = self.last_tokens
        can_follow = self._vocabulary.can_follow
        next_end = len(last_tokens) - 1
        scan_start = max(next_end - self._vocabulary.longest, 0)
        next_end -= scan_start
        for end, (token, token_length) in self._vocabulary.endings.iter(
            self._text[scan_start:length]
        ):
            if end == next_end and can_follow(last_tokens[-token_length], token):
                last_tokens.append(token)
                next_end += 1

    def append(self, content: bytes) -> None:
        """Append ``content``. Existing table entries are unchanged."""
        self.replace(len(self._text), len(self._text), content)

    def replace(self, start: int, stop: int, content: bytes) -> None:
        """Replace the bytes in [start, stop) with ``content``.

        An entry depends only on the last ``longest`` bytes and entries. Once that many consecutive entries after the
        edit match their old values, all later entries do too and are reused.
        """
        old_tail = self.last_tokens[stop + 1 :]
        lookback = self._vocabulary.longest
        edit_end = start + len(content)
        self._text = self._text[:start] + content.decode("latin-1") + self._text[stop:]
        del self.last_tokens[start + 1 :]
        self._fill(edit_end)
        for offset in range(0, len(old_tail), lookback):
            self._fill(edit_end + offset + lookback)
            if (
                self.last_tokens[edit_end + offset + 1 :]
                == old_tail[offset : offset + lookback]
            ):
                self.last_tokens += old_tail[offset + lookback :]
                break

    def ids(self) -> list[int]:
        """Return the token ids of the whole string by backtracking from its end."""
        ids = []
        length = len(self._text)
        token_texts = self._vocabulary.spellings
        while length:
            ids.append(token := self.last_tokens[length])
            length -= len(token_texts[token])
        return ids[::-1]
