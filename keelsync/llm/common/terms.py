"""Vectorised tokenisation and hashing of text batches, without a Python object per token."""

import sys
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex

from keelsync.llm.common import ragged

# Bit flags for character classes. Each ideograph is a separate token.
LOWER, UPPER, DIGIT, IDEOGRAPH, SYMBOL, NON_ASCII, NON_HEX = (
    1 << bit for bit in range(7)
)
IN_WORD = LOWER | UPPER | DIGIT

# Later patterns override earlier ones. Caseless letters and combining marks count as lower case.
_KIND_PATTERNS = [
    (LOWER, r"[\p{L}\p{M}]+"),
    (UPPER, r"\p{Lu}+"),
    (DIGIT, r"\p{N}+"),
    (IDEOGRAPH, r"[\p{Han}\p{Hiragana}\p{Katakana}]+"),
    (0, r"\s+"),
]
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_MIN_POWER_TABLE_SIZE = 1 << 20


class Characters:
    """Code points and character classes of concatenated texts, each terminated by a newline."""

    def __init__(self, texts: pa.Array | list[str]):
        strings = texts if isinstance(texts, list) else texts.to_pylist()
        self.joined = "\n".join([*strings, ""])
        self.text_starts = ragged.lengths_to_offsets(
            [len(string) + 1 for string in strings]
        )
        self.points = np.frombuffer(self.joined.encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        self.kinds = _kinds().take(self.points)


class Tokens(Characters):
    """Tokens of a text batch: alphanumeric runs, plus single characters in the `singles` classes.

    `starts` and `ends` are positions in `joined`, and `offsets` groups the tokens by text.
    """

    def __init__(self, texts: pa.Array | list[str], singles: int = IDEOGRAPH):
        super().__init__(texts)
        in_word = np.concatenate(([False], self.kinds & IN_WORD != 0, [False]))
        is_standalone = self.kinds & singles != 0
        self.starts = np.flatnonzero((in_word[1:-1] & ~in_word[:-2]) | is_standalone)
        self.ends = np.flatnonzero((in_word[1:-1] & ~in_word[2:]) | is_standalone) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The case-insensitive 64-bit hash of each token."""
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash arbitrary character spans with the same rolling hash used for tokens."""
        _, inverse_powers = _powers(self._power_count)
        prefix_hashes = self._running_hash
        return mix64(
            (prefix_hashes.take(ends) - prefix_hashes.take(starts))
            * inverse_powers.take(starts)
        )

    def owner_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given token."""
        return np.searchsorted(self.offsets, token_indices, side="right") - 1

    @cached_property
    def _running_hash(self) -> np.ndarray:
        powers, _ = _powers(self._power_count)
        prefix_hashes = np.zeros(len(self.points) + 1, np.uint64)
        np.multiply(
            _case_folded_hashes().take(self.points),
            powers[: len(self.points)],
            out=prefix_hashes[1:],
        )
        return np.cumsum(prefix_hashes, out=prefix_hashes)

    @property
    def _power_count(self) -> int:
        return max(_MIN_POWER_TABLE_SIZE, len(self.points))


def hash_words(words: list[str]) -> np.ndarray:
    """Hash each word the same way `Tokens` hashes a token."""
    tokens = Tokens(words)
    return tokens.hash_spans(tokens.text_starts[:-1], tokens.text_starts[1:] - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that distributes uint64 values uniformly."""
    values = (values ^ (values >> 32)) * _MIX_MULTIPLIER
    return values ^ (values >> 32)


class HashIndex:
    """An index over a small set of hashes, for fast membership lookups on large arrays."""

    _SLOTS = 1 << 18

    def __init__(self, members: np.ndarray):
        self._order = np.argsort(members)
        self._sorted = members[self._order]
        self._occupied = np.zeros(self._SLOTS, bool)
        self._occupied[self._slots(members)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matches in `hashes` and their indices in `members`."""
        candidates = np.flatnonzero(self._occupied.take(self._slots(hashes)))
        sorted_positions = (
            np.searchsorted(self._sorted, hashes[candidates], side="right") - 1
        )
        is_match = self._sorted[sorted_positions] == hashes[candidates]
        return candidates[is_match], self._order[sorted_positions[is_match]]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (self._SLOTS - 1)


@cache
def _kinds() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    all_chars = (
        np.arange(len(kinds), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for kind, pattern in _KIND_PATTERNS:
        for match in regex.finditer(pattern, all_chars):
            kinds[match.start() : match.end()] = kind
    kinds[128:] |= NON_ASCII
    kinds |= NON_HEX
    kinds[list(b"0123456789abcdefABCDEF")] ^= NON_HEX
    return kinds


@cache
def _case_folded_hashes() -> np.ndarray:
    """Build a lookup table with a case-insensitive hash for each code point."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    uppercase = np.flatnonzero(_kinds() & UPPER)
    code_points[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    code_points[ord("ς")] = ord("σ")
    return mix64(mix64(code_points + 1))


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, ...]:
    bases = (_BASE, pow(_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)
