"""Utilities for code point arrays: character classes, run detection and rolling hashes."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex

LETTER, WORD, SPACE, CAPITAL, LINE_BREAK, STOP, UNSPACED = (
    1 << bit for bit in range(7)
)

_CHAR_CLASS_PATTERNS = {
    LETTER: r"\p{L}",
    WORD: r"[\p{L}\p{M}\p{N}]",
    SPACE: r"\s",
    CAPITAL: r"[\p{Lu}\p{Lt}]",
    LINE_BREAK: r"[\n-\r\x85\u2028\u2029]",
    STOP: r"[\p{Sentence_Terminal}…]",
    UNSPACED: r"[\p{Han}\p{Hiragana}\p{Katakana}。！？]",
}

_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWER_COUNT = 1 << 17


def code_points(text: str) -> np.ndarray:
    """Convert a text to a uint32 array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def _char_class_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for run in regex.finditer(f"{pattern}+", all_chars):
            table[run.start() : run.end()] |= char_class
    return table


def classify_chars(codepoints: np.ndarray) -> np.ndarray:
    """Return the character class bitmask (``LETTER``, ``CAPITAL``, etc.) of each code point."""
    return _char_class_table().take(codepoints)


def find_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of non-zero flags."""
    padded = np.zeros(len(flags) + 2, bool)
    padded[1:-1] = flags
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to diffuse each input bit across all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _powers(count: int) -> tuple[np.ndarray, ...]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


_cached_powers = cache(_powers)


class RollingHash:
    """Karp-Rabin substring hashes, each computed in constant time from prefix sums."""

    def __init__(self, codepoints: np.ndarray):
        count = len(codepoints)
        fits_cache = count <= _CACHED_POWER_COUNT
        powers, self._falling = (
            _cached_powers(_CACHED_POWER_COUNT) if fits_cache else _powers(count)
        )
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum((codepoints + 1) * powers[:count], out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash the non-empty substrings ``[start, end)``. Hashes are position-independent."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._falling[starts])

    def grams(self, size: int) -> np.ndarray:
        """Hash every character n-gram of length ``size``, indexed by start offset."""
        count = max(len(self._sums) - size, 0)
        return self.of(slice(count), slice(size, size + count))
