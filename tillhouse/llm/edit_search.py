"""Approximate word sequence matching using CGK embedding, bit-sampling LSH and exact verification.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a word window.
Each step emits the current word, and a random bit derived from the step and word decides whether
to advance. Two walks misaligned by an edit soon resynchronize, so a small edit distance maps to a
small Hamming distance. Each hash key is built from a few sampled steps of a walk.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillhouse.llm.characters import (
    WORD,
    RollingHash,
    code_points,
    classify_chars,
    find_runs,
    mix64,
)

# Window sizes in words. Each item uses the largest size that does not exceed its length.
WINDOW_SIZES = sorted({int(1.25**power) for power in range(22)})

STEPS_PER_WORD = 2
STEPS_PER_KEY = 3
KEYS_PER_WALK = 8
RECALL_TRIALS = 1000
MAX_WALKS = 512
STEPS_AT_ONCE = 1 << 21
COLLISIONS_AT_ONCE = 1 << 17
GRAM_TABLE_BITS = 24


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each alphanumeric run."""
    return find_runs(classify_chars(code_points(text)) & WORD)


def word_hashes(text: str) -> np.ndarray:
    """Return a non-zero hash for each word, ignoring case and surrounding punctuation."""
    codes = code_points(text.casefold())
    return RollingHash(codes).of(*find_runs(classify_chars(codes) & WORD)) | np.uint64(
        1
    )


@dataclass(frozen=True)
class WalkHash:
    """Locality-sensitive hash of ``size``-word windows using ``walks`` independent embeddings."""

    size: int
    walks: int

    def embed(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return embeddings indexed by (step, walk, window), zero-padded past the window end."""
        shape = STEPS_PER_WORD * self.size, self.walks
        seeds = np.random.default_rng([self.size, 0]).integers(
            2**64, size=shape, dtype=np.uint64
        )
        positions = np.tile(starts, (self.walks, 1))
        embeddings = np.empty((*shape, len(starts)), np.uint64)
        for step, step_seeds in enumerate(seeds):
            np.multiply(
                words.take(positions, mode="clip"),
                positions < ends,
                out=embeddings[step],
            )
            positions += (embeddings[step] * step_seeds[:, None]).view(np.int64) < 0
        return embeddings

    def keys(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return keys indexed by (window, hash table). Keys of different tables do not collide."""
        rng = np.random.default_rng([self.size, 1])
        shape = (self.walks, KEYS_PER_WALK)
        embeddings = self.embed(words, starts, ends)
        walk_idx = np.arange(self.walks)[:, None]
        keys = np.zeros((*shape, len(starts)), np.uint64)
        # Every walk is still inside its window at the first sampled step, so no key is all padding.
        for max_step in [self.size] + [len(embeddings)] * (STEPS_PER_KEY - 1):
            multipliers = rng.integers(2**64, size=(*shape, 1), dtype=np.uint64)
            keys += (
                embeddings[rng.integers(max_step, size=shape), walk_idx] * multipliers
            )
        return keys.reshape(-1, len(starts)).T

    def keys_in_chunks(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (first window index, keys) for each bounded chunk of windows."""
        chunk_size = max(
            STEPS_AT_ONCE
            // (self.walks * (STEPS_PER_WORD * self.size + KEYS_PER_WALK)),
            1,
        )
        for chunk_start in range(0, len(starts), chunk_size):
            chunk = slice(chunk_start, chunk_start + chunk_size)
            yield chunk_start, self.keys(words, starts[chunk], ends[chunk])

    def keys_of(self, windows: np.ndarray) -> np.ndarray:
        """Return the keys for a matrix with one full window per row."""
        starts = np.arange(len(windows)) * self.size
        chunks = self.keys_in_chunks(windows.ravel(), starts, starts + self.size)
        return np.concatenate([keys for _, keys in chunks])


@cache
def calibrated_hash(size: int, edits: int, recall: float) -> WalkHash:
    """Return a hasher with enough walks to reach ``recall`` in trials of ``edits`` random edits."""
    rng = np.random.default_rng([size, edits])
    originals = rng.integers(1, 2**64, (RECALL_TRIALS, size + edits), np.uint64)
    edited = originals
    positions = np.arange(size + edits)
    for _ in range(edits):
        edit_pos = rng.integers(size, size=(RECALL_TRIALS, 1))
        # A shift of -1 is an insertion, 0 a substitution and 1 a deletion.
        shift = rng.integers(-1, 2, (RECALL_TRIALS, 1))
        source_idx = (positions + shift * (positions >= edit_pos)).clip(
            0, positions[-1]
        )
        random_word = rng.integers(1, 2**64, (RECALL_TRIALS, 1), np.uint64)
        is_new = (positions == edit_pos) & (shift < 1)
        edited = np.where(
            is_new, random_word, np.take_along_axis(edited, source_idx, axis=1)
        )
    num_walks = 1
    while num_walks <= MAX_WALKS:
        hasher = WalkHash(size, num_walks)
        key_matches = hasher.keys_of(originals[:, :size]) == hasher.keys_of(
            edited[:, :size]
        )
        if key_matches.any(axis=1).mean() >= recall:
            return hasher
        num_walks = math.ceil(num_walks * 1.5)
    raise ValueError(
        f"A recall of {recall} is out of reach at {edits} edits in {size} words"
    )


def distances_by_end(pattern: Sequence[int], text: Sequence[int]) -> list[int]:
    """Return the minimum edit distance from ``pattern`` to a passage ending at each text position.

    Uses Myers's bit-parallel algorithm (1999), which updates a whole DP table column at a time.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = mask
    v_neg = 0
    distance = len(pattern)
    distances = []
    for word in text:
        match_mask = match_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & mask
        v_neg = h_pos << 1 & diag_zero & mask
        distances.append(distance)
    return distances


def find_closest_passage(
    pattern: list[int], text: list[int], limit: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the first best match within ``limit`` edits, or None."""
    distances = distances_by_end(pattern, text)
    if (min_dist := min(distances, default=limit + 1)) > limit:
        return None
    end = distances.index(min_dist) + 1
    reversed_text = text[max(end - len(pattern) - limit, 0) : end][::-1]
    return (
        min_dist,
        end - distances_by_end(pattern[::-1], reversed_text).index(min_dist) - 1,
        end,
    )


def _ngram_slots(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (n, hash slot of the word n-gram at each start position) for n = 1, 2 and 3."""
    hashes = words
    for n in (1, 2, 3):
        yield n, (hashes >> np.uint64(64 - GRAM_TABLE_BITS)).view(np.int64)
        hashes = mix64(hashes[:-1]) + words[n:]


@dataclass(frozen=True)
class _WindowTable:
    """Sorted index from hash key to (item, offset) for all item windows of one size."""

    hasher: WalkHash
    most_edits: int
    keys: np.ndarray
    owners: np.ndarray

    def collisions(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (window indices, item indices, offsets) for key collisions, in bounded chunks.

        Items built from the same template share keys, so one window can collide with thousands.
        """
        for chunk_start, keys in self.hasher.keys_in_chunks(words, starts, ends):
            low = np.searchsorted(self.keys, keys)
            window_idx, table_idx = np.nonzero(self.keys.take(low, mode="clip") == keys)
            high = np.searchsorted(self.keys, keys[window_idx, table_idx], "right")
            cum_hits = np.cumsum(high - low[window_idx, table_idx])
            for hit_start in range(0, cum_hits.max(initial=0), COLLISIONS_AT_ONCE):
                hit_idx = np.arange(
                    hit_start, min(hit_start + COLLISIONS_AT_ONCE, cum_hits[-1])
                )
                key_idx = np.searchsorted(cum_hits, hit_idx, "right")
                yield window_idx[key_idx] + chunk_start, *self.owners[
                    high[key_idx] - cum_hits[key_idx] + hit_idx
                ].T


class ItemIndex:
    """Index for finding passages within ``edit_rate`` word edits per word of an item."""

    def __init__(self, items: Sequence[str], edit_rate: float, recall: float):
        self._items = [word_hashes(item) for item in items]
        self._limits = [int(edit_rate * len(words) + 1e-9) for words in self._items]
        self._grams = np.zeros(1 << GRAM_TABLE_BITS, np.uint8)
        windows_by_size = defaultdict(list)
        for item_idx, words in enumerate(self._items):
            for n, slots in _ngram_slots(words):
                self._grams[slots] |= 1 << n
            if size := max(
                (size for size in WINDOW_SIZES if size <= len(words)), default=0
            ):
                offsets = {*range(0, len(words) - size, size), len(words) - size}
                windows_by_size[size] += [(item_idx, offset) for offset in offsets]
        self._tables = [
            self._table(*group, edit_rate, recall) for group in windows_by_size.items()
        ]

    def _table(
        self, size: int, windows: list, edit_rate: float, recall: float
    ) -> _WindowTable:
        max_edits = max(self._limits[item_idx] for item_idx, _ in windows)
        hasher = calibrated_hash(
            size, min(max_edits, math.ceil(edit_rate * size)), recall
        )
        keys = hasher.keys_of(
            np.stack([self._items[i][pos : pos + size] for i, pos in windows])
        )
        order = np.argsort(keys, axis=None)
        sorted_windows = np.array(windows, np.int32)[order // keys.shape[1]]
        return _WindowTable(hasher, max_edits, keys.ravel()[order], sorted_windows)

    def _candidates(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple, set[int]]:
        """Return candidate start positions for each (text, item) pair that shares a key.

        An edit changes at most ``n`` of a window's n-grams. A window with more unknown n-grams
        than the edit limit allows cannot match, so it is filtered out before embedding.
        """
        known_prefix_sums = {}
        for n, slots in _ngram_slots(words):
            is_known = np.pad(self._grams[slots] >> n & 1, (1, WINDOW_SIZES[-1] + n))
            known_prefix_sums[n] = is_known.cumsum(dtype=np.int32)
        candidates = defaultdict(set)
        for table in self._tables:
            size = table.hasher.size
            is_candidate = np.ones(len(words), bool)
            for n, totals in known_prefix_sums.items():
                if (num_ngrams := size - n + 1) > 0:
                    num_known = (
                        totals[num_ngrams : num_ngrams + len(words)]
                        - totals[: len(words)]
                    )
                    is_candidate &= num_known >= num_ngrams - n * table.most_edits
            starts = np.flatnonzero(is_candidate)
            text_ids = np.searchsorted(bounds, starts, "right") - 1
            ends = np.minimum(starts + size, bounds[text_ids + 1])
            for window, item, offset in table.collisions(words, starts, ends):
                hits = (
                    text_ids[window].tolist(),
                    item.tolist(),
                    (starts[window] - offset).tolist(),
                )
                for text_idx, item_idx, start in set(zip(*hits)):
                    candidates[text_idx, item_idx].add(start)
        return candidates

    def _verify(
        self, item_idx: int, words: np.ndarray, positions: list[int]
    ) -> tuple | None:
        """Return the item's closest match around the sorted candidate start positions, or None."""
        item = self._items[item_idx].tolist()
        limit = self._limits[item_idx]
        intervals = []
        for position in positions:
            start, end = max(position - len(item), 0), position + 2 * len(item)
            if intervals and start <= intervals[-1][1]:
                start = intervals.pop()[0]
            intervals.append((start, end))
        passages = [
            (passage[0], start + passage[1], start + passage[2])
            for start, end in intervals
            if (passage := find_closest_passage(item, words[start:end].tolist(), limit))
        ]
        return min(passages, default=None)

    def search(self, texts: Sequence[str]) -> list[list[tuple[int, int, int, int]]]:
        """Return each text's matches as (item index, edits, start, end), in code-point offsets."""
        words = [word_hashes(text) for text in texts]
        bounds = np.cumsum([0, *map(len, words)])
        all_words = np.concatenate([np.empty(0, np.uint64), *words])
        matches = [[] for _ in texts]
        for (text, item_idx), positions in sorted(
            self._candidates(all_words, bounds).items()
        ):
            local_positions = sorted(
                position - int(bounds[text]) for position in positions
            )
            if passage := self._verify(item_idx, words[text], local_positions):
                matches[text].append((item_idx, *passage))
        for text, text_matches in zip(texts, matches):
            if text_matches:
                starts, ends = (offsets.tolist() for offsets in word_spans(text))
                text_matches[:] = [
                    (i, edits, starts[a], ends[b - 1])
                    for i, edits, a, b in text_matches
                ]
        return matches
