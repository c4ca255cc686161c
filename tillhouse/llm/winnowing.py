"""Document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of ``gram`` code points is hashed, and the minimum of every ``window`` consecutive
hashes is selected with its position, taking the rightmost on ties. Two texts that share a passage
of ``gram + window - 1`` code points therefore share a hash at the same offset in that passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.characters import RollingHash, code_points
from tillhouse.llm.corpus import doc_id, doc_sort_key, whole_text
from tillhouse.llm.hot_keys import skew_aware_join
from tillhouse.llm.tasks import map_rows
from tillhouse.sources.scratch import materialize

WINDOWS_AT_ONCE = 1 << 16


class Fingerprint(NamedTuple):
    """A text's selected hashes in order of occurrence, with their starting code-point offsets."""

    hashes: np.ndarray
    positions: np.ndarray

    def digest(self) -> str:
        """Return the SHA-256 hex digest of the hashes and positions."""
        return hashlib.sha256(
            self.hashes.tobytes() + self.positions.tobytes()
        ).hexdigest()

    def likeness(self, other: Fingerprint) -> float:
        """Return the Jaccard similarity of the two hash sets, or 1.0 if both are empty."""
        left = set(self.hashes.tolist())
        right = set(other.hashes.tolist())
        num_shared = len(left & right)
        return (
            num_shared / (len(left) + len(right) - num_shared) if left or right else 1.0
        )


def window_argmin(values: np.ndarray, window: int) -> np.ndarray:
    """Return the index of each sliding window's rightmost minimum, found by doubling the width."""
    offsets = np.zeros(len(values), np.int32)
    width = 1
    while width < window:
        step = min(width, window - width)
        left = offsets[:-step]
        right = offsets[step:] + step
        offsets = left + (values[step:] <= values[:-step]) * (right - left)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return offsets + np.arange(len(offsets), dtype=np.int32)


def _run_start_indices(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))
    )


@dataclass(frozen=True)
class Winnower:
    """Selects about ``2 / (window + 1)`` of all hashes, ignoring matches shorter than ``gram``."""

    gram: int = 16
    window: int = 16

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1:
            raise ValueError("gram and window must be at least 1")

    def fingerprint(self, text: str) -> Fingerprint:
        """Fingerprint the text, clamping ``gram`` and ``window`` to fit. Empty text has no hashes."""
        if not text:
            return Fingerprint(np.empty(0, np.int64), np.empty(0, np.int32))
        gram = min(self.gram, len(text))
        window = min(self.window, len(text) - gram + 1)
        overlap = gram + window - 2
        hashes, positions = [], []
        for start in range(0, len(text) - overlap, WINDOWS_AT_ONCE):
            block = code_points(text[start : start + WINDOWS_AT_ONCE + overlap])
            gram_hashes = RollingHash(block).grams(gram).view(np.int64)
            selected = window_argmin(gram_hashes, window)
            selected = selected[_run_start_indices(selected)]
            hashes.append(gram_hashes[selected])
            positions.append(selected + start)
        positions = np.concatenate(positions)
        unique_indices = _run_start_indices(positions)
        return Fingerprint(
            np.concatenate(hashes)[unique_indices], positions[unique_indices]
        )


def fingerprint_documents(
    docs: DataFrame, winnower: Winnower = Winnower()
) -> DataFrame:
    """Return each ``doc_id`` with parallel ``hashes`` and ``positions`` arrays. Does not shuffle."""
    return map_rows(
        docs.select(doc_id(), whole_text()),
        lambda key, text: [(key, *winnower.fingerprint(text))],
        "doc_id long, hashes array<long>, positions array<int>",
    )


def compare_versions(
    docs: DataFrame, versions: Sequence[str], winnower: Winnower = Winnower()
) -> DataFrame:
    """Compare each text with other versions in the same row, such as later crawls of a page.

    Returns ``doc_id``, ``n_chars`` and the ``fingerprint`` digest. For each column ``v`` in
    ``versions``, adds ``v_sha256``, ``v_fingerprint`` and ``near_v`` (Jaccard similarity, 0 to 1).
    """

    def compare_row(key: int | None, text: str, *version_texts: str):
        base_fingerprint = winnower.fingerprint(text)
        row = [key, len(text), base_fingerprint.digest()]
        for version_text in version_texts:
            fingerprint = winnower.fingerprint(version_text)
            checksum = hashlib.sha256(version_text.encode()).hexdigest()
            row += [
                checksum,
                fingerprint.digest(),
                base_fingerprint.likeness(fingerprint),
            ]
        yield tuple(row)

    schema = "doc_id long, n_chars long, fingerprint string" + "".join(
        f", {name}_sha256 string, {name}_fingerprint string, near_{name} double"
        for name in versions
    )
    return map_rows(
        docs.select(doc_id(), *map(whole_text, ["text", *versions])),
        compare_row,
        schema,
    )


def find_first_occurrences(
    docs: DataFrame, winnower: Winnower = Winnower()
) -> DataFrame:
    """Map each hash that also appears in an earlier document to its first occurrence.

    Returns ``doc_id``, ``position``, ``source_id`` and ``source_position``. Output grows linearly
    with the number of documents sharing a passage: one row per occurrence, not per document pair.
    """
    fingerprints = materialize(fingerprint_documents(docs, winnower), "fingerprints")
    occurrences = fingerprints.select(
        "doc_id", F.inline(F.arrays_zip("hashes", "positions"))
    )
    occurrences = occurrences.toDF("doc_id", "hash", "position")
    location = F.struct(doc_sort_key().alias("order"), "position", "doc_id")
    sources = occurrences.groupBy("hash").agg(
        F.min(location).alias("source"), F.count("*").alias("uses")
    )
    return (
        skew_aware_join(
            occurrences,
            materialize(sources.filter("uses > 1"), "sources"),
            "hash",
            "uses",
        )
        .filter(doc_sort_key() > F.col("source.order"))
        .selectExpr(
            "doc_id",
            "position",
            "source.doc_id AS source_id",
            "source.position AS source_position",
        )
    )
