"""Tests for winnowing against a reference implementation, and for its match position guarantee."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tillhouse.llm import winnowing
from tillhouse.llm.characters import RollingHash, code_points
from tillhouse.llm.winnowing import Winnower

REPETITIVE_TEXT = st.text("ab😀", max_size=60)
SIZES = st.integers(1, 9)


def reference_winnow(
    text: str, ngram_size: int, window_size: int
) -> list[tuple[int, int]]:
    ngrams = [
        text[i : i + ngram_size]
        for i in range(max(len(text) - ngram_size + 1, bool(text)))
    ]
    hashes = [
        int(RollingHash(code_points(g)).grams(len(g)).view(np.int64)[0]) for g in ngrams
    ]
    windows = (
        range(len(ngrams))[i : i + window_size]
        for i in range(max(len(ngrams) - window_size + 1, 1))
    )
    selected_positions = {
        min(reversed(window), key=hashes.__getitem__) for window in windows if window
    }
    return [(hashes[pos], pos) for pos in sorted(selected_positions)]


@settings(deadline=None)
@given(REPETITIVE_TEXT, SIZES, SIZES, SIZES)
def test_selects_rightmost_minimum_hash_per_window(
    text, ngram_size, window_size, batch_size
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(winnowing, "WINDOWS_AT_ONCE", batch_size)
        fingerprint = Winnower(ngram_size, window_size).fingerprint(text)
    assert [*zip(*fingerprint)] == reference_winnow(text, ngram_size, window_size)


@settings(deadline=None)
@given(REPETITIVE_TEXT, REPETITIVE_TEXT, st.text(min_size=9, max_size=9))
def test_shared_passage_has_common_hash_at_same_relative_offset(
    text_a, text_b, passage
):
    def get_passage_hashes(prefix: str, suffix: str) -> set:
        hash_positions = zip(
            *Winnower(gram=4, window=6).fingerprint(prefix + passage + suffix)
        )
        return {
            (h, pos - len(prefix))
            for h, pos in hash_positions
            if 0 <= pos - len(prefix) <= 5
        }

    assert get_passage_hashes(text_a, text_b) & get_passage_hashes(text_b, text_a)


def test_fingerprints_full_text_of_every_row(spark):
    fingerprints = [
        (doc_id, Winnower().fingerprint(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, hashes.tolist(), positions.tolist())
        for doc_id, (hashes, positions) in fingerprints
    ]
    assert_rows(
        winnowing.fingerprint_documents(documents(spark, EDGE_CASE_ROWS)), expected
    )
    assert expected[-1][2][-1] > len(EDGE_CASE_ROWS[-1][1]) - 32


def test_similarity_is_proportional_to_text_overlap(spark):
    text = generate_text(1, 2000)
    versions = [text, text[: len(text) // 2], generate_text(2, 2000), None]
    docs = documents(spark, enumerate(versions)).selectExpr(
        "doc_id", f"'{text}' text", "text other"
    )
    comparisons = (
        winnowing.compare_versions(docs, ["other"]).orderBy("doc_id").collect()
    )
    assert [row.near_other for row in comparisons] == [
        1,
        pytest.approx(0.5, abs=0.03),
        0,
        0,
    ]
    assert [row.fingerprint == row.other_fingerprint for row in comparisons] == [
        True
    ] + [False] * 3


def test_matches_point_to_first_occurrence(spark):
    passage = generate_text("passage", 20)
    texts = {
        7: f"{generate_text(7, 30)} {passage}",
        8: passage,
        9: f"{passage} {generate_text(9, 9)}",
        10: "Alone",
    }
    matches = collect_rows(
        winnowing.find_first_occurrences(documents(spark, texts.items()))
    )
    assert {(doc_id, source_id) for doc_id, _, source_id, _ in matches} == {
        (8, 7),
        (9, 7),
    }
    for doc_id, pos, source_id, source_pos in matches:
        assert (
            texts[doc_id][pos : pos + 16]
            == texts[source_id][source_pos : source_pos + 16]
        )


def test_empty_input_returns_no_rows(spark):
    assert winnowing.find_first_occurrences(documents(spark, [])).isEmpty()
