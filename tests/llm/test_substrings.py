"""Tests for substring deduplication against a sequential reference implementation."""

from __future__ import annotations

from random import Random

import pytest

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_extra_columns,
)
from tillhouse.llm import substrings


def reference_substring_dedup(corpus: list[list[str]], span_words: int) -> list[str]:
    """Scan the corpus in order and remove spans that have already been seen.

    A span is a run of sentences with at least ``span_words`` words that would fall below
    that threshold without the longer of its first and last sentences.
    """
    seen, deduplicated = set(), []
    for sentences in corpus:
        word_counts, duplicate_indices = [
            len(sentence.split()) for sentence in sentences
        ], set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                total = sum(word_counts[start:end])
                span = tuple(sentences[start:end])
                if (
                    total - max(word_counts[start], word_counts[end - 1])
                    < span_words
                    <= total
                ):
                    duplicate_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        deduplicated.append(
            " ".join(
                text for i, text in enumerate(sentences) if i not in duplicate_indices
            )
        )
    return deduplicated


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (" a b. c!  d\r\ne 3.5 f ", ["a b.", "c!", "d", "e 3.5 f"]),
        ("host text Pasted text. more", ["host text", "Pasted text.", "more"]),
        ("漢字。かな！", ["漢字。", "かな！"]),
        (" \n", []),
    ],
)
def test_finds_sentence_boundaries(text, expected):
    starts, ends, _ = substrings.find_sentence_boundaries(text)
    assert [text[start:end] for start, end in zip(starts, ends)] == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a X b", "a b"),
        ("a X\nb", "a\nb"),
        ("a\nX X b", "a\nb"),
        ("X a X", "a"),
        (" X X\n", ""),
    ],
)
def test_span_removal_leaves_one_separator(text, expected):
    spans = [(i, i + 1) for i, character in enumerate(text) if character == "X"]
    assert substrings.remove_spans(text, spans)[0] == expected


def test_matches_sequential_reference_in_doc_id_order(spark):
    rng = Random(5)
    sentence_pool = [
        generate_text(n, size, size) for n, size in enumerate([1, 2, 3, 3, 4, 5, 9])
    ]
    corpus = [rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(80)]
    rows = [(doc_id, " ".join(sentences)) for doc_id, sentences in enumerate(corpus)]
    result_df = substrings.find_repeated_passages(
        documents(spark, rng.sample(rows, 80)), 12
    )
    assert_rows(
        result_df.select("doc_id", "text"),
        enumerate(reference_substring_dedup(corpus, 12)),
    )


@pytest.mark.parametrize("sentence_words", [3, 20, 51])
def test_removes_entire_repeated_passage_except_first_occurrence(spark, sentence_words):
    passage = generate_text("passage", 51, sentence_words)
    short_passage = generate_text("short", 45)
    rows = [
        (doc_id, f"Host {doc_id} {passage} and {doc_id} more.")
        for doc_id in range(30, 0, -1)
    ]
    unchanged = [rows[-1], (40, f"One. {short_passage}"), (41, f"Two. {short_passage}")]
    result_df = substrings.find_repeated_passages(
        documents(spark, rows + unchanged[1:])
    )
    expected = [
        (doc_id, f"Host {doc_id} and {doc_id} more.", len(passage))
        for doc_id in range(2, 31)
    ]
    assert_rows(
        result_df.drop("removed"), [*expected, *((*row, 0) for row in unchanged)]
    )
    assert collect_rows(result_df.filter("doc_id = 2"), "removed") == [
        ([(7, 7 + len(passage))],)
    ]


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark):
    duplicate_text = generate_text("twice", 60)
    docs = documents(
        spark,
        [(7, duplicate_text), (None, f"Mine.\n{duplicate_text}"), *EDGE_CASE_ROWS],
    )
    assert_rows(
        substrings.drop_repeated_passages(docs),
        with_extra_columns([(None, "Mine."), *EDGE_CASE_ROWS]),
    )


def test_empty_input_returns_no_rows(spark):
    assert substrings.find_repeated_passages(documents(spark, [])).isEmpty()
