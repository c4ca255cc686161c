"""Test fuzzy matching of benchmark items against a dynamic-programming edit distance."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_dataframe,
    generate_text,
    with_extra_columns,
    words,
)
from tillhouse.llm import edit_search
from tillhouse.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from tillhouse.llm.edit_search import ItemIndex, WalkHash

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_edit_distances(item: list, text: list) -> list[int]:
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[1:]


def apply_random_edits(item: list[str], num_edits: int, rng: Random) -> list[str]:
    item = list(item)
    for i in range(num_edits):
        pos, (removed, added) = rng.randrange(len(item)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        item[pos : pos + removed] = [f"new{i}"] * added
    return item


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distances_match_reference(item, text):
    assert edit_search.distances_by_end(item, text) == reference_edit_distances(
        item, text
    )


def test_walk_embeddings_realign_after_insertion():
    original = edit_search.word_hashes(generate_text(1, 60))
    hashes = np.concatenate([original, np.roll(original, 1)])
    starts = np.array([0, 60])
    embeddings = WalkHash(size=60, walks=200).embed(hashes, starts, starts + 60)
    assert (hashes[:60] != hashes[60:]).all()
    assert (embeddings[..., 0] != embeddings[..., 1]).mean() < 0.3


@pytest.mark.parametrize("length", [1, 5, 14, 40, 150])
def test_finds_items_at_edit_limit_with_exact_distance(length):
    rng = Random(length)
    items = [words((length, n), length) for n in range(100)]
    texts = [
        [*words(n, n % 9), *apply_random_edits(item, length // 5, rng)]
        for n, item in enumerate(items)
    ]
    index = ItemIndex([*map(" ".join, items)], edit_rate=0.2, recall=0.99)
    results = index.search([*map(" ".join, texts)])
    actual = {
        (n, item, edits)
        for n, matches in enumerate(results)
        for item, edits, *_ in matches
    }
    assert all(
        edits == min(reference_edit_distances(items[item], texts[n]))
        for n, item, edits in actual
    )
    assert sum(n == item for n, item, _ in actual) >= 97


def test_search_agrees_with_brute_force_on_small_vocabulary():
    rng = Random(7)
    items = [rng.choices("abcde", k=rng.randint(8, 16)) for _ in range(30)]
    texts = [rng.choices("abcde", k=400) for _ in range(12)]
    expected = {
        (n, item_idx)
        for n, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if min(reference_edit_distances(item, text)) <= len(item) // 4
    }
    results = ItemIndex([*map(" ".join, items)], 0.25, 0.99).search(
        [*map(" ".join, texts)]
    )
    actual = {(n, match[0]) for n, matches in enumerate(results) for match in matches}
    assert (
        len(expected) > 20
        and actual <= expected
        and len(actual) >= 0.95 * len(expected)
    )


def test_finds_all_templated_items_despite_hash_collisions(monkeypatch):
    monkeypatch.setattr(edit_search, "COLLISIONS_AT_ONCE", 100)
    template = generate_text("template", 20)
    index = ItemIndex([f"{template} {n}" for n in range(300)], 0.2, 0.99)
    (matches,) = index.search([f"{template} 7"])
    assert [match[:2] for match in matches] == [(n, int(n != 7)) for n in range(300)]


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(block_bytes=600)],
    ids=["whole", "in blocks"],
)
def test_reports_match_offsets_and_drops_only_contaminated_rows(spark, search):
    first = words("first", 20)
    second = ["straße", *words("second", 9)]
    items = [(1, " ".join(first))] * 2 + [(None, " ".join(second)), (3, None), (4, "?")]
    uppercased = "!! ".join(second).upper()
    edited = " ".join([*first[:8], "other", *first[10:]])
    over_limit_row = (20, " ".join(first[:15]))
    docs = documents(
        spark, [*EDGE_CASE_ROWS, over_limit_row, (6, f"ß 😀 {uppercased}\n{edited}")]
    )
    benchmark_df = make_dataframe(spark, BENCHMARK_SCHEMA, items)
    edited_start = 5 + len(uppercased)

    report = find_contamination(docs, benchmark_df, search).collect()
    assert len(report) == len(EDGE_CASE_ROWS) + 2
    assert [(row.doc_id, row.matches) for row in report if row.contaminated] == [
        (
            6,
            [
                (None, 0, 4, edited_start - 1),
                (1, 2, edited_start, edited_start + len(edited)),
            ],
        )
    ]
    assert_rows(
        drop_contaminated(docs, benchmark_df, search),
        with_extra_columns([*EDGE_CASE_ROWS, over_limit_row]),
    )


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark_df = make_dataframe(spark, BENCHMARK_SCHEMA, [(1, "a b c")])
    empty_df = make_dataframe(spark, BENCHMARK_SCHEMA, [])
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()
    assert drop_contaminated(documents(spark, EDGE_CASE_ROWS), empty_df).count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        drop_contaminated(documents(spark, EDGE_CASE_ROWS[:3]), benchmark_df).count()
        == 3
    )
