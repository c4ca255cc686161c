"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs reference."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import builders
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_dataframe,
    generate_text,
    with_extra_columns,
    words,
)
from tillhouse.llm import simhash
from tillhouse.llm.components import LINK_SCHEMA, connected_components


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(63) if bits[bit]) - (bits[63] << 63)


def reference_components(nodes, edges) -> dict[int, set]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_duplicate_groups(fingerprints, max_distance: int) -> dict[int, set]:
    pairs = combinations(set(fingerprints), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return reference_components(fingerprints, edges)


@settings(deadline=None)
@given(st.text("aAÉé \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=30))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.simhash(text.encode()) == reference_simhash(text)


@given(st.sets(st.integers(0, 63), max_size=3))
def test_at_least_one_block_mask_covers_all_differing_bits(bit_positions):
    diff_bits = sum(1 << bit for bit in bit_positions)
    assert any(
        diff_bits & ~mask == 0
        for mask in simhash.build_block_masks(-1, len(bit_positions))
    )


def test_groups_match_all_pairs_reference(spark):
    base_words = words("base", 400)
    edited_rows = [
        (100 + n, " ".join([*base_words[:n], "edit", *base_words[n + 1 :]]))
        for n in range(0, 400, 8)
    ]
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in EDGE_CASE_ROWS + edited_rows
    ]
    groups = reference_near_duplicate_groups([fp for _, fp in rows], 2)
    expected = []
    for doc_id, fp in rows:
        members = [other_id for other_id, other_fp in rows if other_fp in groups[fp]]
        expected.append(
            (doc_id, fp, min(set(members) - {None}, default=None), len(members))
        )
    assert max(map(len, groups.values())) > 3
    assert_rows(
        simhash.near_duplicate_groups(documents(spark, EDGE_CASE_ROWS + edited_rows)),
        expected,
    )


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 2048), (2, 6), (1, 2)])
def test_splitting_oversized_buckets_preserves_components(spark, distance, bucket_size):
    rng = Random(1)
    bit_flips = [rng.sample(range(63), rng.randint(1, 4)) for _ in range(300)]
    fingerprints = {
        rng.choice([0, -1]) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    fingerprints_df = make_dataframe(
        spark, "fingerprint long", [(fp,) for fp in fingerprints]
    )
    edges = collect_rows(
        simhash.link_near_duplicates(fingerprints_df, distance, bucket_size)
    )
    assert reference_components(fingerprints, edges) == reference_near_duplicate_groups(
        fingerprints, distance
    )


def test_components_span_batches_and_partitions(spark):
    chain = Random(2).sample(range(-200, 200), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((n, 1000) for n in range(500, 560)),
        (2000, 2001),
    ]
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    with builders.settings(spark, conf_overrides):
        roots_df = connected_components(
            make_dataframe(
                spark, LINK_SCHEMA, [(max(edge), min(edge)) for edge in edges]
            )
        )
    components = reference_components({node for edge in edges for node in edge}, edges)
    assert_rows(
        roots_df,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    duplicates = [
        (9, generate_text("twice", 60).upper()),
        (None, generate_text("namesake", 30)),
    ]
    expected = with_extra_columns(EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 7, 8, 10))
    assert_rows(
        simhash.drop_near_duplicates(documents(spark, EDGE_CASE_ROWS + duplicates)),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
