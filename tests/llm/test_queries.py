"""Tests for the built-in corpus queries on the sample tables."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_rows, only_scalable_plans, collect_rows
from tests.llm.test_simhash import reference_simhash, reference_near_duplicate_groups
from tillhouse.llm import bpe, queries
from tillhouse.llm.__main__ import main


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture(autouse=True)
def checked_plans(spark):
    with only_scalable_plans(spark):
        yield


def test_near_duplicate_groups(spark, data_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = reference_near_duplicate_groups(fingerprints.values(), 2)
    expected = [
        (
            doc_id,
            f"{fp % 2**64:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    ]
    assert_rows(
        queries.near_duplicate_groups(spark, data_dir).drop("component_size"), expected
    )


def test_token_round_trip(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(token_ids, "<u4"),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(queries.token_round_trip(spark, data_dir), expected)


def test_toxicity_scores(spark, data_dir, texts):
    predictions = dict(
        collect_rows(queries.toxicity_scores(spark, data_dir), "doc_id", "toxic")
    )
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    assert predictions.keys() == texts.keys()
    assert (
        np.mean([predictions[label["doc_id"]] == label["toxic"] for label in labels])
        > 0.95
    )


def test_benchmark_contamination(spark, data_dir, texts):
    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    expected = [
        (doc_id, any(item.casefold() in text.casefold() for item in items))
        for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_contamination(spark, data_dir).drop("matches"), expected
    )


def test_repeated_passages(spark, data_dir, texts):
    result = queries.repeated_passages(spark, data_dir).collect()
    assert len(result) == len(texts) and any(row.removed for row in result)
    assert all((row.text == texts[row.doc_id]) == (not row.removed) for row in result)
    long_texts = [row.text for row in result if len(row.text.split()) >= 50]
    assert len(set(long_texts)) == len(long_texts)


def test_document_shards(spark, data_dir, texts):
    manifest_df = queries.document_shards(spark, data_dir)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw), "bytes", None)
        for doc_id, raw in encoded.items()
    ]
    assert_rows(manifest_df.drop("shard", "slot"), expected)
    shard_sizes = manifest_df.toPandas().groupby("shard")["size"].sum()
    assert len(shard_sizes) == 16
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= max(
        map(len, encoded.values())
    )


@pytest.mark.parametrize(
    ("command", "table", "key"),
    [
        ("document-fingerprints", "documents", "doc_id"),
        ("training-conversations", "conversations", "conv_id"),
    ],
)
def test_cli_writes_one_row_per_key(data_dir, tmp_path, command, table, key):
    main([command, data_dir, f"{tmp_path}/out"])
    keys = pq.read_table(f"{data_dir}/{table}.parquet")[key].unique()
    assert sorted(pq.read_table(f"{tmp_path}/out")[key].to_pylist()) == sorted(
        keys.to_pylist()
    )
