"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_dataframe, generate_text
from tillhouse.llm.bpe import default_tokenizer

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 20)

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 70)) for doc_id in range(100, 140)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 70)} Zorkish zorker.")
    for doc_id in range(200, 215)
]
INJECTED_DOCS = [
    (300, generate_text(100, 70).upper()),
    (301, f"First. {PASSAGE}"),
    (302, f"{generate_text(302, 70)} {PASSAGE}"),
    (303, f"{generate_text(303, 70)} {ITEM}"),
]


def write_corpus(spark, data_dir, rows) -> str:
    labels = [
        (doc_id, 1, int(doc_id >= 200)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS[:10]
    ]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": make_dataframe(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": make_dataframe(spark, "item_id long, text string", [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, [*EDGE_CASE_ROWS, *CLEAN_DOCS, *TOXIC_DOCS, *INJECTED_DOCS]
    )
    deduplicated_edge_cases = [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 7, 8, 10)]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    for doc_id, text in [
        *deduplicated_edge_cases,
        *CLEAN_DOCS,
        INJECTED_DOCS[1],
        (302, generate_text(302, 70)),
    ]:
        token_ids = tokenizer.encode(text or "").ids
        expected.append(
            (
                doc_id,
                len(token_ids),
                token_ids,
                hashlib.sha256((text or "").encode()).hexdigest(),
            )
        )
    assert_rows(corpus_pipeline.run(spark, data_dir).drop("ids_sha256"), expected)


def test_recomputes_n_chars_only_for_shortened_text(spark):
    docs = documents(spark, [(1, PASSAGE), (2, f"Mine. {PASSAGE}"), (3, None)])
    result_df = corpus_pipeline.drop_repeated_passages(
        spark, docs.withColumn("n_chars", F.lit(9)), ""
    )
    assert_rows(
        result_df.select("doc_id", "n_chars"), [(1, len(PASSAGE)), (2, 5), (3, 9)]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_preserves_schema_on_empty_input(spark, tmp_path, name, stage):
    data_dir = write_corpus(spark, tmp_path, [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(spark, docs, data_dir)
    assert result_df.dtypes == docs.dtypes and result_df.isEmpty(), name
