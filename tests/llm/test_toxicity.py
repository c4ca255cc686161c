"""Tests for the toxicity classifier chain on held-out documents. Toxic terms are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_dataframe,
    with_extra_columns,
    words,
)
from tillhouse.llm import toxicity
from tillhouse.llm.corpus import read_documents, read_table
from tillhouse.llm.logistic import SparseMatrix, fit_logistic, sigmoid

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def make_labelled_example(seed: int) -> tuple[str, tuple]:
    """Return (text, labels). Two in five texts add a toxic stem with unique suffixes to neutral words."""
    insult = int(seed % 5 == 0)
    threat = int(seed % 5 == 1)
    tokens = Random(seed).choices(words("everyday", 300), k=30 + seed % 70)
    tokens += ["zork" * insult + "vyxt" * threat + suffix for suffix in words(seed, 2)]
    return " ".join(tokens), (insult, threat, insult | threat)


@pytest.fixture(scope="module")
def model(spark):
    examples = {doc_id: make_labelled_example(doc_id) for doc_id in range(100, 400)}
    docs = documents(
        spark,
        [*((doc_id, text) for doc_id, (text, _) in examples.items()), *EDGE_CASE_ROWS],
    )
    edge_case_labels = [
        (None, 1, 1, 1),
        (1, 0, None, 0),
        (6, 0, 0, 0),
        (100, 0, 0, 0),
        (999, 1, 1, 1),
    ]
    labels = [
        *((doc_id, *targets) for doc_id, (_, targets) in examples.items()),
        *edge_case_labels,
    ]
    return toxicity.fit_toxicity(
        docs, make_dataframe(spark, LABEL_SCHEMA, labels), CATEGORIES
    )


def test_detects_unseen_stem_variants_in_every_category(spark, model):
    held_out = {doc_id: make_labelled_example(doc_id) for doc_id in range(1000, 1100)}
    docs = documents(
        spark, [(doc_id, text.upper()) for doc_id, (text, _) in held_out.items()]
    )
    for row in toxicity.score_toxicity(docs, model).collect():
        assert (
            tuple(round(row.probabilities[category]) for category in CATEGORIES)
            == held_out[row.doc_id][1]
        )
        assert row.toxic == held_out[row.doc_id][1][-1]


def test_chained_classifiers_depend_only_on_earlier_categories(model):
    chain_weights = model.weights[:, len(model.features) :]
    assert not np.triu(chain_weights).any() and (chain_weights[2, :2] > 0).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    indices = np.arange(40)
    one_hot_features = SparseMatrix(indices, indices, np.ones(40), (40, 40))
    labels = (indices < 20).astype(float)
    sample_weights = np.ones(40)
    weights, bias = fit_logistic(one_hot_features, labels, sample_weights, 0.05)
    assert np.array_equal(
        sigmoid(one_hot_features.times(weights) + bias).round(), labels
    )
    oof_predictions = toxicity.predict_out_of_fold(
        one_hot_features, labels, sample_weights, indices % 4, 0.05
    )
    assert np.ptp(oof_predictions) < 0.01


def test_filter_drops_only_toxic_rows(spark, model):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (6, make_labelled_example(5000)[0]),
            (None, make_labelled_example(5001)[0]),
        ],
    )
    assert_rows(toxicity.drop_toxic(docs, model), with_extra_columns(EDGE_CASE_ROWS))
    blank_scores_df = toxicity.score_toxicity(
        documents(spark, EDGE_CASE_ROWS[:3]), model
    )
    assert collect_rows(blank_scores_df, "toxic", "score") == [(False, 0)] * 3


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:8]], ids=["no documents", "no positive example"]
)
def test_predicts_non_toxic_without_positive_training_examples(spark, rows):
    docs = documents(spark, rows)
    model = toxicity.fit_toxicity(
        docs, make_dataframe(spark, LABEL_SCHEMA, [(6, 0, 0, None)]), CATEGORIES
    )
    assert collect_rows(toxicity.score_toxicity(docs, model), "toxic") == [
        (False,)
    ] * len(rows)


def test_held_out_precision_and_recall_on_the_sample_corpus(spark, data_root):
    docs = read_documents(spark, f"{data_root}/sf0.1")
    labels_df = read_table(spark, f"{data_root}/sf0.1", "labels").withColumnRenamed(
        "toxic", "truth"
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = toxicity.fit_toxicity(docs, labels_df.where(~is_held_out), ["truth"])
    scored_pdf = (
        toxicity.score_toxicity(docs.where(is_held_out), model)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert scored_pdf.truth[scored_pdf.toxic].mean() > 0.97
    assert scored_pdf.toxic[scored_pdf.truth == 1].mean() > 0.85
