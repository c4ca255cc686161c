"""Test mixtures of three synthetic languages and held-out accuracy on the sample corpus."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_dataframe, words
from tillhouse.llm import language
from tillhouse.llm.corpus import read_table
from tillhouse.llm.queries import document_languages

ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cc": "αβγδεζ"}
LABELLED_SCHEMA = "lang string, text string"


def generate_multilingual_text(**word_counts: int) -> str:
    return " ".join(
        word for lang, n in word_counts.items() for word in words(n, n, ALPHABETS[lang])
    )


@pytest.fixture(scope="module")
def training(spark):
    invalid_samples = [
        (None, generate_multilingual_text(aa=9000)),
        ("bb", None),
        ("digits", "12 34"),
    ]
    samples = [(lang, generate_multilingual_text(**{lang: 3000})) for lang in ALPHABETS]
    return make_dataframe(spark, LABELLED_SCHEMA, samples + invalid_samples)


@pytest.fixture(scope="module")
def model(training):
    return language.fit_languages(training)


def test_em_finds_maximum_likelihood_proportions():
    probabilities = np.random.default_rng(0).random((2, 500)) ** [[2], [3]]
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(
        np.column_stack([grid, 1 - grid]) @ probabilities
    ).sum(axis=1)
    proportions, log_likelihood = language.fit_mixture(probabilities)
    assert proportions[0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.01
    )
    assert log_likelihood == pytest.approx(grid_log_likelihoods.max(), abs=0.05)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ({"bb": 5}, {"bb": 1}),
        ({"aa": 60, "bb": 140}, {"bb": 0.7, "aa": 0.3}),
        ({"aa": 10_000, "bb": 6000, "cc": 4000}, {"aa": 0.5, "bb": 0.3, "cc": 0.2}),
        ({"aa": 200, "cc": 1}, {"aa": 1}),
    ],
)
def test_estimates_proportions_and_ignores_single_foreign_word(
    spark, model, counts, expected
):
    row = language.identify_languages(
        documents(spark, [(1, generate_multilingual_text(**counts))]), model
    ).first()
    assert row.proportions == pytest.approx(expected, abs=0.03)
    assert (row.lang_pred, row.score) == (
        next(iter(expected)),
        max(row.proportions.values()),
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (7, "12 ½ !? \u0301")]
    predictions = collect_rows(
        language.identify_languages(documents(spark, rows), model)
    )
    assert model.languages == [*ALPHABETS] and len(predictions) == len(rows)
    undetermined = [
        (doc_id, score, proportions)
        for doc_id, lang, score, proportions in predictions
        if lang == "und"
    ]
    assert undetermined == [(doc_id, 0, {}) for doc_id in (1, 2, 3, None, 7)]


def test_ties_break_by_language_name_and_empty_model_predicts_und(spark):
    docs = documents(spark, [(1, "same")])
    for rows, expected in [([("y", "same"), ("x", "same")], "x"), ([], "und")]:
        model = language.fit_languages(make_dataframe(spark, LABELLED_SCHEMA, rows))
        assert language.identify_languages(docs, model).first().lang_pred == expected
    assert language.identify_languages(documents(spark, []), model).isEmpty()


def test_model_size_respects_max_cells(training):
    model = language.fit_languages(training, max_cells=10_000)
    assert model.log_chances.shape == (3, 2048)
    assert model.mixture(generate_multilingual_text(bb=50), penalty=8) == [("bb", 1)]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels_df = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    held_out_rows = (
        document_languages(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert 0.2 < len(held_out_rows) / labels_df.count() < 0.3
    assert np.mean([row.lang == row.lang_pred for row in held_out_rows]) > 0.98
