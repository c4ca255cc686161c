"""Test exchange clustering against its objective and scoring against a reference implementation."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tillhouse.llm import class_lm, exchange, queries, word_classes

# Toy grammar: texts cycle through these groups in order, taking one word from each.
WORD_GROUPS = [
    ["the", "a", "some"],
    ["cat", "dog", "owl", "elk"],
    ["sees", "likes", "fears"],
]


def generate_grammatical_text(seed: int, rounds: int = 8) -> str:
    rng = Random(seed)
    return " ".join(rng.choice(group) for group in WORD_GROUPS * rounds)


def reference_tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), word_classes.END_TOKEN]


def get_unit_classes(model: class_lm.ClassModel, words) -> dict[str, int]:
    return dict(zip(words, model.tables.unit_classes.of(pa.array(words)).tolist()))


def get_word_classes(model: class_lm.ClassModel, words) -> dict[str, int]:
    vocab_classes = dict(collect_rows(model.vocabulary, "word", "word_class"))
    return {
        word: vocab_classes.get(word, fallback)
        for word, fallback in get_unit_classes(model, words).items()
    }


def log_likelihood(
    bigram_counts: np.ndarray, assignment: np.ndarray, num_classes: int
) -> float:
    counts = exchange.count_class_bigrams(bigram_counts, assignment, num_classes)
    marginal_product = np.outer(counts.sum(axis=1), counts.sum(axis=0))
    return (
        counts[counts > 0] * np.log(counts[counts > 0] / marginal_product[counts > 0])
    ).sum()


def test_exchange_clustering_converges_to_local_optimum(monkeypatch):
    monkeypatch.setattr(exchange, "SETTLED_SHARE", 0)
    bigram_counts = np.random.default_rng(3).geometric(0.3, (25, 25)) - 1.0
    assignment = exchange.exchange_clustering(bigram_counts, classes=5, sweeps=100)
    assert assignment[0] == 0 and assignment[1:].all()
    for word in range(1, 25):
        for target_class in range(1, 5):
            reassigned = np.where(np.arange(25) == word, target_class, assignment)
            assert (
                log_likelihood(bigram_counts, reassigned, 5)
                <= log_likelihood(bigram_counts, assignment, 5) + 1e-5
            )


def test_classes_match_word_groups_and_reversed_text_has_high_perplexity(spark):
    train_df = documents(spark, [(n, generate_grammatical_text(n)) for n in range(60)])
    model = class_lm.fit_class_model(train_df, classes=4)
    assert sorted(
        [*{*get_word_classes(model, group).values()}] for group in WORD_GROUPS
    ) == [[1], [2], [3]]
    text = generate_grammatical_text(99)
    docs = documents(spark, enumerate([text, " ".join(reversed(text.split()))]))
    original_row, reversed_row = (
        class_lm.score_documents(docs, model).orderBy("doc_id").collect()
    )
    assert original_row.perplexity < 4 and reversed_row.perplexity > 1000
    assert original_row.base_score == pytest.approx(reversed_row.base_score)


def test_rare_words_with_same_suffix_get_correct_classes(spark):
    replacements = {"the": "anything", "cat": "duckling", "sees": "watching"}
    texts = [generate_grammatical_text(n) for n in range(60)]
    texts += [
        generate_grammatical_text(7, rounds=20).replace(*pair)
        for pair in replacements.items()
    ]
    model = class_lm.fit_class_model(
        documents(spark, enumerate(texts)), 4, word_units=10
    )
    assert len({*get_unit_classes(model, [*replacements.values()]).values()}) == 1
    word_class = get_word_classes(model, [*replacements, *replacements.values()])
    assert [word_class[word] for word in replacements.values()] == [
        word_class[word] for word in replacements
    ]


@pytest.mark.parametrize("seed", range(5))
def test_batch_reassignment_increases_likelihood(seed):
    rng = np.random.default_rng(seed)
    context_counts = rng.poisson(rng.gamma(0.5, 200, (60, 6))) + 1
    current = rng.integers(1, 6, len(context_counts))

    def count_transitions(assignment: np.ndarray) -> np.ndarray:
        return context_counts.T @ np.eye(6)[assignment]

    def compute_log_likelihood(assignment: np.ndarray) -> float:
        counts = count_transitions(assignment)[:, np.unique(assignment)]
        return (counts * np.log(counts / counts.sum(axis=0))).sum()

    reassigned = exchange.batch_reassign_classes(
        count_transitions(current), context_counts, current
    )
    assert reassigned.all() and compute_log_likelihood(
        reassigned
    ) > compute_log_likelihood(current)


@pytest.mark.parametrize("batch_rows", [1, 2, 5])
def test_sum_contexts_aggregates_each_word_across_batches(batch_rows):
    table = pa.table({"word": [*"abbbc"], "contexts": [[2], [2, 5], [3], [8], [7]]})
    batches = (
        batch.take(np.arange(len(batch))) for batch in table.to_batches(batch_rows)
    )
    summed = word_classes.sum_contexts(batches, classes=2)
    actual = [
        pair for words, sums in summed for pair in zip(words.to_pylist(), sums.tolist())
    ]
    assert actual == [("a", [1, 0]), ("b", [5, 3]), ("c", [0, 3])]


@pytest.mark.parametrize("common_words", [5, 100_000])
def test_scores_match_reference_implementation(spark, common_words):
    train_rows = [
        *EDGE_CASE_ROWS[:7],
        *((n, generate_grammatical_text(n)) for n in range(20, 30)),
    ]
    eval_rows = [*EDGE_CASE_ROWS, (99, generate_grammatical_text(99).upper())]
    model = class_lm.fit_class_model(
        documents(spark, train_rows), 6, 8, 10, common_words
    )

    train_tokens = [
        token for _, text in train_rows for token in reference_tokenize(text)
    ]
    word_counts = Counter(train_tokens)
    eval_vocab = {token for _, text in eval_rows for token in reference_tokenize(text)}
    word_class = get_word_classes(model, [*word_counts, *eval_vocab])
    context_class = get_unit_classes(model, [*word_counts, *eval_vocab])
    tokens_per_class = Counter(map(word_class.get, train_tokens))
    types_per_class = Counter(map(word_class.get, word_counts))
    transition_counts = Counter(
        (context_class[a], word_class[b])
        for a, b in pairwise([word_classes.END_TOKEN, *train_tokens])
    )
    context_counts = Counter(map(context_class.get, train_tokens))

    def bigram_probability(previous: str, word: str) -> float:
        transition_prob = (
            transition_counts[context_class[previous], word_class[word]] + 0.1
        ) / (context_counts[context_class[previous]] + 0.6)
        return (
            transition_prob
            * (word_counts[word] + 0.1)
            / (
                tokens_per_class[word_class[word]]
                + 0.1 * (types_per_class[word_class[word]] + 1)
            )
        )

    expected = []
    for doc_id, text in eval_rows:
        tokens = reference_tokenize(text)
        base_score = sum(
            log10(
                (word_counts[t] + 0.1)
                / (len(train_tokens) + 0.1 * (len(word_counts) + 1))
            )
            for t in tokens
        )
        score = sum(
            log10(bigram_probability(*pair))
            for pair in pairwise([word_classes.END_TOKEN, *tokens])
        )
        n_known = sum(token in word_counts for token in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                n_known,
                base_score,
                score,
                10 ** (-score / len(tokens)),
            )
        )
    assert_rows(class_lm.score_documents(documents(spark, eval_rows), model), expected)


def test_handles_empty_training_or_scoring_corpus(spark):
    model = class_lm.fit_class_model(documents(spark, []))
    assert class_lm.score_documents(documents(spark, []), model).isEmpty()
    scores_df = class_lm.score_documents(documents(spark, [(1, "a b")]), model)
    assert collect_rows(scores_df, "n_tokens", "n_known") == [(3, 0)]


def test_sample_corpus_counts_match_sql_and_class_model_beats_unigram(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scores_df = queries.perplexity_scores(spark, data_dir)
    assert_matches_sql(
        scores_df.drop("score", "perplexity"), queries.UNIGRAM_SCORES_SQL, data_dir
    )
    class_score, unigram_score = (
        scores_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert class_score > unigram_score
