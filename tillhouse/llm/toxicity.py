"""Toxicity filtering with a chain of linear classifiers (Read et al., 2011).

Categories are predicted in order, and each logistic model takes the text features and the
probabilities of all earlier categories as input. Training uses out-of-fold probabilities, so later
models weight earlier ones by their performance on held-out text.

Features are words, word stems and runs of symbols. Weights are constrained to be non-negative, so
polite words cannot cancel out toxic ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.characters import (
    SPACE,
    WORD,
    RollingHash,
    code_points,
    classify_chars,
    find_runs,
)
from tillhouse.llm.corpus import doc_id, text_key, whole_text
from tillhouse.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tillhouse.llm.tasks import map_batches, map_rows, make_row_udf
from tillhouse.sources.scratch import materialize, release

THRESHOLD = 0.5
STEM_LENGTHS = np.arange(3, 8)
NEVER = -30.0

# A feature's value saturates at 1 when it occurs once per this many tokens.
SATURATION_TOKENS = 100


def extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's sorted 64-bit feature hashes and their scaled frequencies, capped at 1."""
    points = code_points(text.casefold())
    char_flags = classify_chars(points)
    hasher = RollingHash(points)
    starts, ends = find_runs(char_flags & WORD)
    word_idx, stem_idx = np.nonzero((ends - starts)[:, None] >= STEM_LENGTHS)
    hashes = [
        ~hasher.of(starts, ends),
        hasher.of(starts[word_idx], starts[word_idx] + STEM_LENGTHS[stem_idx]),
        hasher.of(*find_runs(char_flags & (WORD | SPACE) == 0)),
    ]
    features, counts = np.unique(
        np.concatenate(hashes).view(np.int64), return_counts=True
    )
    rates = counts * SATURATION_TOKENS / max(len(starts), SATURATION_TOKENS)
    return features, np.sqrt(np.minimum(rates, 1), dtype=np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain. Each ``weights`` row covers ``features``, then prior categories."""

    categories: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, text: str) -> np.ndarray:
        """Return the probability of each category in chain order, or all zeros for blank text."""
        features, values = extract_features(text)
        probs = np.zeros(len(self.categories))
        if not len(features):
            return probs
        indices = np.searchsorted(features, self.features) % len(features)
        inputs = values[indices] * (features[indices] == self.features)
        for i, (weights, bias) in enumerate(zip(self.weights, self.biases)):
            probs[i] = sigmoid(weights @ np.concatenate([inputs, probs]) + bias)
        return probs


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents with features and a label (1, 0 or null) per category."""
    label_array = F.array(
        *(F.max((F.col(name).cast("int") > 0).cast("int")) for name in categories)
    )
    sampled_labels = (
        labels.groupBy(doc_id())
        .agg(label_array.alias("verdicts"))
        .filter(F.exists("verdicts", lambda label: label.isNotNull()))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select(doc_id(), whole_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.groupBy("doc_id", "verdicts").agg(F.max("text").alias("text"))
    doc_features = map_rows(
        texts.select("doc_id", text_key().alias("text_key"), "verdicts", "text"),
        lambda key, checksum, targets, text: [
            (key, checksum, targets, *extract_features(text))
        ],
        "doc_id long, text_key long, verdicts array<int>, features array<long>, "
        "strengths array<float>",
    )
    return materialize(doc_features, "toxicity-sample")


def _select_features(
    sample: DataFrame, base_rates: np.ndarray, max_features: int
) -> np.ndarray:
    """Select features whose positive rate most significantly exceeds each category's base rate."""
    agg_exprs = []
    for i in range(len(base_rates)):
        label = F.col("verdicts")[i]
        agg_exprs += [
            F.count(label).alias(f"seen_{i}"),
            F.sum(label).alias(f"hits_{i}"),
        ]
    counts = sample.select("verdicts", F.explode("features").alias("feature"))
    counts = counts.groupBy("feature").agg(F.count("*").alias("seen"), *agg_exprs)
    counts = materialize(counts.filter("seen > 1"), "toxicity-features")
    features = []
    for i, rate in enumerate(base_rates):
        total = F.col(f"seen_{i}")
        positives = F.col(f"hits_{i}")
        score = (positives - total * float(rate)) / F.sqrt(total + 1)
        ranked = counts.filter(positives >= total * float(rate) ** 0.5).orderBy(
            score.desc(), "feature"
        )
        features += [
            row.feature
            for row in ranked.select("feature").limit(max_features).collect()
        ]
    release(counts)
    return np.unique(np.array(features, np.int64))


def _build_training_matrix(
    sample: DataFrame, doc_ids: np.ndarray, vocabulary: np.ndarray
) -> SparseMatrix:
    """Build a sparse feature matrix, with sorted ``doc_ids`` as rows and ``vocabulary`` as columns."""

    def filter_features(batches):
        for batch in batches:
            features = batch["features"].flatten()
            selected = np.flatnonzero(np.isin(features.to_numpy(), vocabulary))
            row_indices = batch["features"].value_parent_indices().take(selected)
            entries = batch.select(["doc_id"]).take(row_indices)
            entries = entries.append_column("feature", features.take(selected))
            yield entries.append_column(
                "strength", batch["strengths"].flatten().take(selected)
            )

    entries = map_batches(
        sample, filter_features, "doc_id long, feature long, strength float"
    ).toArrow()
    rows = np.searchsorted(doc_ids, entries["doc_id"].to_numpy()).astype(np.int32)
    columns = np.searchsorted(vocabulary, entries["feature"].to_numpy()).astype(
        np.int32
    )
    order = np.lexsort([rows, columns])
    values = entries["strength"].to_numpy()[order]
    return SparseMatrix(
        rows[order], columns[order], values, (len(doc_ids), len(vocabulary))
    )


def predict_out_of_fold(
    inputs: SparseMatrix,
    target: np.ndarray,
    sample_weights: np.ndarray,
    fold_ids: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    probs = np.zeros(len(target))
    for fold in np.unique(fold_ids):
        weights, bias = fit_logistic(
            inputs, target, sample_weights * (fold_ids != fold), penalty
        )
        probs[fold_ids == fold] = sigmoid(inputs.times(weights) + bias)[
            fold_ids == fold
        ]
    return probs


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    max_features: int = 4_000,
    folds: int = 4,
    penalty: float = 0.2,
) -> ToxicityModel:
    """Fit the classifier chain to ``labels``, which has ``doc_id`` and a 0/1 column per category.

    Training uses at most ``max_rows`` labelled documents, sampled by ID hash, and ``max_features``
    features per category, so memory use is independent of corpus size. Duplicate texts share a fold
    and have a combined weight of 1. Null labels are ignored for their category, conflicting labels
    resolve to 1, and a category with no positive examples is never predicted.
    """
    sample = _sample_labelled_docs(docs, labels, categories, max_rows)
    rows = sorted(sample.select("doc_id", "text_key", "verdicts").collect())
    doc_ids, text_keys = np.array([row[:2] for row in rows], np.int64).reshape(-1, 2).T
    label_matrix = np.array([row.verdicts for row in rows], float).reshape(
        -1, len(categories)
    )
    has_label = ~np.isnan(label_matrix.T)
    targets = np.nan_to_num(label_matrix.T)
    _, text_indices, text_counts = np.unique(
        text_keys, return_inverse=True, return_counts=True
    )

    vocabulary = _select_features(
        sample, targets.sum(1) / np.maximum(has_label.sum(1), 1), max_features
    )
    inputs = _build_training_matrix(sample, doc_ids, vocabulary)
    release(sample)
    weights = np.zeros((len(categories), len(vocabulary) + len(categories)))
    biases = np.full(len(categories), NEVER)
    for i, (target, sample_weights) in enumerate(
        zip(targets, has_label / text_counts[text_indices])
    ):
        oof_probs = np.zeros(len(doc_ids))
        if target.any():
            coefficients, biases[i] = fit_logistic(
                inputs, target, sample_weights, penalty
            )
            weights[i, : len(coefficients)] = coefficients
            if i + 1 < len(categories):
                oof_probs = predict_out_of_fold(
                    inputs, target, sample_weights, text_keys % folds, penalty
                )
        inputs = inputs.with_column(oof_probs)

    is_used = weights[:, : len(vocabulary)].any(axis=0)
    column_mask = np.append(is_used, np.ones(len(categories), bool))
    return ToxicityModel(
        tuple(categories), vocabulary[is_used], weights[:, column_mask], biases
    )


def _predict_probabilities(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_row_udf(docs.sparkSession, model.probabilities, "array<double>")(
        whole_text()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``doc_id``, ``toxic``, ``score`` and ``probabilities`` map by category.

    The last category, which takes all the others as input, determines ``score`` and ``toxic``.
    """
    scored = docs.select(doc_id(), _predict_probabilities(docs, model).alias("chances"))
    score = F.element_at("chances", -1)
    return scored.select(
        "doc_id",
        (score >= threshold).alias("toxic"),
        score.alias("score"),
        F.map_from_arrays(F.lit(list(model.categories)), "chances").alias(
            "probabilities"
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``. Does not shuffle."""
    return docs.filter(
        F.element_at(_predict_probabilities(docs, model), -1) < threshold
    )
