"""Score documents with a class-based bigram language model (Brown et al., 1992).

    P(word | previous) = P(class of word | class of previous) * P(word | its class)

Each word's exact count and class, computed by :mod:`tillhouse.llm.word_classes`, are stored in a
table that grows with the corpus and stays distributed. Out-of-vocabulary words fall back to the
class of their suffix. So do rare words when they are the bigram context, so scoring a token takes
at most one lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import word_classes
from tillhouse.llm.corpus import doc_id, text_key, whole_text
from tillhouse.llm.hot_keys import salted_join
from tillhouse.llm.tasks import map_batches
from tillhouse.operators.frames import create_small_df
from tillhouse.schemas import DOUBLE, INT, build_schema
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

SMOOTHING = 0.1


@dataclass(frozen=True)
class ClassTables:
    """The bounded-size part of the model, which is broadcast to executors.

    ``log_steps[a, b]`` is log10 P(b | a) minus the log10 of class b's smoothed token count.
    ``common`` holds the most frequent words, so most tokens skip the join with the full vocabulary.
    """

    unit_classes: word_classes.UnitClasses
    log_steps: np.ndarray
    common: pa.Table


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: vocabulary (``word``, count ``n``, ``word_class``), totals and tables."""

    vocabulary: DataFrame
    tokens: int
    types: int
    tables: ClassTables


def _select_frequent_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Select up to ``max_words`` most frequent words, using a count cutoff to avoid a full sort."""
    total_words = 0
    for cutoff, num_words in sorted(
        vocabulary.groupBy("n").count().collect(), reverse=True
    ):
        if (total_words := total_words + num_words) > max_words:
            return vocabulary.filter(F.col("n") > cutoff).toArrow()
    return vocabulary.toArrow()


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    word_units: int = 3072,
    suffix_units: int = 1024,
    max_common_words: int = 1 << 18,
) -> ClassModel:
    """Count all words and bigrams in ``docs`` and cluster the words into ``classes`` classes.

    Clustering uses four bytes per pair of units. ``max_common_words`` only trades a larger
    broadcast for a smaller join and does not affect scores. Duplicate rows are counted each time.
    """
    if classes < 2:
        raise ValueError("The end token needs a class, and the words at least one more")
    texts = docs.select(whole_text())
    unit_classes = word_classes.cluster_units(texts, classes, word_units, suffix_units)
    clustered = word_classes.cluster_words(texts, unit_classes)
    vocabulary = clustered.drop("contexts")
    transitions, class_sizes, common_words = run_concurrently(
        docs.sparkSession,
        lambda: word_classes.count_class_transitions(clustered, classes),
        lambda: dict(vocabulary.groupBy("word_class").count().collect()),
        lambda: _select_frequent_words(vocabulary, max_common_words).combine_chunks(),
    )
    token_counts = transitions.sum(axis=0)
    type_counts = np.array([class_sizes.get(i, 0) for i in range(classes)])

    # Each class reserves smoothing mass for one extra word type to cover out-of-vocabulary words.
    smoothed = transitions + SMOOTHING
    class_totals = token_counts + SMOOTHING * (type_counts + 1)
    log_transitions = np.log10(
        smoothed / smoothed.sum(axis=1, keepdims=True) / class_totals
    )
    tables = ClassTables(unit_classes, log_transitions, common_words)
    return ClassModel(
        vocabulary, int(token_counts.sum()), int(type_counts.sum()), tables
    )


def _score_locally(batch: pa.RecordBatch, tables: ClassTables) -> pa.RecordBatch:
    """Compute map-side partial scores and list the ``rare`` tokens that need a vocabulary join."""
    tokens, doc_indices = word_classes.tokenize(batch["text"])
    encoded = tokens.dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    common_indices = word_classes.lookup_indices(words, tables.common["word"])
    counts, classes = (
        np.append(tables.common[name], 0)[common_indices]
        for name in ("n", "word_class")
    )
    unit_classes = tables.unit_classes.of(words)[word_ids]
    prev_classes = np.roll(unit_classes, 1)
    is_rare = (counts == 0)[word_ids]

    def sum_by_doc(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(doc_indices, values, batch.num_rows)

    fields = {"word": tokens, "previous": prev_classes, "unit_class": unit_classes}
    rare_tokens = pa.record_batch(fields).filter(is_rare).to_struct_array()
    offsets = np.append(0, sum_by_doc(is_rare).cumsum()).astype(np.int32)
    partials = {
        "n_tokens": sum_by_doc(),
        "step_logs": sum_by_doc(
            tables.log_steps[prev_classes, classes[word_ids]] * ~is_rare
        ),
        "count_logs": sum_by_doc(np.log10(counts + SMOOTHING)[word_ids] * ~is_rare),
        "rare": pa.ListArray.from_arrays(offsets, rare_tokens),
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "text_key": batch["text_key"], **partials}
    )


def _score_rare(partial_scores: DataFrame, model: ClassModel) -> DataFrame:
    """Average rare-token scores per document. Unlike sums, means are safe with duplicate rows."""
    log_transitions = model.tables.log_steps
    cells = list(enumerate(log_transitions.ravel().tolist()))
    transitions = create_small_df(
        partial_scores.sparkSession, build_schema(cell=INT, log_step=DOUBLE), cells
    )
    rare_tokens = partial_scores.select("document", F.inline("rare"))
    count = F.coalesce("n", F.lit(0))
    word_class = F.coalesce("word_class", "unit_class")
    return (
        # Salt the join against skew: a word that was rare in training can be a hot key in scoring.
        salted_join(rare_tokens, model.vocabulary, ["word"], "left")
        .withColumn("cell", F.col("previous") * len(log_transitions) + word_class)
        .join(F.broadcast(transitions), "cell")
        .groupBy("document")
        .agg(
            F.avg("log_step").alias("mean_step"),
            F.avg(F.log10(count + SMOOTHING)).alias("mean_log"),
            F.avg((count == 0).cast("int")).alias("unknown_share"),
        )
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` per document.

    ``score`` is the log10 probability of the text under the model, and ``base_score`` is the same
    under a smoothed unigram baseline. ``n_known`` counts the tokens seen in training. An empty text
    consists of just the end token. A model fitted on no documents treats every token as unknown.
    """
    tables_bc = docs.sparkSession.sparkContext.broadcast(model.tables)
    partial_scores = map_batches(
        docs.select(doc_id(), text_key().alias("text_key"), whole_text()),
        lambda batches: (_score_locally(batch, tables_bc.value) for batch in batches),
        "doc_id long, text_key long, n_tokens long, step_logs double, count_logs double, "
        "rare array<struct<word string, previous int, unit_class int>>",
    )
    extra_columns = {
        "document": F.struct("doc_id", "text_key"),
        "n_rare": F.size("rare"),
    }
    partial_scores = materialize(partial_scores.withColumns(extra_columns), "scores")

    def sum_over_rare_tokens(mean_column: str) -> Column:
        return F.coalesce(mean_column, F.lit(0.0)) * F.col("n_rare")

    log_count_sum = F.col("count_logs") + sum_over_rare_tokens("mean_log")
    unknown_count = F.rint(sum_over_rare_tokens("unknown_share")).cast("long")
    score = log_count_sum + F.col("step_logs") + sum_over_rare_tokens("mean_step")
    log_normalizer = F.log10(F.lit(model.tokens + SMOOTHING * (model.types + 1)))
    return partial_scores.join(
        _score_rare(partial_scores, model), "document", "left"
    ).select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - unknown_count).alias("n_known"),
        (log_count_sum - F.col("n_tokens") * log_normalizer).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )
