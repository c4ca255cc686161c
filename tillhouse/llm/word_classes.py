"""Word class induction over a corpus with exchange clustering.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.

The first stage reassigns *units* one at a time. Each frequent word is its own unit, and the other
words are grouped into one unit per suffix. Every bigram in the corpus is counted, but the size of
the count matrix is bounded by the parameters. The second stage reassigns the words that shared a
unit, in parallel across executors: each moves to the class that best fits its left contexts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.exchange import (
    count_class_bigrams,
    exchange_clustering,
    batch_reassign_classes,
)
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, release

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""
SUFFIX_LENGTH = 3
PAIR_BATCH_SIZE = 1 << 22


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and the index of each token's source text."""
    token_lists = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    tokens = token_lists.flatten()
    text_indices = token_lists.value_parent_indices().to_numpy()
    # The appended space produces a trailing empty string, which serves as the end token.
    keep_mask = pc.binary_length(tokens).to_numpy() > 0
    keep_mask[token_lists.offsets.to_numpy()[1:] - 1] = True
    return tokens.filter(keep_mask), text_indices[keep_mask]


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each value's index in ``vocabulary``, or ``len(vocabulary)`` if it is missing."""
    return pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()


@dataclass(frozen=True)
class UnitVocabulary:
    """Clustering units in ID order: the end token, frequent words, suffixes and a fallback unit."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit ID of each word."""
        word_indices = lookup_indices(words, self.words)
        suffix_indices = lookup_indices(
            pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH), self.endings
        )
        return word_indices + suffix_indices * (word_indices == len(self.words))


@dataclass(frozen=True)
class UnitClasses:
    """The class assignment of each unit, with class bigram counts in ``table``."""

    units: UnitVocabulary
    assignment: np.ndarray
    table: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the class of each word's unit, including for out-of-vocabulary words."""
        return self.assignment[self.units.of(words)]

    def exchange(self, words: pa.Array, contexts: np.ndarray) -> np.ndarray:
        """Return word classes, reassigning words in shared units by their preceding-class counts."""
        unit_ids = self.units.of(words)
        classes = self.assignment[unit_ids]
        is_shared = unit_ids >= len(self.units.words)
        classes[is_shared] = batch_reassign_classes(
            self.table, contexts[is_shared], classes[is_shared]
        )
        return classes


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        counts = tokenize(batch["text"])[0].value_counts()
        yield pa.record_batch(counts.flatten(), ["word", "n"])


def _count_bigrams(
    texts: DataFrame, units: Broadcast[UnitVocabulary], num_units: int
) -> np.ndarray:
    """Build the unit bigram count matrix, shuffling whole matrix rows rather than single pairs."""

    def aggregate_chunk(chunk: list[np.ndarray]) -> Batches:
        bigram_ids, counts = np.unique(np.concatenate(chunk), return_counts=True)
        left_units, starts = np.unique(bigram_ids // num_units, return_index=True)
        offsets = np.append(starts, len(bigram_ids))
        columns = bigram_ids % num_units, counts.astype(np.int32)
        lists = [pa.ListArray.from_arrays(offsets, values) for values in columns]
        yield from pa.table(
            [left_units, *lists], ["unit", "followers", "counts"]
        ).to_batches(256)

    def count_partition(batches: Batches) -> Batches:
        chunk = []
        for batch in batches:
            tokens = tokenize(batch["text"])[0].dictionary_encode()
            unit_ids = units.value.of(tokens.dictionary)[tokens.indices.to_numpy()]
            # Each text follows the previous text's end token; the first wraps around to the last.
            chunk.append(np.roll(unit_ids, 1) * num_units + unit_ids)
            if sum(map(len, chunk)) >= PAIR_BATCH_SIZE:
                yield from aggregate_chunk(chunk)
                chunk = []
        if chunk:
            yield from aggregate_chunk(chunk)

    def merge_counts(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch[1], batch[2])
        )
        for unit, unit_rows in groupby(rows, key=lambda row: row[0]):
            total = np.zeros(num_units)
            for _, right_units, counts in unit_rows:
                total[right_units.values.to_numpy()] += counts.values.to_numpy()
            compressed = zlib.compress(total.astype(np.float32), level=1)
            yield pa.record_batch([[unit], [compressed]], ["unit", "counts"])

    partial_counts = map_batches(
        texts, count_partition, "unit int, followers array<int>, counts array<int>"
    )
    partitioned = partial_counts.repartition("unit").sortWithinPartitions("unit")
    bigram_counts = np.zeros((num_units, num_units), np.float32)
    for row in map_batches(
        partitioned, merge_counts, "unit long, counts binary"
    ).collect():
        bigram_counts[row.unit] = np.frombuffer(zlib.decompress(row.counts), np.float32)
    return bigram_counts


def _get_top_words(counts: DataFrame, limit: int) -> list[str]:
    return [
        row.word for row in counts.orderBy(F.desc("n"), "word").limit(limit).collect()
    ]


def cluster_units(
    texts: DataFrame, classes: int, word_units: int, suffix_units: int
) -> UnitClasses:
    """Build the unit vocabulary and cluster it. Requires four bytes of memory per pair of units."""
    spark = texts.sparkSession
    counts = map_batches(texts, _count_words, "word string, n long").filter(
        F.col("word") != END_TOKEN
    )
    word_counts = materialize(
        counts.groupBy("word").agg(F.sum("n").alias("n")), "words"
    )
    suffix_counts = (
        word_counts.groupBy(F.right("word", F.lit(SUFFIX_LENGTH)))
        .count()
        .toDF("word", "n")
    )
    top_words, top_suffixes = run_concurrently(
        spark,
        lambda: _get_top_words(word_counts, word_units),
        lambda: _get_top_words(suffix_counts, suffix_units),
    )
    release(word_counts)
    units = UnitVocabulary(
        pa.array([END_TOKEN, *top_words]), pa.array(top_suffixes, pa.string())
    )
    bigram_counts = _count_bigrams(
        texts, spark.sparkContext.broadcast(units), len(units)
    )
    assignment = exchange_clustering(bigram_counts, classes).astype(np.int32)
    return UnitClasses(
        units, assignment, count_class_bigrams(bigram_counts, assignment, classes)
    )


def _pack_context_counts(
    flat_indices: np.ndarray, counts: np.ndarray, classes: int
) -> pa.ListArray:
    """Pack sorted word-by-class matrix entries into per-word ``count * classes + class`` lists."""
    word_ids, prev_classes = np.divmod(flat_indices, classes)
    offsets = np.append(
        np.flatnonzero(np.diff(word_ids, prepend=-1)), len(flat_indices)
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), counts * classes + prev_classes
    )


def sum_contexts(
    batches: Batches, classes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum packed context counts by word, yielding each word once. Input must be sorted by word.

    The last word of each batch is carried over, because its rows may continue in the next batch.
    """
    carry_word = pa.array([], pa.string())
    carry_sums = np.zeros((0, classes), np.int64)
    for batch in batches:
        words = pa.concat_arrays([carry_word, batch["word"]]).dictionary_encode()
        word_ids = words.indices[len(carry_sums) :].take(
            batch["contexts"].value_parent_indices()
        )
        counts, prev_classes = np.divmod(
            batch["contexts"].flatten().to_numpy(), classes
        )
        sums = np.zeros((len(words.dictionary), classes), np.int64)
        sums[: len(carry_sums)] = carry_sums
        np.add.at(sums.ravel(), word_ids.to_numpy() * classes + prev_classes, counts)
        yield words.dictionary[:-1], sums[:-1]
        carry_word = words.dictionary[-1:]
        carry_sums = sums[-1:]
    yield carry_word, carry_sums


def cluster_words(texts: DataFrame, unit_classes: UnitClasses) -> DataFrame:
    """Materialize a table of each ``word`` with its count ``n``, ``word_class`` and ``contexts``.

    Counts are pre-aggregated, so each word is shuffled only once per batch of texts.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast(unit_classes)
    classes = len(unit_classes.table)

    def count_contexts(batches: Batches) -> Batches:
        for batch in batches:
            tokens = tokenize(batch["text"])[0].dictionary_encode()
            words = tokens.dictionary
            word_ids = tokens.indices.to_numpy().astype(np.int64)
            prev_classes = np.roll(broadcast_model.value.of(words)[word_ids], 1)
            flat_indices, counts = np.unique(
                word_ids * classes + prev_classes, return_counts=True
            )
            yield pa.record_batch(
                [words, _pack_context_counts(flat_indices, counts, classes)],
                ["word", "contexts"],
            )

    def assign_classes(batches: Batches) -> Batches:
        for words, sums in sum_contexts(batches, classes):
            flat_indices = np.flatnonzero(sums > 0)
            contexts = _pack_context_counts(
                flat_indices, sums.ravel()[flat_indices], classes
            )
            columns = [
                words,
                sums.sum(axis=1),
                broadcast_model.value.exchange(words, sums),
                contexts,
            ]
            yield pa.record_batch(columns, ["word", "n", "word_class", "contexts"])

    partial_counts = map_batches(
        texts, count_contexts, "word string, contexts array<long>"
    )
    partitioned = partial_counts.repartition("word").sortWithinPartitions("word")
    schema = "word string, n long, word_class int, contexts array<long>"
    return materialize(map_batches(partitioned, assign_classes, schema), "vocabulary")


def count_class_transitions(vocabulary: DataFrame, classes: int) -> np.ndarray:
    """Count transitions from the preceding unit's class (row) to the word's class (column)."""
    contexts = vocabulary.select("word_class", F.explode("contexts").alias("packed"))
    by_transition = contexts.groupBy(F.col("packed") % classes, "word_class")
    transitions = np.zeros((classes, classes), np.int64)
    for prev_class, word_class, count in by_transition.agg(
        F.expr(f"sum(packed DIV {classes})")
    ).collect():
        transitions[prev_class, word_class] = count
    return transitions
