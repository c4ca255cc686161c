"""Language identification for documents that may mix languages.

Each word is assumed to come from one language and is scored by its character n-gram likelihood.
Expectation-maximisation estimates a document's language proportions, and an additional language is
selected only if it improves the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.characters import LETTER, code_points, classify_chars
from tillhouse.llm.corpus import doc_id, whole_text
from tillhouse.llm.tasks import Batches, map_batches, map_rows
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"

NGRAM_SIZES = (2, 4)
SLOT_BITS = 18
MAX_MODEL_CELLS = 1 << 23
SMOOTHING = 0.1
LANGUAGE_BATCH_SIZE = 16
WORD_BATCH_SIZE = 1 << 13

# Per-word likelihood floor, so that a single name or typo cannot rule out a language.
MIN_WORD_ODDS = 1e-4
EM_STEPS, EM_TOLERANCE = 50, 1e-3

_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def ngram_slots(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams ending at each character (one row per size) and word start offsets.

    The text is normalised to lower-case letters, with a single space after each word.
    """
    codes = code_points(text.lower() + " ")
    is_letter = classify_chars(codes) & LETTER != 0
    letters = np.where(is_letter, codes, _SPACE_CODE_POINT)[
        is_letter | np.roll(is_letter, 1)
    ]
    max_size = max(NGRAM_SIZES)
    padded = np.concatenate([np.full(max_size, _SPACE_CODE_POINT, np.uint32), letters])
    hashes, slots = np.zeros_like(letters), []
    for lag in range(max_size):
        hashes = (
            (hashes >> 15 ^ hashes) + padded[max_size - lag : len(padded) - lag]
        ) * _HASH_MULTIPLIER
        if lag + 1 in NGRAM_SIZES:
            slots.append(hashes >> (32 - SLOT_BITS))
    starts = np.flatnonzero(padded[max_size - 1 : -1] == _SPACE_CODE_POINT)
    return np.stack(slots), starts


def fit_mixture(odds: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a mixture weight per language (row) by EM and return the weights and log-likelihood."""
    weights = np.full(len(odds), 1 / len(odds))
    for _ in range(EM_STEPS):
        prev_weights = weights
        weights = weights * (odds @ (1 / (weights @ odds))) / odds.shape[1]
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights, np.log(weights @ odds).sum()


def select_languages(odds: np.ndarray, penalty: float) -> tuple[list[int], np.ndarray]:
    """Greedily add languages that improve the penalised log-likelihood.

    Languages are tried in descending order of their weight in the full mixture. Each costs
    ``penalty`` plus the Bayesian information criterion term, half the log of the word count.
    """
    full_weights, max_loglik = fit_mixture(odds)
    single_logliks = np.log(odds).sum(axis=1)
    min_gain = penalty + np.log(odds.shape[1]) / 2
    selected = [int(single_logliks.argmax())]
    weights = np.ones(1)
    loglik = single_logliks.max()
    for candidate in np.argsort(-full_weights, kind="stable").tolist():
        if max_loglik - loglik <= min_gain:
            break
        if candidate not in selected:
            new_weights, new_loglik = fit_mixture(odds[[*selected, candidate]])
            if new_loglik - loglik > min_gain:
                selected = [*selected, candidate]
                weights = new_weights
                loglik = new_loglik
    return selected, weights


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of each n-gram slot (column) for each of the sorted ``languages`` (row)."""

    languages: list[str]
    log_chances: np.ndarray

    def word_odds(self, text: str) -> np.ndarray:
        """Return the likelihood of each word (column) per language, relative to its maximum."""
        slots, starts = ngram_slots(text)
        slots &= self.log_chances.shape[1] - 1
        word_bounds = np.append(starts, slots.shape[1])
        logliks = np.empty((len(self.languages), len(starts)))
        for offset in range(0, len(starts), WORD_BATCH_SIZE):
            bounds = word_bounds[offset : offset + WORD_BATCH_SIZE + 1]
            log_probs = self.log_chances.take(
                slots[:, bounds[0] : bounds[-1]], axis=1
            ).mean(axis=1)
            logliks[:, offset : offset + WORD_BATCH_SIZE] = np.add.reduceat(
                log_probs, bounds[:-1] - bounds[0], 1
            )
        return np.exp(logliks - logliks.max(axis=0)) + MIN_WORD_ODDS

    def mixture(self, text: str, penalty: float) -> list[tuple[str, float]]:
        """Return the selected (language, proportion) pairs by descending proportion, then name."""
        if not self.languages or not (odds := self.word_odds(text)).size:
            return []
        selected, weights = select_languages(odds, penalty)
        proportions = zip(
            (self.languages[row] for row in selected), weights.clip(0, 1).tolist()
        )
        return sorted(proportions, key=lambda entry: (-entry[1], entry[0]))


def _count_ngrams(batches: Batches) -> Batches:
    counts_by_lang = defaultdict(lambda: np.zeros(1 << SLOT_BITS, np.int64))

    def flush() -> Batches:
        while counts_by_lang:
            language, counts = counts_by_lang.popitem()
            slots = np.flatnonzero(counts)
            columns = [pa.repeat(language, len(slots)), slots, counts[slots]]
            yield pa.record_batch(columns, ["lang", "slot", "n"])

    for batch in batches:
        for language, text in zip(*batch.sort_by("lang").to_pydict().values()):
            if (
                language not in counts_by_lang
                and len(counts_by_lang) == LANGUAGE_BATCH_SIZE
            ):
                yield from flush()
            np.add.at(counts_by_lang[language], ngram_slots(text)[0].ravel(), 1)
    yield from flush()


def fit_languages(
    docs_df: DataFrame, max_cells: int = MAX_MODEL_CELLS
) -> LanguageModel:
    """Fit a character n-gram model on the documents whose ``lang`` is not null.

    The model has at most ``max_cells`` entries, so it can always be broadcast, at the cost of more
    hash collisions when there are many languages. Languages whose texts have no letters are omitted.
    """
    labelled_df = docs_df.filter(F.col("lang").isNotNull()).select(
        whole_text("lang"), whole_text()
    )
    counts_df = map_batches(
        labelled_df, _count_ngrams, "lang string, slot long, n long"
    )
    counts_df = materialize(
        counts_df.groupBy("lang", "slot").agg(F.sum("n").alias("n")), "grams"
    )
    languages = sorted(
        row.lang for row in counts_df.select("lang").distinct().collect()
    )
    num_slots = 1 << min(
        max(max_cells // max(len(languages), 1), 1).bit_length() - 1, SLOT_BITS
    )
    slot_counts = (
        counts_df.groupBy("lang", F.col("slot") % num_slots).agg(F.sum("n")).toArrow()
    )
    lang_idx = pc.index_in(slot_counts[0], pa.array(languages, pa.string()))
    counts = np.full((len(languages), num_slots), SMOOTHING)
    counts[lang_idx.to_numpy(), slot_counts[1].to_numpy()] += slot_counts[2].to_numpy()
    return LanguageModel(
        languages, np.log(counts / counts.sum(1, keepdims=True), dtype=np.float32)
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, penalty: float = 8.0
) -> DataFrame:
    """Return each document's ``doc_id``, primary language ``lang_pred``, that language's proportion
    ``score``, and a ``proportions`` map of all selected languages.

    Predictions use only the text. If it has no letters or the model has no languages, the result
    is ``und`` with a score of 0. Ties are broken by language name.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def identify(document_id: int | None, text: str):
        mixture = broadcast_model.value.mixture(text, penalty)
        yield document_id, *(mixture[0] if mixture else (UNDETERMINED, 0.0)), mixture

    return map_rows(
        docs_df.select(doc_id(), whole_text()),
        identify,
        "doc_id long, lang_pred string, score double, proportions map<string, double>",
    )
