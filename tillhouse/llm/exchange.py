"""Exchange algorithm (Kneser and Ney, 1993) for word class clustering (Brown et al., 1992)."""

from __future__ import annotations

import numpy as np

SWEEPS = 12

# Convergence threshold: stop once a sweep reassigns at most this fraction of all tokens.
SETTLED_SHARE = 0.005

# Pseudocount for unseen class bigrams.
UNSEEN_COUNT = 0.1


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, assignment: np.ndarray, classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    counts = np.zeros((classes, classes))
    for class_id, successor_counts in zip(assignment, bigrams):
        counts[class_id] += np.bincount(assignment, successor_counts, classes)
    return counts


def _log_likelihood_gains(
    counts: np.ndarray, after: np.ndarray, before: np.ndarray, self_loops: float
) -> np.ndarray:
    """Return the log-likelihood gain from adding an unassigned word to each class.

    ``after`` and ``before`` count its successors and predecessors by class, and ``self_loops``
    counts how often it follows itself.
    """
    baseline = _n_log_n(counts)
    cell_gains = (
        _n_log_n(counts + after) - baseline + _n_log_n(counts.T + before) - baseline.T
    )
    within_class = counts.diagonal() + after + before + self_loops
    np.fill_diagonal(cell_gains, _n_log_n(within_class) - baseline.diagonal())
    # The marginals still include bigrams that have the word on the other side.
    row_sums = counts.sum(axis=1) + before
    col_sums = counts.sum(axis=0) + after
    marginals = _n_log_n(row_sums + after.sum() + self_loops) + _n_log_n(
        col_sums + before.sum() + self_loops
    )
    return cell_gains.sum(axis=1) - marginals + _n_log_n(row_sums) + _n_log_n(col_sums)


def exchange_clustering(
    bigrams: np.ndarray, classes: int, sweeps: int = SWEEPS
) -> np.ndarray:
    """Assign each word a class, where ``bigrams[v, w]`` counts how often ``w`` follows ``v``.

    Class 0 is reserved for word 0, the text boundary token. Every other word is moved in turn to
    the class that maximises the class bigram likelihood, so the likelihood never decreases.
    """
    assignment = np.append(0, np.arange(len(bigrams) - 1) % (classes - 1) + 1)
    counts = count_class_bigrams(bigrams, assignment, classes)
    frequency = bigrams.sum(axis=0)

    def update_counts(class_id: int, sign: int) -> None:
        counts[class_id] += sign * after
        counts[:, class_id] += sign * before
        counts[class_id, class_id] += sign * self_loops

    for _ in range(sweeps):
        moved_tokens = 0
        for word in np.flatnonzero(frequency[1:]) + 1:
            old_class, self_loops = assignment[word], float(bigrams[word, word])
            after = np.bincount(assignment, bigrams[word], classes)
            before = np.bincount(assignment, bigrams[:, word], classes)
            after[old_class] -= self_loops
            before[old_class] -= self_loops
            update_counts(old_class, -1)
            gains = _log_likelihood_gains(counts, after, before, self_loops)
            if gains[best_class := gains[1:].argmax() + 1] > gains[old_class] + 1e-6:
                assignment[word], moved_tokens = (
                    best_class,
                    moved_tokens + frequency[word],
                )
            update_counts(assignment[word], 1)
        if moved_tokens <= SETTLED_SHARE * frequency.sum():
            break
    return assignment


def batch_reassign_classes(
    counts: np.ndarray, before: np.ndarray, assignment: np.ndarray
) -> np.ndarray:
    """Reassign a batch of words, where ``before[w, a]`` counts word ``w`` after class ``a``.

    Each word gets the class under which its predecessor classes are most likely, with the class
    bigram ``counts`` held fixed. Like a k-means step, this improves the likelihood however many
    words move. The gain must exceed the cost of encoding the new class, so words with little
    evidence keep their class. No word is assigned to class 0.
    """
    smoothed = np.maximum(counts, UNSEEN_COUNT)
    scores = before @ np.log(smoothed / smoothed.sum(axis=0))
    scores[np.arange(len(assignment)), assignment] += np.log(len(counts))
    return scores[:, 1:].argmax(axis=1) + 1
