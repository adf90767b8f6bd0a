"""Exchange clustering (Kneser and Ney, 1993), and the probabilities of a class bigram model.

Both work on a square matrix that counts how often one *unit* follows another. Its size is a model
setting and does not depend on the corpus. Unit 0 is the end-of-text marker, which also precedes the
first word, so every unit occurs as often on the left as on the right. Class 0 is reserved for it.

``move_gains`` needs no such matrix: it scores moves for any words from their per-class counts.
"""

from typing import NamedTuple

import numpy as np

from threadtone.llm.batches import runs

# Weight, in tokens, of the class-frequency prior that smooths the transitions from each class.
PRIOR_TOKENS = 16.0
# Gains that differ by less than this are tied, so rounding errors never move a word.
_TIE_TOLERANCE = 1e-7


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(bigrams: np.ndarray, classes: np.ndarray) -> float:
    """Return the part of the training log-likelihood that depends on the class assignments."""
    class_bigrams = _count_class_bigrams(bigrams, classes, classes.max() + 1)
    return float(
        _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=1)).sum()
    )


def _insertion_gains(
    class_bigrams: np.ndarray, after: np.ndarray, before: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the log-likelihood gain of inserting an unassigned unit into each class.

    The unit is followed ``after`` times and preceded ``before`` times by the other members of each
    class, and follows itself ``self_count`` times.
    """
    baseline = _x_log_x(class_bigrams)
    diagonal = class_bigrams.diagonal()
    totals = class_bigrams.sum(axis=1) + before
    deltas = (
        _x_log_x(class_bigrams + after)
        - baseline
        + (_x_log_x(class_bigrams + before[:, None]) - baseline).T
    )
    np.fill_diagonal(
        deltas, _x_log_x(diagonal + after + before + self_count) - baseline.diagonal()
    )
    return deltas.sum(axis=1) - 2 * (
        _x_log_x(totals + after.sum() + self_count) - _x_log_x(totals)
    )


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign classes by moving each unit in turn to the class that raises the likelihood most."""
    classes = np.append(0, 1 + np.arange(len(bigrams) - 1) % (n_classes - 1))
    class_bigrams = _count_class_bigrams(bigrams, classes, n_classes)
    movable_units = 1 + np.flatnonzero(bigrams[1:].any(axis=1))

    def update_counts(
        class_id: int,
        sign: int,
        after: np.ndarray,
        before: np.ndarray,
        self_count: float,
    ) -> None:
        class_bigrams[class_id] += sign * after
        class_bigrams[:, class_id] += sign * before
        class_bigrams[class_id, class_id] += sign * self_count

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for unit in movable_units:
            current_class, self_count = classes[unit], bigrams[unit, unit]
            after = np.bincount(classes, bigrams[unit], n_classes)
            before = np.bincount(classes, bigrams[:, unit], n_classes)
            after[current_class] -= self_count
            before[current_class] -= self_count
            update_counts(current_class, -1, after, before, self_count)
            classes[unit] = (
                1
                + _insertion_gains(class_bigrams, after, before, self_count)[
                    1:
                ].argmax()
            )
            update_counts(classes[unit], 1, after, before, self_count)
        if np.array_equal(classes, previous_classes):
            break
    return classes


def _x_log_x_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    """Return the change in x log x, avoiding cancellation between two large numbers."""
    old = np.maximum(counts, 1)
    new = np.maximum(counts + added, 1)
    return added * np.log(new) + counts * np.log1p((new - old) / old)


def likelihood_gain(old: np.ndarray, new: np.ndarray) -> float:
    """Return the log-likelihood gain from the ``old`` to the ``new`` class bigram counts."""
    marginal_deltas = _x_log_x_delta(old.sum(axis=1), (new - old).sum(axis=1))
    return float(_x_log_x_delta(old, new - old).sum() - 2 * marginal_deltas.sum())


def _segment_sums(
    table: np.ndarray, rows: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum ``table[rows]`` over consecutive segments of the given ``lengths``."""
    sums = np.empty((len(lengths), table.shape[1]))
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths)
    for length, part in runs(lengths[order]):
        segments = order[part]
        sums[segments] = table.take(
            rows[starts[segments] + np.arange(length)[:, None]], axis=0
        ).sum(axis=0)
    return sums


def move_gains(
    class_bigrams: np.ndarray, classes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain of moving each word (rows) alone to each class (columns).

    ``class_bigrams`` holds the counts under the words' current ``classes``. A row of ``contexts``
    holds how often other words of each class follow the word, then how often they precede it, and
    finally how often it follows itself.
    """
    n = len(class_bigrams)
    diagonal = class_bigrams.diagonal()
    class_totals = class_bigrams.sum(axis=1)
    after = contexts[:, :n]
    before = contexts[:, n:-1]
    self_counts = contexts[:, -1].copy()
    # Most words are rare and have sparse contexts, so only nonzero counts are processed.
    nonzero = np.flatnonzero(contexts > 0)
    all_words = np.arange(len(classes))
    words = nonzero // (2 * n + 1)
    values = contexts.take(nonzero)
    columns = nonzero - words * (2 * n + 1)
    sides = columns // n
    neighbor_classes = columns - sides * n
    word_counts = np.bincount(words, values * (sides != 1), len(classes))

    # Each context adds to one cell of the target class. Logarithms are reused for equal counts.
    cells = np.vstack([class_bigrams.T, class_bigrams, diagonal])
    unique_keys, inverse = np.unique(
        values.astype(np.int64) * len(cells) + columns, return_inverse=True
    )
    gains_by_key = _x_log_x_delta(
        cells[unique_keys % len(cells)], (unique_keys // len(cells))[:, None]
    )
    gains = _segment_sums(
        gains_by_key, inverse, np.bincount(words, minlength=len(classes))
    )
    unique_counts, inverse = np.unique(word_counts, return_inverse=True)
    gains -= (2 * _x_log_x_delta(class_totals, unique_counts[:, None]))[inverse]

    # With neighbors in its current or target class, a word makes overlapping updates to three cells.
    same_class_counts = np.array(
        [after[all_words, classes], before[all_words, classes]]
    )
    cross_class = np.flatnonzero((sides < 2) & (neighbor_classes != classes[words]))
    words = words[cross_class]
    sides = sides[cross_class]
    targets = neighbor_classes[cross_class]
    removed = values[cross_class]
    cell = cells[columns[cross_class], classes[words]]
    incoming = same_class_counts[1 - sides, words]
    loss = _x_log_x_delta(cell, -removed)
    idx = np.flatnonzero(incoming > 0)
    np.add.at(
        gains,
        (words[idx], targets[idx]),
        _x_log_x_delta(cell[idx] + incoming[idx], -removed[idx]) - loss[idx],
    )
    removal_gains = _x_log_x_delta(
        diagonal[classes], -same_class_counts.sum(axis=0) - self_counts
    )
    removal_gains += np.bincount(words, loss, len(classes)) - 2 * _x_log_x_delta(
        class_totals[classes], -word_counts
    )

    # The target's diagonal cell receives the self-counts, then the successors, then the predecessors.
    already_added = self_counts[words] + sides * after[words, targets]
    idx = np.flatnonzero(already_added > 0)
    cell, added = diagonal[targets[idx]], removed[idx]
    overlap = _x_log_x_delta(cell + already_added[idx], added) - _x_log_x_delta(
        cell, added
    )
    np.add.at(gains, (words[idx], targets[idx]), overlap)
    gains += removal_gains[:, None]
    gains[all_words, classes] = 0
    return gains


def best_classes(
    class_bigrams: np.ndarray, classes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return each word's highest-gain class. Ties go to its current class, then the lowest id."""
    gains = move_gains(class_bigrams, classes, contexts)[:, 1:]
    max_gains = gains.max(axis=1)
    best = 1 + (gains >= max_gains[:, None] - _TIE_TOLERANCE).argmax(axis=1)
    return np.where((max_gains > _TIE_TOLERANCE) & (classes > 0), best, classes)


class ClassProbabilities(NamedTuple):
    """Smoothed parameters of a class bigram model.

    ``transitions[a, b]`` is the probability that class b follows class a. A class emits a word that
    was seen c times with probability ``(c + 1) / totals``. An unknown word is thus less likely than
    any known word in its class, which keeps gibberish from scoring as fluent text.
    """

    transitions: np.ndarray
    totals: np.ndarray


def estimate_class_probabilities(
    bigrams: np.ndarray, classes: np.ndarray, n_words: np.ndarray
) -> ClassProbabilities:
    """Estimate a model in which each unit represents ``n_words`` words, including an unknown one."""
    class_bigrams = _count_class_bigrams(bigrams, classes, classes.max() + 1)
    n_tokens = class_bigrams.sum(axis=1)
    totals = n_tokens + np.bincount(classes, n_words)
    prior = PRIOR_TOKENS * totals / totals.sum()
    return ClassProbabilities(
        (class_bigrams + prior) / (n_tokens[:, None] + PRIOR_TOKENS), totals
    )


def assign_unknown_classes(
    model: ClassProbabilities, classes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood class of an unknown word for each row of ``contexts``.

    Rows use the ``move_gains`` layout. An all-zero row keeps its current class from ``classes``.
    """
    n = len(model.totals)
    nonempty = np.flatnonzero(model.totals)
    log_probs = np.log(
        model.transitions[np.ix_(nonempty, nonempty)] / model.totals[nonempty]
    )
    scores = contexts[:, nonempty] @ log_probs.T + contexts[:, n + nonempty] @ log_probs
    return np.where(
        contexts.any(axis=1), nonempty[1 + scores[:, 1:].argmax(axis=1)], classes
    )
