"""Exchange clustering (Martin, Liermann and Ney, 1998): greedily reassign each word to its best class.

The objective is the log-likelihood of a class bigram model. Up to a constant, this is the sum of n log n over
the class bigram counts, minus twice the same sum over the class unigram counts.

Each word is summarized by its *context* vector: per-class counts of the other words that precede it, per-class
counts of the other words that follow it, and finally the number of times it follows itself.
"""

import numpy as np

from crystal_screen.llm.words import is_run_start

# End-of-text is both word 0 and class 0. Word 1 represents all out-of-vocabulary words and stays in class 1.
END, RARE = 0, 1
FIRST_WORD = 2
# Gains below this fraction of the token count may be floating-point error.
_EPSILON = 1e-13


def log_likelihood(pair_counts: np.ndarray) -> float:
    return _n_log_n(pair_counts).sum() - 2 * _n_log_n(pair_counts.sum(axis=0)).sum()


def find_best_classes(
    pair_counts: np.ndarray, classes: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's best class and the log-likelihood gain of moving there, assuming no other word moves.

    ``pair_counts`` holds the class bigram counts under the current assignment, ``classes``. Ties go to the
    word's current class, then to the lowest class index.
    """
    pair_counts = pair_counts.astype(float)
    words = np.arange(len(classes))
    left, right, self_loops = np.split(
        contexts, [len(pair_counts), 2 * len(pair_counts)], axis=1
    )
    gains = _cross_class_gains(pair_counts, classes, left, right) + _cross_class_gains(
        pair_counts.T, classes, right, left
    )

    within_class = left + right + self_loops
    word, target = np.nonzero(within_class)
    delta = within_class[word, target]
    gains[word, target] += _n_log_n_delta(
        pair_counts[target, target] - (target == classes[word]) * delta, delta
    )

    keys, inverse = np.unique(
        (left.sum(axis=1) + self_loops[:, 0]) * len(pair_counts) + classes,
        return_inverse=True,
    )
    count, current_class = np.divmod(keys[:, None], len(pair_counts))
    gains -= (
        2
        * _n_log_n_delta(
            pair_counts.sum(axis=0)
            - (current_class == np.arange(len(pair_counts))) * count,
            count,
        )
    )[inverse]

    gains -= gains[words, classes, None]
    gains[:, END] = 0
    best_classes = np.where(
        gains.max(axis=1) > _EPSILON * pair_counts.sum(), gains.argmax(axis=1), classes
    )
    return best_classes, gains[words, best_classes]


def cluster_words(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Return each word's class given a square bigram count matrix, moving one word at a time until convergence."""
    classes = np.arange(len(bigrams))
    classes[FIRST_WORD:] = FIRST_WORD + (classes[FIRST_WORD:] - FIRST_WORD) % (
        n_classes - FIRST_WORD
    )
    off_diagonal = bigrams - np.diag(bigrams.diagonal())

    def build_contexts(words: np.ndarray) -> np.ndarray:
        counts = [
            off_diagonal.T[words] @ membership,
            off_diagonal[words] @ membership,
            bigrams[words, words],
        ]
        return np.column_stack(counts).astype(np.int64)

    membership = np.eye(n_classes)[classes]
    words = np.arange(FIRST_WORD, len(classes))
    pair_counts = membership.T @ bigrams @ membership
    while len(
        candidates := words[
            find_best_classes(pair_counts, classes[words], build_contexts(words))[1] > 0
        ]
    ):
        for word in candidates[:, None]:
            context = build_contexts(word)
            old_class = classes[word]
            classes[word], _ = find_best_classes(pair_counts, old_class, context)
            left, right, (self_loops,) = np.split(
                context[0], [n_classes, 2 * n_classes]
            )
            for (class_id,), sign in ((old_class, -1), (classes[word], 1)):
                membership[word, class_id] += sign
                pair_counts[:, class_id] += sign * left
                pair_counts[class_id] += sign * right
                pair_counts[class_id, class_id] += sign * self_loops
    return classes


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + delta) - _n_log_n(counts)


def _cross_class_gains(
    pair_counts: np.ndarray, classes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the n log n gain per word and candidate class from bigrams that start in a different class."""
    word_idx, source = np.nonzero(left)
    delta = left[word_idx, source]
    # Unless the source is the word's current class, the gain depends only on (delta, source, current class).
    # Many words share that key, so compute the gain once per distinct key.
    keys = np.where(
        source == classes[word_idx],
        -1 - word_idx,
        (delta * len(pair_counts) + source) * len(pair_counts) + classes[word_idx],
    )
    _, unique_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
    word = word_idx[unique_idx]
    source = source[unique_idx]
    delta = delta[unique_idx]
    rows = np.arange(len(unique_idx))
    counts_without_word = (
        pair_counts[source] - (source == classes[word])[:, None] * right[word]
    )
    counts_without_word[rows, classes[word]] -= delta
    key_gains = _n_log_n_delta(counts_without_word, delta[:, None])
    key_gains[rows, source] = 0
    gains = np.zeros(left.shape)
    group_starts = np.flatnonzero(is_run_start(word_idx))
    gains[word_idx[group_starts]] = np.add.reduceat(key_gains[inverse], group_starts)
    return gains
