import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from crystal_screen.llm import queries, word_classes
from crystal_screen.llm.class_model import score_texts, train_class_model
from crystal_screen.llm.exchange import (
    END,
    FIRST_WORD,
    RARE,
    find_best_classes,
    cluster_words,
)
from crystal_screen.llm.word_classes import ClusteringSettings
from tests.llm import brute_force
from tests.support import assert_rows_equal, collect_records

SMALL_CORE_CLUSTERING = ClusteringSettings(n_classes=5, core_words=24, tolerance=1e-9)


def tokens(text):
    return [*brute_force.words(brute_force.lower(text)), None]


def class_log_likelihood(classes):
    """Compute the class-dependent term of a token sequence's log likelihood."""
    bigrams = Counter(pairwise(classes))
    class_counts = Counter(classes[1:])
    return sum(
        n * math.log(n / class_counts[first] / class_counts[second])
        for (first, second), n in bigrams.items()
    )


def test_language_model_scores_match_reference(spark, corpus):
    tokens_by_doc = {doc_id: tokens(text) for doc_id, text in corpus.texts.items()}
    held_out = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out
        for token in tokens_by_doc[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, doc_tokens in tokens_by_doc.items():
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out,
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                total,
                base_score,
            )
        )
    rows = collect_records(queries.language_model_scores(spark, corpus.folder))
    assert_rows_equal([row[:6] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_clustering_is_locally_optimal():
    sequence = np.array([END, *np.random.default_rng(1).zipf(1.4, 600) % 14, END])
    bigrams = np.bincount(sequence[:-1] * 14 + sequence[1:], minlength=14 * 14).reshape(
        14, 14
    )
    classes = cluster_words(bigrams, 5)[sequence]
    for word in range(FIRST_WORD, 14):
        for new_class in range(RARE, 5):
            assert (
                class_log_likelihood(np.where(sequence == word, new_class, classes))
                <= class_log_likelihood(classes) + 1e-9
            )


@pytest.mark.parametrize("large", [9, 2**60])
def test_sum_by_key_handles_small_and_large_keys(large):
    keys, counts = word_classes._sum_by_key(
        np.array([large, 3, large]), np.array([100, 1, 20])
    )
    assert (keys.tolist(), counts.tolist()) == ([3, large], [1, 120])


def test_tie_break_prefers_current_class_then_lowest_class():
    # Both words have END on either side. One is alone in class 1; the other shares class 2 with dissimilar words.
    class_bigrams = np.zeros((5, 5))
    class_bigrams[END, [1, 2]] = class_bigrams[[1, 2], END] = 3
    class_bigrams[2, 2] = 9
    contexts = np.tile([3, 0, 0, 0, 0, 3, 0, 0, 0, 0, 0], (2, 1))
    best_classes, gains = find_best_classes(class_bigrams, np.array([1, 2]), contexts)
    assert best_classes.tolist() == [1, 1] and gains[0] == 0 < gains[1]


@pytest.fixture(scope="module")
def grammar(documents):
    """Return texts of repeated article-noun-verb sequences and a model with most words outside the core vocabulary."""
    rng = random.Random(1)
    weights = [1 / rank for rank in range(1, 21)]
    texts = [
        " ".join(
            f"{pos_tag}{rng.choices(range(20), weights)[0]}"
            for pos_tag in "anv" * rng.randrange(9)
        )
        for _ in range(400)
    ] + ["once twice twice a9 a9", f"a0 n{'o' * 200} v0"]
    return texts, train_class_model(
        documents(texts), replace(SMALL_CORE_CLUSTERING, broadcast_bytes=4000)
    )


def test_classes_match_parts_of_speech_including_long_singleton_word(grammar):
    tag_classes = {
        (row.word[0], row.class_no)
        for row in collect_records(grammar[1].words)
        if row.word[0] in "anv"
    }
    assert len(tag_classes) == len({class_no for _, class_no in tag_classes}) == 3


def test_training_converges_to_local_optimum(grammar):
    texts, model = grammar
    classes = {row.word: row.class_no for row in collect_records(model.words)}
    sequence = [None, *(token for text in texts for token in tokens(text))]
    final_log_likelihood = class_log_likelihood(
        [classes.get(token, END) for token in sequence]
    )
    for word in classes:
        for new_class in range(RARE, 5):
            reassigned = [
                new_class if token == word else classes.get(token, END)
                for token in sequence
            ]
            assert class_log_likelihood(reassigned) <= final_log_likelihood + 1e-6


def test_word_numbering_breaks_frequency_ties_by_code_point(grammar):
    rows = collect_records(grammar[1].words.orderBy("number"))
    assert (
        rows == sorted(rows, key=lambda row: (-row.n, row.word))
        and rows[-1].n == rows[-2].n
    )


def test_classes_and_scores_are_independent_of_partitioning(
    documents, grammar, monkeypatch
):
    (texts, model), docs_df = grammar, documents(
        [*grammar[0], "unseen a0 unknown unheard twice"]
    )
    monkeypatch.setattr(word_classes, "_TASKS_PER_MERGE", 2)
    settings = replace(
        SMALL_CORE_CLUSTERING,
        broadcast_bytes=50,
        words_per_range=16,
        tokens_per_tile=1000,
    )
    assert_rows_equal(
        train_class_model(documents(texts).repartition(2), settings).words,
        collect_records(model.words),
    )
    assert_rows_equal(
        score_texts(docs_df, model, broadcast_bytes=1000),
        collect_records(score_texts(docs_df, model)),
    )


def test_scores_combine_transition_and_emission_probabilities(documents, grammar):
    texts, model = grammar
    classes = {row.word: row.class_no for row in collect_records(model.words)} | {
        None: END
    }
    sequence = [token for text in texts for token in tokens(text)]
    token_counts = Counter(sequence)
    class_bigrams = Counter(pairwise([END, *map(classes.get, sequence)]))
    class_counts = Counter(map(classes.get, sequence))
    words_per_class = Counter([*classes.values(), RARE])

    def probability(prev_token, token):
        prev_class = classes.get(prev_token, RARE)
        token_class = classes.get(token, RARE)
        transition = (class_bigrams[prev_class, token_class] + 0.5) / (
            class_counts[prev_class] + 0.5 * len(words_per_class)
        )
        return (
            transition
            * (token_counts[token] + 0.5)
            / (class_counts[token_class] + 0.5 * words_per_class[token_class])
        )

    assert sum(
        probability("a0", token) for token in [*classes, "unseen"]
    ) == pytest.approx(1)
    eval_texts = [*texts[-20:], None, "UNSEEN twice n19", "v0 n0 a0"]
    scores = [
        sum(math.log10(probability(*pair)) for pair in pairwise([None, *tokens(text)]))
        for text in eval_texts
    ]
    assert_rows_equal(
        score_texts(documents(eval_texts), model).select(
            "doc_id", "score", "perplexity"
        ),
        [
            (doc_id, score, 10 ** (-score / len(tokens(eval_texts[doc_id]))))
            for doc_id, score in enumerate(scores)
        ],
    )
