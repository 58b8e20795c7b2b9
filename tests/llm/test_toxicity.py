import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from crystal_screen.llm import queries
from crystal_screen.llm.toxicity import (
    ToxicityModel,
    TrainingSettings,
    score_toxicity,
    train_toxicity,
)
from tests.llm import brute_force
from tests.support import assert_rows_equal, collect_records

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_query_ranks_and_classifies_held_out_documents(spark, corpus):
    rows = collect_records(queries.toxicity_scores(spark, corpus.folder))
    labels = corpus.column("labels", "toxic")
    assert sorted(row.doc_id for row in rows) == sorted(corpus.texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    clean_scores, toxic_scores = (
        np.array([r.score for r in rows if r.held_out and labels.get(r.doc_id) == y])
        for y in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert (toxic_scores >= 0.7).mean() >= 0.5 and (clean_scores >= 0.7).mean() < 0.02


def test_model_is_sparse_and_independent_of_held_out_labels_and_partitioning(
    spark, corpus, tmp_path
):
    docs, labels = (
        queries.read_table(spark, corpus.folder, name)
        for name in ("documents", "labels")
    )
    flipped_labels = labels.selectExpr(
        "doc_id", f"if({queries.is_held_out(3)}, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    model = queries.train_toxicity_model(docs, corpus.folder)
    retrained_model = ToxicityModel.from_table(
        queries.train_toxicity_model(docs.repartition(5), str(tmp_path)).to_table(spark)
    )
    assert 0 < len(model.weights) < 2000
    assert dict(zip(model.features, model.weights)) == dict(
        zip(retrained_model.features, retrained_model.weights)
    )


def test_weights_and_scores_match_reference_ftrl(spark, documents):
    # Synthetic data: texts containing "Grumble" are mostly labeled toxic. The last ten are unlabeled.
    rng = random.Random(1)
    vocabulary = "a fine Grumble grumbled morning rain tea über walks".split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(9))) for _ in range(90)]
    labels = [
        (doc_id, int(("Grumble" in texts[doc_id]) != (rng.random() < 0.1)))
        for doc_id in range(80)
    ]
    examples = [
        (texts[doc_id], labels[doc_id][1])
        for doc_id in sorted(range(80), key=brute_force.spark_hash)
    ]
    settings = {"alpha": 0.3, "beta": 1.0, "l1": 1.5, "l2": 0.5, "epochs": 3}
    weights = brute_force.ftrl_weights(examples, **settings)
    model = train_toxicity(
        documents(texts),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        TrainingSettings(**settings),
    )
    assert len(weights) > 20 and sorted(model.weights) == pytest.approx(
        sorted(weights.values()), abs=1e-4
    )
    expected_scores = [
        (doc_id, brute_force.toxicity(text, weights))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        score_toxicity(documents(texts), model), expected_scores, tolerance=1e-4
    )


def test_duplicate_ids_train_on_min_text_and_max_label(spark):
    # Synthetic data: each even ID has the texts "bad" and "zoo", and both labels.
    rows = [
        (doc_id, text)
        for doc_id in range(200)
        for text in (["zoo", "bad"], ["ok"])[doc_id % 2]
    ]
    labels = [
        (doc_id, label) for doc_id in range(200) for label in ([0, 1], [0])[doc_id % 2]
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    selected_score, discarded_score, unseen_score = model.scores(
        pa.array(["bad", "zoo", "new"])
    )
    assert selected_score > 0.9 > discarded_score == unseen_score


def test_skip_grams_capture_word_order(spark, documents):
    # Synthetic data: the same two words are labeled toxic in only one order and are never adjacent.
    rng = random.Random(1)
    texts = [
        ("red {} blue", "blue {} red")[doc_id % 2].format(rng.randrange(10**6))
        for doc_id in range(600)
    ]
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(600)], LABELS_SCHEMA
    )
    clean_score, toxic_score = train_toxicity(documents(texts), labels).scores(
        pa.array(["Red new blue", "Blue new red"])
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_generalizes_from_stems_to_unseen_inflections(spark, documents):
    # Synthetic data: words with one of the two stems are labeled toxic, and no inflected form occurs twice.
    texts = [
        ("ein grünlich{} tag", "ein grummel{} tag")[doc_id % 2].format(doc_id)
        for doc_id in range(600)
    ]
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(600)], LABELS_SCHEMA
    )
    clean_score, toxic_score = train_toxicity(documents(texts), labels).scores(
        pa.array(["Grünlichste", "Grummelndes"])
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_max_features_limits_training_to_first_examples_within_budget(spark, documents):
    # Synthetic data: each text is one short word, giving two features including the intercept.
    docs = documents(["ok", "ugh"] * 100)
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    feature_capped_weights, example_capped_weights, default_weights = (
        train_toxicity(docs, labels, settings).weights.tolist()
        for settings in (
            TrainingSettings(max_features=121),
            TrainingSettings(max_examples=60),
            TrainingSettings(),
        )
    )
    assert feature_capped_weights == example_capped_weights != default_weights


def test_scores_default_to_one_half_without_training_examples(spark, documents):
    docs = documents(["some text"] * 50)
    invalid_labels = spark.createDataFrame(
        [(0, None), (None, 1), (99, 1), (1, 7)], LABELS_SCHEMA
    )
    labels = spark.createDataFrame([(doc_id, 1) for doc_id in range(50)], LABELS_SCHEMA)
    for model in (
        train_toxicity(docs, invalid_labels),
        train_toxicity(docs, labels, TrainingSettings(max_features=0)),
    ):
        assert model.scores(pa.array(["some text", None])).tolist() == [0.5, 0.5]
