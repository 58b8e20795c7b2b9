"""A toxicity classifier: logistic regression trained with FTRL-proximal (McMahan et al., KDD 2013).

Features are the hashes of a text's distinct words, bigrams and one-word skip-grams. Word stems are
also included, so that the model generalizes across inflections. Each feature has its own learning
rate, and L1 regularization keeps the weights of uninformative features at exactly zero, so the
model broadcast to executors is a small, sparse list of weights.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, make_valid_utf8

from crystal_screen.functions import sql
from crystal_screen.llm.corpus import (
    map_text_batches,
    pack_runs,
    share,
    sum_by_text,
    select_texts,
    unpack_runs,
)
from crystal_screen.llm.words import (
    NOT_PUNCTUATION,
    Words,
    combine_hashes,
    split_long_texts,
    portions,
    is_run_start,
)
from crystal_screen.operators.ordering import top_per_group
from crystal_screen.storage import materialized

THRESHOLD = 0.7
HASH_BITS = 22
# Words, pairs and stems each occupy 2**HASH_BITS feature indices; the intercept comes last.
_WORDS, _PAIRS, _STEMS, INTERCEPT = (
    feature_type << HASH_BITS for feature_type in range(4)
)

_PAIR_DISTANCES = (1, 2)
# Prefix truncation is a language-agnostic stemmer; training selects the informative lengths.
_PREFIX_LENGTHS = range(4, 9)
# Base value per feature type. Pairs are numerous and mostly occur once, so they are down-weighted.
_FEATURE_TYPE_VALUES = np.array([1.0, 0.3, 1.5, 3.0], np.float32)
_TYPICAL_FEATURE_COUNT = 600
_EXAMPLES_SCHEMA = "draw bigint, toxic int, n_features bigint, features binary"
_WEIGHTS_SCHEMA = "feature int, weight float"


@dataclass(frozen=True)
class TrainingSettings:
    """FTRL-proximal hyperparameters, named as in the paper, and size limits for the training sample.

    The sample is the first ``max_examples`` labeled documents in a deterministic random order, truncated
    to at most ``max_features`` features in total. This bounds the input of the training task, at four
    bytes per feature, regardless of document length.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 12.0
    l2: float = 0.0
    epochs: int = 10
    max_examples: int = 16_000
    max_features: int = 2**25


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model, stored as its nonzero weights and their feature indices."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "ToxicityModel":
        rows = weights_df.select("feature", "weight").limit(INTERCEPT + 1).toArrow()
        return cls(rows["feature"].to_numpy(), rows["weight"].to_numpy())

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            pa.table({"feature": self.features, "weight": self.weights}),
            _WEIGHTS_SCHEMA,
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        weights = np.zeros(INTERCEPT + 1, np.float32)
        weights[self.features] = self.weights
        margins = [np.empty(0)]
        for batch in portions([pa.record_batch({"text": texts})]):
            features, counts = _extract_features(batch["text"])
            margins.append(
                sum_by_text(weights[features] * _values(features, counts), counts)
            )
        return _sigmoid(np.concatenate(margins))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit the model to the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Rows with a null id or label are skipped, and null text is treated as empty. Duplicate ids are reduced to
    the first text in code point order, labeled toxic if any of their labels is. With no training examples,
    such as for empty input, the model scores every text 0.5. Extra columns are ignored regardless of name,
    and the result does not depend on input partitioning.
    """
    valid_labels = sql.aggregate(
        labels.filter("int(toxic) IN (0, 1)"), ["doc_id"], toxic="max(int(toxic))"
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = (
        sql.add(matched_labels, draw="xxhash64(bigint(doc_id))")
        .orderBy("draw")
        .limit(settings.max_examples)
    )
    texts = top_per_group(
        select_texts(docs).join(broadcast(sample), "doc_id"), ["doc_id"], ["text"], 1
    )

    def featurize(batch: pa.RecordBatch) -> dict:
        features, counts = _extract_features(batch["text"])
        packed_features = pack_runs(features, counts)
        return {
            "draw": batch["draw"],
            "toxic": batch["toxic"],
            "n_features": counts,
            "features": packed_features,
        }

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _fit_ftrl(list(_iter_examples(batches)), settings)
        yield pa.record_batch({"feature": model.features, "weight": model.weights})

    with materialized(map_text_batches(texts, featurize, _EXAMPLES_SCHEMA)) as examples:
        sorted_examples = (
            _limit_examples(examples, settings.max_features)
            .repartition(1)
            .sortWithinPartitions("draw")
        )
        return ToxicityModel.from_table(
            sorted_examples.mapInArrow(fit, _WEIGHTS_SCHEMA)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, including duplicates and rows with a null id.

    The score depends only on the text, and null text is treated as empty. Very long texts are processed in
    chunks without truncation. Empty input produces an empty result.
    """
    return docs.select(
        col("doc_id").cast("bigint"),
        _build_score_column(docs.sparkSession, model).alias("score"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores strictly below ``threshold``, unchanged and without a shuffle."""
    return docs.filter(_build_score_column(docs.sparkSession, model) < threshold)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = share(spark, model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return toxicity(make_valid_utf8("text"))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices, concatenated, and the feature count per text."""
    keys = np.arange(len(texts)) << 32 | INTERCEPT
    for chunk in split_long_texts(texts, NOT_PUNCTUATION, max(_PAIR_DISTANCES)):
        keys = np.concatenate(
            [keys, *_iter_feature_occurrences(Words.of(chunk, NOT_PUNCTUATION))]
        )
        keys.sort()
        keys = keys[is_run_start(keys)]
    return keys.astype(np.int32), np.bincount(keys >> 32)


def _iter_feature_occurrences(words: Words) -> Iterator[np.ndarray]:
    """Yield arrays of keys with the text index in the high 32 bits and the feature index in the low 32 bits."""

    def pack_keys(
        type_offset: int, text_indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        return (
            text_indices << 32
            | type_offset
            | (hashes >> (64 - HASH_BITS)).view(np.int64)
        )

    hashes = words.hashes()
    text_indices = words.owners()
    yield pack_keys(_WORDS, text_indices, hashes)
    for long_enough, stems in words.stems(_PREFIX_LENGTHS):
        yield pack_keys(_STEMS, text_indices[long_enough], stems)
    for distance in _PAIR_DISTANCES:
        pairs = pack_keys(
            _PAIRS,
            text_indices[distance:],
            combine_hashes(hashes[:-distance] + distance, hashes[distance:]),
        )
        yield pairs[text_indices[distance:] == text_indices[:-distance]]


def _values(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return feature values with mild length normalization: long texts are noisier, but one insult must still count."""
    scales = (np.maximum(counts / _TYPICAL_FEATURE_COUNT, 0.5) ** -0.25).astype(
        np.float32
    )
    values = _FEATURE_TYPE_VALUES.take(features >> HASH_BITS) * scales.repeat(counts)
    values[counts.cumsum() - 1] = _FEATURE_TYPE_VALUES[-1]
    return values


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _limit_examples(examples: DataFrame, max_features: int) -> DataFrame:
    """Truncate the sample to ``max_features`` features in total. Only sort keys and sizes are collected to the driver."""
    sizes = examples.select("draw", "n_features").toArrow().sort_by("draw")
    over_limit_keys = sizes["draw"].to_numpy()[
        sizes["n_features"].to_numpy().cumsum() > max_features
    ]
    return (
        examples.filter(col("draw") < int(over_limit_keys[0]))
        if len(over_limit_keys)
        else examples
    )


def _iter_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, int]]:
    for batch in batches:
        feature_rows = np.split(
            unpack_runs(batch["features"], np.int32),
            batch["n_features"].to_numpy().cumsum(),
        )
        yield from zip(feature_rows, batch["toxic"].to_pylist())


def _fit_ftrl(
    examples: list[tuple[np.ndarray, int]], settings: TrainingSettings
) -> ToxicityModel:
    """Train online, one example at a time. Classes are reweighted by the square root of the imbalance ratio."""

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-settings.l1, settings.l1) - z) / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    n_toxic = sum(label for _, label in examples)
    class_weights = (1.0, np.sqrt(max(len(examples) - n_toxic, 1) / max(n_toxic, 1)))
    # Interleave each feature's two accumulators for cache locality, since memory access dominates the cost.
    state = np.zeros(INTERCEPT + 1, [("z", np.float32), ("root_n", np.float32)])
    for _ in range(settings.epochs):
        for features, label in examples:
            active_state = state.take(features)
            values = _values(features, np.array([len(features)]))
            weights = compute_weights(active_state["z"], active_state["root_n"])
            gradient = (
                float(
                    class_weights[label] * (_sigmoid((weights * values).sum()) - label)
                )
                * values
            )
            sqrt_n = np.sqrt(active_state["root_n"] ** 2 + gradient**2)
            active_state["z"] += (
                gradient - (sqrt_n - active_state["root_n"]) / settings.alpha * weights
            )
            active_state["root_n"] = sqrt_n
            state.put(features, active_state)
    nonzero_features = np.flatnonzero(
        (state["z"] < -settings.l1) | (state["z"] > settings.l1)
    ).astype(np.int32)
    return ToxicityModel(
        nonzero_features,
        compute_weights(
            state["z"][nonzero_features], state["root_n"][nonzero_features]
        ),
    )
