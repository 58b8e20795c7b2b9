"""Exact Shapley feature attributions for tree ensembles.

The value of a feature coalition is the prediction for a hybrid sample that takes those features from the
structure and the rest from a baseline. There is no need to enumerate all 2^18 coalitions (Lundberg et al.,
Nat. Mach. Intell. 2020). Decision paths diverge only where the structure and the baseline take different
branches on a feature not yet assigned to either. Each reachable leaf is therefore reached by exactly the
coalitions that include certain features (``own``) and exclude others (``foreign``). The Shapley values of
such a game have a closed form, and the ensemble's values are the mean over its trees.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import EPSILON
from crystal_screen.kernels.ragged import to_lists, to_rows
from crystal_screen.models.trees import Tree, TreeEnsemble
from crystal_screen.operators.features import FEATURE_VECTOR, FEATURES
from crystal_screen.storage import materialize

WALKS_AT_ONCE = 2**17

# Fraction of permutations in which a given feature comes after n - 1 specific features and before m others.
_SHAPLEY_WEIGHTS = np.array(
    [
        [n and 1 / (n * math.comb(n + m, n)) for m in range(len(FEATURES) + 1)]
        for n in range(len(FEATURES) + 1)
    ]
)
# Indices of the two predictions, which follow the feature contributions in each row's sums over trees.
_BASELINE = len(FEATURES)
_PREDICTION = len(FEATURES) + 1


class _Walks(NamedTuple):
    """Traversal state for a batch of hybrid samples, each at a ``node``.

    ``own`` and ``foreign`` are bitmasks of the features taken from ``row`` and from the baseline, respectively.
    """

    row: np.ndarray
    node: np.ndarray
    own: np.ndarray
    foreign: np.ndarray

    def take(self, chosen: np.ndarray | slice) -> "_Walks":
        return _Walks(*(column[chosen] for column in self))


def compute_feature_means(features: DataFrame) -> list[float]:
    """Return the mean of each feature, used as the default baseline.

    Means are clamped to the observed range so that rounding error cannot shift a constant feature.
    """
    means = features.selectExpr(
        *(
            f"least(greatest(avg({name}), min({name})), max({name}))"
            for name in FEATURES
        )
    )
    return [math.nan if mean is None else mean for mean in means.first()]


def explain_trees(
    features: DataFrame,
    ensemble: TreeEnsemble,
    keep_cols: Sequence[str],
    baseline: Sequence[float] | None = None,
) -> DataFrame:
    """Return ``keep_cols``, ``value``, ``contribution`` and both predictions per input row and ``feature``.

    An input row's contributions sum to ``prediction`` minus ``baseline_prediction``. The baseline defaults to
    :func:`compute_feature_means`, which scans ``features`` a second time. A row is dropped if any of its hybrid
    samples has no prediction, e.g. due to a malformed tree. Values and contributions below 1e-9 in magnitude
    are set to 0. No shuffle is needed, and the trees are broadcast in batches of bounded size.
    """
    baseline = np.array(
        compute_feature_means(features) if baseline is None else baseline, float
    )
    df = features.selectExpr(
        *keep_cols,
        f"{FEATURE_VECTOR} AS _values",
        f"array_repeat(0D, {_PREDICTION + 1}) AS _sums",
    )
    n_trees = 0
    for trees in ensemble.groups_of_trees():
        df = materialize(df) if n_trees else df
        df = df.withColumn(
            "_sums", _accumulate_shapley_values(features.sparkSession, trees, baseline)
        )
        n_trees += len(trees)

    def snap_to_zero(expr: str) -> str:
        return f"if(abs({expr}) < {EPSILON}, 0D, {expr})"

    means = sql.with_columns_once(
        df, _means=f"transform(_sums, total -> try_divide(total, {n_trees}))"
    )
    explode_expr = (
        f"posexplode({sql.array(map(sql.text, FEATURES))}) AS (_place, feature)"
    )
    return (
        means.where("forall(_means, mean -> mean IS NOT NULL)")
        .selectExpr(*keep_cols, "_values", "_means", explode_expr)
        .selectExpr(
            *keep_cols,
            "feature",
            f"{snap_to_zero('_values[_place]')} AS value",
            f"{snap_to_zero('_means[_place]')} AS contribution",
            f"_means[{_BASELINE}] AS baseline_prediction",
            f"_means[{_PREDICTION}] AS prediction",
        )
    )


def compute_tree_shapley_values(
    tree: Tree, rows: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    """Return each row's feature contributions, followed by the baseline prediction and the row's prediction.

    Some entries are NaN if a hybrid sample does not reach a leaf.
    """
    sums = np.zeros((_PREDICTION + 1, len(rows)))
    for (row, _, own, foreign), estimate in _iter_reachable_leaves(
        tree, rows, baseline
    ):
        n_own = np.bitwise_count(own)
        n_foreign = np.bitwise_count(foreign)
        gain = estimate * _SHAPLEY_WEIGHTS[n_own, n_foreign]
        loss = estimate * _SHAPLEY_WEIGHTS[n_foreign, n_own]
        for feature_masks, delta in ((own, gain), (foreign, -loss)):
            for feature in np.flatnonzero(
                np.bitwise_or.reduce(feature_masks) >> np.arange(len(FEATURES)) & 1
            ):
                walk_idx = np.flatnonzero(feature_masks >> feature & 1)
                np.add.at(sums[feature], row[walk_idx], delta[walk_idx])
        for output_idx, is_reached in (
            (_BASELINE, own == 0),
            (_PREDICTION, foreign == 0),
        ):
            sums[output_idx, row[is_reached]] = estimate[is_reached]
    return sums.T


def _accumulate_shapley_values(
    spark: SparkSession, trees: list[Tree], baseline: np.ndarray
) -> Column:
    broadcast_trees = spark.sparkContext.broadcast([tuple(tree) for tree in trees])

    def add_contributions(vectors: pa.Array, partial_sums: pa.Array) -> pa.Array:
        rows = to_rows(vectors, len(FEATURES))
        sums = to_rows(partial_sums, _PREDICTION + 1)
        sums = sum(
            (
                compute_tree_shapley_values(Tree(*tree), rows, baseline)
                for tree in broadcast_trees.value
            ),
            sums,
        )
        return to_lists(
            pa.array(sums.ravel(), from_pandas=True),
            np.full(len(rows), _PREDICTION + 1),
        )

    return arrow_udf(add_contributions, "array<double>")("_values", "_sums")


def _iter_reachable_leaves(
    tree: Tree, rows: np.ndarray, baseline: np.ndarray
) -> Iterator[tuple[_Walks, np.ndarray]]:
    """Yield completed walks and their leaf estimates in batches of bounded size."""
    root_walks = _Walks(
        np.arange(len(rows)),
        np.full(len(rows), tree.root),
        *np.zeros((2, len(rows)), np.int64),
    )
    stack = [(root_walks, 0)]
    while stack:
        walks, depth = stack.pop()
        # A depth greater than the node count indicates a cycle, so the walk ends without an estimate.
        is_done = (tree.feature[walks.node] < 0) | (depth > len(tree.feature))
        if is_done.any():
            yield walks.take(is_done), tree.estimate[walks.node[is_done]]
        next_walks = _advance_walks(tree, walks.take(~is_done), rows, baseline)
        offsets = range(0, len(next_walks.row), WALKS_AT_ONCE)
        stack += [
            (next_walks.take(slice(offset, offset + WALKS_AT_ONCE)), depth + 1)
            for offset in offsets
        ]


def _advance_walks(
    tree: Tree, walks: _Walks, rows: np.ndarray, baseline: np.ndarray
) -> _Walks:
    """Advance each walk one level, forking where the row and the baseline diverge on an unassigned feature."""
    row, node, own, foreign = walks
    feature = tree.feature[node]
    row_child = tree.child(node, rows[row, feature])
    baseline_child = tree.child(node, baseline[feature])
    bit = 1 << feature
    is_fork = (row_child != baseline_child) & ((own | foreign) & bit == 0)
    advanced = _Walks(
        row,
        np.where(foreign & bit, baseline_child, row_child),
        own | bit * is_fork,
        foreign,
    )
    forked = _Walks(row, baseline_child, own, foreign | bit).take(is_fork)
    return _Walks(*map(np.append, advanced, forked))
