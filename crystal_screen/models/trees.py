"""Ensembles of regression trees, stored as one row per node."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, expr

from crystal_screen.functions import sql
from crystal_screen.kernels.ragged import to_lists, to_rows
from crystal_screen.operators.features import FEATURE_VECTOR, FEATURES
from crystal_screen.storage import materialize

LEAF = "leaf"
# About 50 MB once broadcast.
MAX_BROADCAST_NODES = 1_000_000


class Tree(NamedTuple):
    """Tree nodes as parallel arrays. The last node is a sentinel leaf with a NaN estimate, for invalid paths."""

    root: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    estimate: np.ndarray

    def child(self, node: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Return the child index for each split node and feature value, or -1 if the value is NaN."""
        return np.where(
            np.isnan(value),
            -1,
            np.where(value <= self.threshold[node], self.left[node], self.right[node]),
        )


@dataclass(frozen=True)
class TreeEnsemble:
    """Predicts the mean of its trees' estimates, with their standard deviation as ``spread``.

    An ensemble of more than ``max_nodes`` nodes is applied in several passes over the data, each
    with as many whole trees as fit within that limit.
    """

    nodes: DataFrame
    max_nodes: int = MAX_BROADCAST_NODES

    def predict(self, features: DataFrame) -> DataFrame:
        scored = sql.add(features, _estimates="cast(array() AS array<double>)")
        for pass_no, trees in enumerate(self.groups_of_trees()):
            scored = materialize(scored) if pass_no else scored
            scored = scored.withColumn(
                "_estimates", concat("_estimates", self._walk(trees))
            )

        mean = f"try_divide({sql.total('_estimates', 'e', 'e')}, size(_estimates))"
        sum_of_squares = sql.total("_estimates", "e", "(e - mean) * (e - mean)")
        result = sql.struct(
            prediction="mean",
            spread=f"sqrt(try_divide({sum_of_squares}, size(_estimates)))",
        )
        summary = sql.let("mean", f"if(featurized, {mean}, NULL)", result)
        return sql.expand_struct_once(scored, expr(summary)).drop("_estimates")

    def groups_of_trees(self) -> Iterator[list[Tree]]:
        """Yield all trees in batches of at most ``max_nodes`` nodes. Always yields at least one batch."""
        remaining = self.nodes
        while (
            len(nodes := remaining.limit(self.max_nodes + 1).toArrow()) > self.max_nodes
        ):
            cutoff_tree_no = (
                remaining.orderBy("tree_no").offset(self.max_nodes).first().tree_no
            )
            batch_nodes = remaining.where(col("tree_no") < cutoff_tree_no).toArrow()
            if not len(batch_nodes):
                raise ValueError(
                    f"Tree {cutoff_tree_no} has more than {self.max_nodes} nodes."
                )
            yield _index_trees(batch_nodes)
            remaining = remaining.where(col("tree_no") >= cutoff_tree_no)
        yield _index_trees(nodes)

    def _walk(self, trees: list[Tree]) -> Column:
        broadcast_trees = self.nodes.sparkSession.sparkContext.broadcast(
            [tuple(tree) for tree in trees]
        )

        def predict_per_tree(vectors: pa.Array) -> pa.Array:
            rows = to_rows(vectors, len(FEATURES))
            by_tree = np.array(
                [_predict_tree(Tree(*tree), rows) for tree in broadcast_trees.value]
            )
            by_row = pa.array(by_tree.T.ravel(), from_pandas=True)
            return to_lists(by_row, np.full(len(rows), len(by_tree)))

        return arrow_udf(predict_per_tree, "array<double>")(expr(FEATURE_VECTOR))


def _index_trees(nodes: pa.Table) -> list[Tree]:
    trees = []
    for _, tree in nodes.to_pandas().groupby("tree_no"):
        get_node_indices = pd.Index(tree.node_no).get_indexer
        trees.append(
            Tree(
                root=get_node_indices([0])[0],
                feature=np.append(pd.Index(FEATURES).get_indexer(tree.feature), -1),
                threshold=np.append(tree.threshold, np.nan),
                left=np.append(get_node_indices(tree.left_no), -1),
                right=np.append(get_node_indices(tree.right_no), -1),
                estimate=np.append(tree.estimate.where(tree.feature == LEAF), np.nan),
            )
        )
    return trees


def _predict_tree(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """Predict all rows in one vectorised traversal. Rows that do not reach a leaf get NaN."""
    node = np.full(len(rows), tree.root)
    active_idx = np.arange(len(rows))
    for step in range(1, len(tree.feature) + 1):
        active_idx = active_idx[tree.feature[node[active_idx]] >= 0]
        if not len(active_idx):
            break
        # Brent's cycle detection: revisiting the node saved at the last power-of-two step indicates a cycle.
        if step.bit_count() == 1:
            saved_node = node.copy()
        current_node = node[active_idx]
        child = tree.child(current_node, rows[active_idx, tree.feature[current_node]])
        node[active_idx] = np.where(child == saved_node[active_idx], -1, child)
    return tree.estimate[node]
