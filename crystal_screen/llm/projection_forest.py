"""Random projection trees (Dasgupta and Freund, STOC 2008) with best-first search across a forest.

Each tree level has a random direction, and each node splits its points at their median projection onto it.
The *cost* of a leaf for a point (see :meth:`Forest.detours`) is the sum of the point's squared distances to the
splitting hyperplanes it must cross to reach that leaf. The point's own leaf has zero cost, and lower-cost leaves
are more likely to contain its nearest neighbours.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from crystal_screen.kernels.ragged import lengths_to_offsets


@dataclass
class Forest:
    """A forest of random projection trees.

    ``directions`` is indexed by tree and level, and ``cuts`` (the split thresholds) by tree and node.
    Node n has children 2n and 2n + 1.
    """

    directions: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, depth: int, rng: np.random.Generator
    ) -> "Forest":
        directions = np.stack(
            [
                _random_orthogonal_directions(depth, points.shape[1], rng)
                for _ in range(n_trees)
            ]
        )
        forest = cls(directions, np.zeros((n_trees, 2**depth)))
        for thresholds, projections in zip(
            forest.cuts, forest.project(points).transpose(1, 2, 0)
        ):
            node = np.ones(len(points), np.int64)
            for level, values in enumerate(projections):
                thresholds[2**level : 2 ** (level + 1)] = _group_medians(
                    values, node - 2**level, 2**level
                )
                node = 2 * node + (values > thresholds[node])
        return forest

    @property
    def n_leaves(self) -> int:
        """The number of leaves per tree."""
        return self.cuts.shape[1]

    def project(self, points: np.ndarray) -> np.ndarray:
        """Project points onto the split directions, returning an array indexed by point, tree and level."""
        return np.einsum("pd,tld->ptl", points, self.directions)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf assignments, indexed by point and tree."""
        node = np.ones((len(points), len(self.cuts)), np.int64)
        trees = np.arange(len(self.cuts))
        for values in self.project(points).transpose(2, 0, 1):
            node = 2 * node + (values > self.cuts[trees, node])
        return node - self.n_leaves

    def detours(self, points: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return each point's minimum cost over its row of ``leaves``, which holds one leaf per tree."""
        node = leaves + self.n_leaves
        trees = np.arange(len(self.cuts))
        costs = np.zeros(leaves.shape)
        for values in self.project(points).transpose(2, 0, 1)[::-1]:
            node, side = np.divmod(node, 2)
            margin = values - self.cuts[trees, node]
            costs += np.where((margin > 0) == side, 0, margin**2)
        return costs.min(axis=1)

    def nearest_leaves(
        self, point: np.ndarray, max_cost: float = math.inf
    ) -> Iterator[tuple[float, int]]:
        """Yield the cost and forest-wide index of every leaf within ``max_cost``, in ascending order of cost.

        All trees share one priority queue of unexplored branches, so trees with splits close to the
        point are searched more extensively than the others.
        """
        (projections,), n_leaves = self.project(point[None]).tolist(), self.n_leaves
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        thresholds_by_tree = self._cut_lists
        while queue:
            cost, tree, node = heapq.heappop(queue)
            thresholds = thresholds_by_tree[tree]
            for value in projections[tree][node.bit_length() - 1 :]:
                margin = value - thresholds[node]
                node = 2 * node + 1 if margin > 0.0 else 2 * node
                if (sibling_cost := cost + margin * margin) <= max_cost:
                    heapq.heappush(queue, (sibling_cost, tree, node ^ 1))
            yield cost, (tree - 1) * n_leaves + node

    @cached_property
    def _cut_lists(self) -> list[list[float]]:
        return self.cuts.tolist()


def _random_orthogonal_directions(
    count: int, dimension: int, rng: np.random.Generator
) -> np.ndarray:
    """Generate random unit vectors that are mutually orthogonal within each block of up to ``dimension`` vectors."""
    block_sizes = [
        min(dimension, count - start) for start in range(0, count, dimension)
    ]
    orthonormal_blocks = (
        np.linalg.qr(rng.standard_normal((dimension, size))).Q.T for size in block_sizes
    )
    return np.concatenate([np.empty((0, dimension)), *orthonormal_blocks])


def _group_medians(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return each group's median, computed as the midpoint between its lower and upper halves."""
    if not len(values):
        return np.zeros(n_groups)
    order = np.argsort(values)
    sorted_values = values[order[np.argsort(group_ids[order], kind="stable")]]
    offsets = lengths_to_offsets(np.bincount(group_ids, minlength=n_groups))
    upper_idx = (offsets[:-1] + offsets[1:]) // 2
    lower_idx = np.maximum(upper_idx - 1, offsets[:-1])
    return (
        sorted_values.take(lower_idx, mode="clip")
        + sorted_values.take(upper_idx, mode="clip")
    ) / 2
