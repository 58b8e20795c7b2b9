"""Vector index segment: a few thousand vectors and their projection forest, stored and searched as a unit."""

import io
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np

from crystal_screen.kernels.ragged import enumerate_items, lengths_to_offsets
from crystal_screen.llm.projection_forest import Forest

# Sentinel minimum score for a query with too few neighbours so far. Lower than any cosine similarity.
NO_MIN_SCORE = -2.0
_ROUNDING_TOLERANCE = 1e-12


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their norms. Scaling by a power of two is exact and avoids overflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.einsum("pd,pd->p", vectors, vectors))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors, norms = rescale_vectors(vectors)
    return vectors / norms[:, None]


def cosine_to_squared_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to the squared distance between unit vectors, clamped to stay positive."""
    return np.maximum(2 - 2 * cosine, _ROUNDING_TOLERANCE)


def compute_search_bound(search_factor: float, floor: float) -> float:
    """Return the distance bound of a search, given ``floor``, the minimum score that can enter the result."""
    return (
        math.inf
        if floor == NO_MIN_SCORE
        else float(
            search_factor * cosine_to_squared_distance(floor) + _ROUNDING_TOLERANCE
        )
    )


@dataclass
class Segment:
    """Deduplicated ``vectors`` and the ``leaves`` containing each. Vector v maps to ``n_ids[v]`` of the ``ids``."""

    vectors: np.ndarray
    n_ids: np.ndarray
    ids: np.ndarray
    leaves: np.ndarray
    forest: Forest

    @classmethod
    def grow(
        cls,
        vectors: np.ndarray,
        n_ids: np.ndarray,
        ids: np.ndarray,
        n_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> "Segment":
        points = unit(vectors)
        forest = Forest.grow(
            points, n_trees, ((len(points) - 1) // leaf_size).bit_length(), rng
        )
        return cls(vectors, n_ids, ids, forest.leaves_of(points), forest)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Segment":
        with np.load(io.BytesIO(data)) as arrays:
            forest = Forest(arrays["directions"], arrays["cuts"])
            return cls(
                arrays["vectors"],
                arrays["n_ids"],
                arrays["ids"],
                arrays["leaves"].astype(np.int64),
                forest,
            )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        leaves = self.leaves.astype(np.min_scalar_type(self.forest.n_leaves))
        forest_arrays = {
            "directions": self.forest.directions,
            "cuts": self.forest.cuts,
            "leaves": leaves,
        }
        np.savez(
            buffer,
            vectors=self.vectors,
            n_ids=self.n_ids,
            ids=self.ids,
            **forest_arrays
        )
        return buffer.getvalue()

    def search(
        self,
        query: np.ndarray,
        exclude_id: int | None,
        k: int,
        search_factor: float,
        floor: float,
    ) -> "Ranking":
        """Pop leaves from the shared queue and rerank their vectors until the next leaf exceeds the search bound.

        Each better neighbour raises the minimum score and tightens the bound. The candidate count is not capped.
        """
        ranking = Ranking(self, query, exclude_id, k, floor)
        is_unvisited = np.ones(len(self.vectors), bool)
        queue = self.forest.nearest_leaves(
            ranking.direction, compute_search_bound(search_factor, floor)
        )
        batch_size = len(self.forest.cuts)
        leaf_members = self._members
        while True:
            bound = compute_search_bound(search_factor, ranking.floor)
            leaves = []
            for distance, leaf in islice(queue, batch_size):
                if distance > bound:
                    break
                leaves.append(leaf_members[leaf])
            is_candidate = np.zeros_like(is_unvisited)
            is_candidate[np.concatenate([np.empty(0, np.int64), *leaves])] = True
            ranking.add(np.flatnonzero(is_candidate & is_unvisited))
            if len(leaves) < batch_size:
                return ranking
            is_unvisited &= ~is_candidate
            batch_size *= 2

    def scan(self, query: np.ndarray, exclude_id: int | None, k: int) -> "Ranking":
        """Rank all vectors by brute force, as ground truth for evaluating the approximate search."""
        ranking = Ranking(self, query, exclude_id, k, NO_MIN_SCORE)
        ranking.add(np.arange(len(self.vectors)))
        return ranking

    def cosines(
        self, entries: np.ndarray, query: np.ndarray, query_norm: float
    ) -> np.ndarray:
        vectors, norms = rescale_vectors(self.vectors[entries])
        return np.einsum("pd,d->p", vectors, query) / (norms * query_norm)

    def contenders(
        self, entries: np.ndarray, unit_query: np.ndarray, top_n: int, floor: float
    ) -> np.ndarray:
        """Return the entries that may score at least ``floor`` and be among the ``top_n`` nearest to ``unit_query``.

        Single precision is sufficient for this prefilter. It rounds both vectors and each step of the dot
        product, and ``error_bound`` is twice the worst-case total error, so there are no false negatives.
        """
        approx_scores = self._directions.take(entries, axis=0) @ unit_query.astype(
            np.float32
        )
        error_bound = (len(unit_query) + 2) * float(np.finfo(np.float32).eps)
        meets_threshold = approx_scores >= floor - error_bound
        entries = entries[meets_threshold]
        approx_scores = approx_scores[meets_threshold]
        if len(entries) <= top_n:
            return entries
        return entries[
            approx_scores
            >= np.partition(approx_scores, -top_n)[-top_n] - 2 * error_bound
        ]

    def ids_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(positions, ids)``: all ids of the given vectors, with each vector's position in ``entries``."""
        positions, id_offsets = enumerate_items(self.n_ids[entries])
        return positions, self.ids[self._first_ids[entries[positions]] + id_offsets]

    @cached_property
    def _directions(self) -> np.ndarray:
        return unit(self.vectors).astype(np.float32)

    @cached_property
    def _first_ids(self) -> np.ndarray:
        return lengths_to_offsets(self.n_ids)

    @cached_property
    def _members(self) -> list[np.ndarray]:
        """The vector indices in each leaf, across all trees."""
        n_trees = len(self.forest.cuts)
        leaves = (self.leaves + self.forest.n_leaves * np.arange(n_trees)).ravel()
        sizes = np.bincount(leaves, minlength=self.forest.cuts.size)
        return np.split(
            np.argsort(leaves, kind="stable") // n_trees, sizes.cumsum()[:-1]
        )


class Ranking:
    """The running top-k ``ids`` for one query, with their ``scores`` and segment indices (``entries``)."""

    def __init__(
        self,
        segment: Segment,
        query: np.ndarray,
        exclude_id: int | None,
        k: int,
        floor: float,
    ):
        (self._query,), (self._length,) = rescale_vectors(query[None])
        self._segment = segment
        self._own_id = exclude_id
        self._k = k
        self.direction = self._query / self._length
        self.floor, self.n_candidates = floor, 0
        self.entries = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def add(self, entries: np.ndarray) -> None:
        self.n_candidates += len(entries)
        # k + 1 vectors are enough, since at most one of them maps only to the query's own id.
        entries = self._segment.contenders(
            entries, self.direction, self._k + 1, self.floor
        )
        if not len(entries):
            return
        scores = self._segment.cosines(entries, self._query, self._length)
        meets_threshold = scores >= self.floor
        positions, ids = self._segment.ids_of(entries[meets_threshold])
        is_not_self = ids != self._own_id
        positions = positions[is_not_self]
        ids = np.append(self.ids, ids[is_not_self])
        entries = np.append(self.entries, entries[meets_threshold][positions])
        scores = np.append(self.scores, scores[meets_threshold][positions])
        top_k = np.lexsort((ids, -scores))[: self._k]
        self.entries, self.ids, self.scores = entries[top_k], ids[top_k], scores[top_k]
        if len(top_k) == self._k:
            self.floor = self.scores[-1]
