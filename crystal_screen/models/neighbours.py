"""k-nearest labelled neighbours in standardised feature space, without an all-pairs comparison.

Feature space is partitioned into similarly sized regions around k-means centroids. Each query first
searches its home region to get an upper bound on its neighbour distances, then probes the nearest few
other regions within that bound. The cost per query therefore does not grow with the number of labelled
examples. Only the centroids are broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, xxhash64

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import round_for_ranking
from crystal_screen.kernels.ragged import to_lists, to_rows
from crystal_screen.models.moments import measure
from crystal_screen.operators.features import FEATURES
from crystal_screen.operators.ordering import top_per_group
from crystal_screen.operators.skew import salted_cogroup
from crystal_screen.storage import materialize

REGION_SIZE = 2000
MAX_REGIONS = 16_384
DEFAULT_PROBES = 8

_SAMPLES_PER_REGION = 16
_MAX_MATRIX_ENTRIES = 2**19
# Allows for rounding error in squared distances computed from dot products.
_DISTANCE_TOLERANCE = 1e-7
_NEIGHBOUR_SCHEMA = (
    "structure_id bigint, neighbour_id bigint, distance double, label double"
)


def find_labelled_neighbours(
    features: DataFrame,
    k: int = 5,
    region_size: int = REGION_SIZE,
    n_probes: int | None = DEFAULT_PROBES,
) -> DataFrame:
    """Return ``k`` labelled neighbours and their ``rank`` for each row with a null ``label``.

    The search is limited to the ``n_probes`` nearest regions. Pass None for an exact search.
    """
    rows = materialize(features)
    if not (moments := measure(rows.filter("label IS NOT NULL"), FEATURES)):
        return _select_k_nearest(
            rows.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA), k
        )
    points = rows.selectExpr(
        "structure_id", "label", f"{sql.array(moments.standardised(FEATURES))} AS point"
    )
    # Among examples with identical coordinates, only the k smallest ids can ever be selected.
    examples = top_per_group(
        points.filter("label IS NOT NULL"), ["point"], ["structure_id"], k
    )
    n_regions = min(moments.n // region_size + 1, MAX_REGIONS)
    centroids = rows.sparkSession.sparkContext.broadcast(
        _fit_centroids(examples, n_regions)
    )

    search_points = points.filter("label IS NULL").union(examples.drop("rank"))
    assigned = materialize(
        search_points.withColumn("region", _build_home_region_column(centroids))
    )
    examples = assigned.filter("label IS NOT NULL")
    queries = assigned.filter("label IS NULL")
    chunk_size = 4 * region_size

    home_matches = _search_regions(
        sql.add(queries, bound="double('inf')"), examples, k, chunk_size
    )
    home_matches = materialize(_select_k_nearest(home_matches, k))
    bounds = home_matches.filter(col("rank") == k).selectExpr(
        "structure_id", "distance AS bound"
    )
    bounded_queries = queries.join(bounds, "structure_id", "left").fillna(
        {"bound": float("inf")}
    )
    probes = bounded_queries.withColumn(
        "region", explode(_build_probe_regions_column(centroids, n_probes))
    )
    return _select_k_nearest(
        home_matches.drop("rank").union(
            _search_regions(probes, examples, k, chunk_size)
        ),
        k,
    )


def _select_k_nearest(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        matches,
        ["structure_id"],
        [expr(round_for_ranking("distance")), "neighbour_id"],
        k,
    )


def _fit_centroids(examples: DataFrame, n_centroids: int) -> np.ndarray:
    """Run a few k-means iterations on a bounded sample."""
    sample = examples.select("point").distinct().orderBy(xxhash64("point"))
    points = _matrix(
        sample.limit(n_centroids * _SAMPLES_PER_REGION)
        .toArrow()["point"]
        .combine_chunks()
    )
    centroids = points[:n_centroids]
    for _ in range(3):
        _, region, sizes = np.unique(
            _find_nearest_centroids(points, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = np.column_stack(
            [np.bincount(region, column) / sizes for column in points.T]
        )
    return centroids


def _build_home_region_column(centroids: Broadcast) -> Column:
    def assign_home_region(points: pa.Array) -> pa.Array:
        return pa.array(_find_nearest_centroids(_matrix(points), centroids.value))

    return arrow_udf(assign_home_region, "bigint")("point")


def _build_probe_regions_column(centroids: Broadcast, n_probes: int | None) -> Column:
    """Build an array column of the additional regions to probe for each query.

    A region lies entirely beyond the bisecting plane between its centroid and the home centroid,
    so it can be pruned if the distance to that plane exceeds the query's ``bound``.
    """

    def find_probe_regions(
        points: pa.Array, home_regions: pa.Array, bounds: pa.Array
    ) -> pa.Array:
        home = home_regions.to_numpy()
        bound = bounds.to_numpy()
        regions = []
        counts = []
        for chunk, sq_dists in _iter_squared_distances(
            _matrix(points), centroids.value
        ):
            rows = np.arange(len(sq_dists))
            ((_, centroid_sq_dists),) = _iter_squared_distances(
                centroids.value[home[chunk]], centroids.value
            )
            margin = sq_dists - sq_dists[rows, home[chunk], None]
            probe_mask = (
                margin
                <= 2
                * np.sqrt(np.abs(centroid_sq_dists) + _DISTANCE_TOLERANCE)
                * bound[chunk, None]
                + _DISTANCE_TOLERANCE
            )
            probe_mask[rows, home[chunk]] = False
            if n_probes and n_probes < len(centroids.value):
                # A query with fewer than k neighbours so far must probe every region.
                is_near = (
                    sq_dists
                    <= np.partition(sq_dists, n_probes - 1)[:, n_probes - 1, None]
                )
                probe_mask &= is_near | np.isinf(bound[chunk, None])
            regions.append(probe_mask.nonzero()[1])
            counts.append(probe_mask.sum(axis=1))
        return to_lists(pa.array(np.concatenate(regions)), np.concatenate(counts))

    return arrow_udf(find_probe_regions, "array<bigint>")("point", "region", "bound")


def _search_regions(
    queries: DataFrame, examples: DataFrame, k: int, chunk_size: int
) -> DataFrame:
    """Return at least the ``k`` nearest examples in each query's region, limited to its ``bound``."""

    def search_region(query_table: pa.Table, example_table: pa.Table) -> pa.Table:
        origins, targets = (
            _matrix(table["point"].combine_chunks())
            for table in (query_table, example_table)
        )
        sq_bounds = query_table["bound"].to_numpy() ** 2
        pairs = [np.empty((0, 2), int)]
        for chunk, sq_dists in _iter_squared_distances(origins, targets):
            if len(targets) > k and np.isinf(sq_bounds[chunk]).any():
                sq_bounds[chunk] = np.minimum(
                    sq_bounds[chunk], np.partition(sq_dists, k - 1)[:, k - 1]
                )
            pairs.append(
                np.argwhere(sq_dists <= sq_bounds[chunk, None] + _DISTANCE_TOLERANCE)
                + [chunk.start, 0]
            )
        query_idx, example_idx = np.concatenate(pairs).T
        return pa.table(
            {
                "structure_id": query_table["structure_id"].take(query_idx),
                "neighbour_id": example_table["structure_id"].take(example_idx),
                "distance": np.linalg.norm(
                    origins[query_idx] - targets[example_idx], axis=1
                ),
                "label": example_table["label"].take(example_idx),
            }
        )

    return salted_cogroup(queries, examples, "region", chunk_size).applyInArrow(
        search_region, _NEIGHBOUR_SCHEMA
    )


def _matrix(points: pa.Array) -> np.ndarray:
    return to_rows(points, len(FEATURES))


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            sq_dists.argmin(axis=1)
            for _, sq_dists in _iter_squared_distances(points, centroids)
        ]
    )


def _iter_squared_distances(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the squared distance matrix in row chunks of bounded size."""
    chunk_size = max(_MAX_MATRIX_ENTRIES // max(len(targets), 1), 1)
    right = np.column_stack(
        [-2 * targets, (targets**2).sum(axis=1), np.ones(len(targets))]
    )
    left = np.column_stack([points, np.ones(len(points)), (points**2).sum(axis=1)])
    for start in range(0, len(points), chunk_size):
        yield slice(start, start + chunk_size), left[
            start : start + chunk_size
        ] @ right.T
