"""Test the vector index against brute-force nearest neighbor search. All vectors are synthetic."""

import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from crystal_screen.llm import queries, vector_index
from crystal_screen.llm.projection_forest import Forest
from crystal_screen.llm.vector_index import (
    IndexSettings,
    VectorIndex,
    build_vector_index,
)
from crystal_screen.llm.vector_segment import NO_MIN_SCORE, Segment, rescale_vectors
from tests.llm import brute_force
from tests.support import assert_rows_equal, collect_records

SCHEMA = "vec_id bigint, embedding array<double>"


def make_embeddings_df(spark, matrix):
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(matrix)), "embedding": list(matrix)})
    ).repartition(3)


def to_ranked_rows(neighbors):
    return [
        (query_id, rank, *hit)
        for query_id, hits in neighbors.items()
        for rank, hit in enumerate(hits, 1)
    ]


def recall(result, neighbors):
    true_pairs = {
        (query_id, vec_id) for query_id, _, vec_id, _ in to_ranked_rows(neighbors)
    }
    return len(true_pairs & {(row.query_id, row.vec_id) for row in result}) / len(
        true_pairs
    )


@pytest.mark.parametrize("dimension", [2, 16])
def test_nearest_leaves_yields_all_leaves_sorted_by_detour(dimension):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((256, dimension))
    forest = Forest.grow(points, 3, 4, rng)
    assert (np.bincount(forest.leaves_of(points).ravel()) == 3 * 16).all()

    detours, leaves = zip(*forest.nearest_leaves(points[0]))
    assert sorted(leaves) == list(range(48)) and list(detours) == sorted(detours)
    assert list(leaves[:3]) == (forest.leaves_of(points)[0] + [0, 16, 32]).tolist()
    detours_by_tree = np.array(detours)[np.argsort(leaves)].reshape(3, 16)
    same_leaf_in_each_tree = np.arange(16)[:, None].repeat(3, axis=1)
    assert forest.detours(points[[0] * 16], same_leaf_in_each_tree) == pytest.approx(
        detours_by_tree.min(axis=0)
    )


@pytest.mark.parametrize("limit", [0, 0.05, 1])
def test_nearest_leaves_with_limit_yields_prefix_of_full_result(limit):
    rng = np.random.default_rng(0)
    forest = Forest.grow(rng.standard_normal((256, 8)), 3, 5, rng)
    point = rng.standard_normal(8)
    expected = [
        (detour, leaf)
        for detour, leaf in forest.nearest_leaves(point)
        if detour <= limit
    ]
    assert list(forest.nearest_leaves(point, limit)) == expected


def make_segment(matrix):
    return Segment.grow(
        matrix,
        np.ones(len(matrix), np.int64),
        np.arange(len(matrix)),
        3,
        16,
        np.random.default_rng(0),
    )


def test_few_candidates_are_scored_in_double_precision(monkeypatch):
    matrix = np.random.default_rng(4).standard_normal((2000, 32))
    segment = make_segment(matrix)
    scored_entries = []
    original_cosines = Segment.cosines

    def spy_cosines(segment, entries, *query_args):
        scored_entries.extend(entries)
        return original_cosines(segment, entries, *query_args)

    monkeypatch.setattr(Segment, "cosines", spy_cosines)
    assert segment.search(matrix[0], 0, 5, math.inf, NO_MIN_SCORE).n_candidates == 2000
    assert len(scored_entries) < 50


@pytest.mark.parametrize("dimension", [1, 3, 700])
@pytest.mark.parametrize("noise", [0, 1e-6, 1e-3, 1])
def test_scores_too_close_for_single_precision_are_ranked_exactly(dimension, noise):
    rng = np.random.default_rng(5)
    ids = np.arange(300)
    matrix = rng.standard_normal(dimension) + noise * rng.standard_normal(
        (300, dimension)
    )
    matrix *= 10.0 ** rng.integers(-200, 200, (300, 1))
    segment = make_segment(matrix)
    for query_id, (query, norm) in enumerate(zip(*rescale_vectors(matrix[:10]))):
        scores = segment.cosines(ids, query, norm)
        top_ids = [i for i in np.lexsort((ids, -scores)) if i != query_id][:5]
        for min_score in (NO_MIN_SCORE, scores[top_ids[-1]]):
            result = segment.search(matrix[query_id], query_id, 5, math.inf, min_score)
            assert (result.ids.tolist(), result.scores.tolist()) == (
                top_ids,
                scores[top_ids].tolist(),
            )


def test_deduplicates_by_id_and_by_vector_with_one_shuffle_each(spark):
    dupes = [(i, [1.0, -0.0 if i % 2 else 0.0]) for i in range(9, 2, -1)]
    rows = [
        *dupes,
        *dupes,
        (1, [2.0, 2.0]),
        (1, [3.0, 0.0]),
        (2, None),
        (0, [1.0, None]),
        (None, [1.0, 0.0]),
    ]
    entries_df = vector_index._entries(
        vector_index._select_valid_vectors(spark.createDataFrame(rows, SCHEMA), 2), 3
    )
    plan = entries_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and re.search(
        "WindowGroupLimit .* Partial", plan
    )
    assert sorted(map(tuple, entries_df.collect())) == [
        ([1.0, 0.0], [3, 4, 5]),
        ([2.0, 2.0], [1]),
    ]


def test_recall_and_ranking_on_sample_embeddings(spark, sample):
    rows = pq.read_table(sample / "embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    exact = brute_force.nearest_neighbors(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], len(vectors)
    )
    result = collect_records(queries.find_nearest_embeddings(spark, str(sample)))
    assert (
        recall(result, {query_id: hits[:5] for query_id, hits in exact.items()}) >= 0.9
    )
    returned = {(row.query_id, row.vec_id) for row in result}
    expected = {
        query_id: [hit for hit in hits if (query_id, hit[0]) in returned]
        for query_id, hits in exact.items()
    }
    assert_rows_equal([row[:4] for row in result], to_ranked_rows(expected), 1e-14)
    assert len(result) == 5 * len(exact)


def test_measured_recall_matches_brute_force(spark, tmp_path):
    matrix = np.random.default_rng(2).standard_normal((600, 24))
    vectors_df = make_embeddings_df(spark, matrix)
    index = build_vector_index(
        vectors_df,
        str(tmp_path),
        IndexSettings(recall=0.3, n_trees=2, segment_size=100),
    )
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = index.search(queries_df)
    neighbors = brute_force.nearest_neighbors(
        dict(enumerate(matrix.tolist())), range(0, 600, 10), index.k
    )
    assert (
        index.recall_of(queries_df, result_df)
        == recall(collect_records(result_df), neighbors)
        < 0.9
    )


@pytest.mark.parametrize(("noise", "most_candidates"), [(0.2, 0.1), (100, 0.8)])
def test_recall_holds_with_and_without_clusters(
    spark, tmp_path, noise, most_candidates
):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((300, 32)).repeat(
        20, axis=0
    ) + noise * rng.standard_normal((6000, 32))
    vectors_df = make_embeddings_df(spark, matrix)
    build_vector_index(
        vectors_df, str(tmp_path), IndexSettings(segment_size=800, leaf_size=16)
    )
    result = collect_records(
        VectorIndex(spark, str(tmp_path)).search(vectors_df.filter("vec_id % 20 = 0"))
    )
    assert (
        recall(
            result,
            brute_force.nearest_neighbors(dict(enumerate(matrix)), range(0, 6000, 20)),
        )
        >= 0.93
    )
    assert np.mean([row.n_candidates for row in result]) < most_candidates * len(matrix)


def test_oversized_cells_and_duplicate_vectors_drop_no_neighbors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_index, "MAX_CROWN_DEPTH", 1)
    matrix = np.random.default_rng(2).standard_normal((900, 3))
    matrix[::3] = matrix[1]
    vectors_df = make_embeddings_df(spark, matrix)
    index = build_vector_index(
        vectors_df,
        str(tmp_path),
        IndexSettings(segment_size=50, leaf_size=4, n_trees=2),
    )
    sizes = [segment.n_vectors for segment in index.segments.collect()]
    assert sum(sizes) == 600 and max(sizes) < 150
    index.cell_reach = index.leaf_reach = math.inf
    expected = to_ranked_rows(
        brute_force.nearest_neighbors(dict(enumerate(matrix)), range(0, 900, 5))
    )
    assert_rows_equal(
        index.search(vectors_df.filter("vec_id % 5 = 0")).drop("n_candidates"), expected
    )


def test_query_blocks_are_bounded_by_index_size_and_preserve_results(
    spark, tmp_path, monkeypatch
):
    vectors_df = make_embeddings_df(
        spark, np.random.default_rng(3).standard_normal((800, 16))
    )
    index = build_vector_index(
        vectors_df, str(tmp_path), IndexSettings(segment_size=50)
    )
    predicate = "vec_id % 5 = 0"
    expected = collect_records(index.search(vectors_df.filter(predicate)))
    sizes = []
    original = index._search_segments

    def spy_search_segments(visits, skip_own_id):
        sizes.append(visits.count())
        return original(visits, skip_own_id)

    monkeypatch.setattr(vector_index, "MIN_VISITS_PER_BLOCK", 1)
    monkeypatch.setattr(index, "_search_segments", spy_search_segments)
    assert_rows_equal(index.search(vectors_df.filter(predicate)), expected)
    assert sum(sizes) > 2 * 800 and max(sizes) < 1.3 * 800


def test_handles_invalid_and_edge_case_vectors(spark, tmp_path):
    valid = {
        1: [1.0, 0.0],
        2: [2.0, 0.0],
        3: [3e200, 4e200],
        4: [-1e-300, 0.0],
        5: [0.0, 1.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 100_000,
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 10),
        (None, [1.0, 1.0]),
        (1, [1.0, 0.0]),
        (5, [7.0, 7.0]),
    ]
    conflicting_columns = {
        name: lit("x")
        for name in ("rank", "score", "cell", "ids", "size", "query_id", "a.b")
    }
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    expected = to_ranked_rows(
        brute_force.nearest_neighbors(valid | {3: [3, 4], 4: [-1, 0]}, valid)
    )
    index = build_vector_index(vectors_df, str(tmp_path))
    assert_rows_equal(index.search(vectors_df).drop("n_candidates"), expected)
    external_result_df = index.search(
        spark.createDataFrame([(2, [5.0, 0.0])], SCHEMA), skip_own_id=False
    )
    assert [row.vec_id for row in external_result_df.orderBy("rank").collect()] == [
        1,
        2,
        3,
        5,
        4,
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_returns_no_rows_without_other_vectors(spark, tmp_path, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert (
        build_vector_index(vectors_df, str(tmp_path)).search(vectors_df).collect() == []
    )
