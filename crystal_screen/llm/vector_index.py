"""Approximate nearest neighbor search by cosine similarity, using a random projection forest.

The trees share their top levels, a coarse quantizer (``crown``) that is fitted on a sample and partitions the
space into cells. Each cell has its own forest over its vectors, stored as one segment file. Oversized cells
are split into several segments, all of which are searched. Queries are routed to the segments, so searching
never shuffles the index.

A query first probes its home cell. The results bound the distance to any better neighbors, which determines
the other cells to probe. Within a cell, leaves are taken from a priority queue shared by all trees, and
their vectors are reranked exactly. Each probe copies its query, so large query sets are processed in blocks
whose copies take about as much space as the index itself.

The search radius (``reach``) is tuned empirically. A sample of indexed vectors is searched by brute force, and
the radius is set to achieve the target recall on their true neighbors. Clustered vectors need only a small
radius. For unstructured vectors the search approaches a full scan, but still meets the recall target.
"""

import copy
import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, collect_list, desc, sort_array

from crystal_screen.functions import sql
from crystal_screen.kernels.ragged import list_lengths, to_rows
from crystal_screen.llm.corpus import share
from crystal_screen.llm.projection_forest import Forest
from crystal_screen.llm.vector_segment import (
    NO_MIN_SCORE,
    Ranking,
    Segment,
    compute_search_bound,
    cosine_to_squared_distance,
    unit,
)
from crystal_screen.operators.ordering import top_per_group
from crystal_screen.operators.skew import join_summary
from crystal_screen.sources.commits import OutputFolder, atomic_overwrite
from crystal_screen.sources.folders import Folder
from crystal_screen.storage import (
    Location,
    StoreFn,
    materialize,
    scratch_tables,
    write_table,
)

# Training sample for the coarse quantizer: vectors per cell, and a cap on the total number of values (128 MB).
SAMPLE_PER_CELL = 64
MAX_SAMPLE_VALUES = 2**24
MAX_CROWN_DEPTH = 16
MIN_VISITS_PER_BLOCK = 2**20
VISITS_PER_TASK = 4096
SEGMENTS_PER_TASK = 16

_SEGMENTS_SCHEMA = "cell bigint, file string, n_vectors bigint"
_SEARCH_RESULTS_SCHEMA = (
    "query_id bigint, vec_id bigint, score double, n_candidates bigint"
)
_SETTINGS_FILE = "index.npz"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for a ``k``-nearest-neighbor index, tuned on ``n_trials`` vectors to achieve the target ``recall``.

    Each cell targets ``segment_size`` vectors and has ``n_trees`` trees with up to ``leaf_size`` vectors per leaf.
    """

    k: int = 5
    recall: float = 0.96
    n_trials: int = 256
    n_trees: int = 16
    leaf_size: int = 32
    segment_size: int = 8192
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.k, self.n_trials, self.n_trees, self.leaf_size, self.segment_size)
            < 1
            or not 0 < self.recall <= 1
        ):
            raise ValueError(
                "The sizes of an index must be positive, and its recall at most 1."
            )


def build_vector_index(
    vectors: DataFrame, output_dir: str, settings: IndexSettings = IndexSettings()
) -> "VectorIndex":
    """Index every valid ``embedding`` by its ``vec_id``, overwriting any existing index.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros, contains a null or non-finite
    value, or differs from the most common dimension (the largest, on a tie). Duplicate ids are reduced to
    their smallest vector. Identical vectors share one entry, which keeps the ``k + 1`` smallest ids because no
    other id can appear in a result. Extra columns are ignored, and empty input produces an empty index.
    """
    spark = vectors.sparkSession
    dimension = _get_most_common_dimension(vectors)
    with atomic_overwrite(spark, output_dir) as folder, scratch_tables() as store:
        uri = Location(spark, folder).uri
        entries = store(
            _entries(_select_valid_vectors(vectors, dimension), settings.k + 1)
        )
        depth = min(
            (max(entries.count() - 1, 0) // settings.segment_size).bit_length(),
            MAX_CROWN_DEPTH,
        )
        sample_size = max(
            settings.n_trials,
            min(SAMPLE_PER_CELL << depth, MAX_SAMPLE_VALUES // dimension),
        )
        sample = _sample_by_hash(entries, sample_size, settings.seed)
        points = unit(to_rows(sample["embedding"].combine_chunks(), dimension))
        quantizer = Forest.grow(points, 1, depth, np.random.default_rng(settings.seed))
        segments = write_table(
            _write_segments(entries, quantizer, uri, settings, store),
            f"{folder}/segments",
        )
        search_radii = _tune_search_radii(
            segments, quantizer, uri, sample[: settings.n_trials], settings
        )
        buffer = io.BytesIO()
        np.savez(
            buffer,
            directions=quantizer.directions,
            cuts=quantizer.cuts,
            k=settings.k,
            reach=search_radii,
        )
        Folder(uri).write_all({_SETTINGS_FILE: buffer.getvalue()})
    return VectorIndex(spark, output_dir)


class VectorIndex:
    """The latest committed index in a directory. ``segments`` has one row per segment file.

    A search prunes cells and leaves whose traversal cost (``detour``) exceeds ``cell_reach`` or ``leaf_reach``
    times the squared distance to the current k-th neighbor. Setting both to infinity makes the search exact.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        folder = OutputFolder(spark, output_dir).current()
        self.segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(
            f"{folder}/segments"
        )
        self._uri = Location(spark, folder).uri
        with np.load(io.BytesIO(Folder(self._uri).read(_SETTINGS_FILE))) as metadata:
            quantizer = Forest(metadata["directions"], metadata["cuts"])
            self.k = int(metadata["k"])
            self.cell_reach, self.leaf_reach = metadata["reach"].tolist()
        self.dimension = quantizer.directions.shape[2]
        self._shared_crown = share(spark, quantizer)

    def search(self, queries: DataFrame, skip_own_id: bool = True) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's k approximate nearest neighbors.

        Queries have ``vec_id`` and ``embedding`` columns and are validated like indexed rows; invalid queries
        produce no rows. The score is the exact cosine similarity in double precision, with ties broken by the
        smaller id. If the index has at most k other ids, all are returned. ``n_candidates`` is the number of
        vectors reranked for the query. Disable ``skip_own_id`` if query ids are unrelated to the indexed ids.
        """
        with scratch_tables() as store:
            valid_queries = store(
                _select_valid_vectors(queries, self.dimension).withColumnRenamed(
                    "vec_id", "query_id"
                )
            )
            home_probes = store(
                self._visits(
                    sql.add(valid_queries, floor=sql.double(NO_MIN_SCORE)), True
                )
            )
            home_results = store(self._search_segments(home_probes, skip_own_id))
            min_scores = (
                _select_top_k(home_results, self.k)
                .filter(f"rank = {self.k}")
                .selectExpr("query_id", "score AS floor")
            )
            bounded_queries = store(
                valid_queries.join(min_scores, "query_id", "left").fillna(
                    {"floor": NO_MIN_SCORE}
                )
            )
            blocks = (
                (bounded_queries.filter(cond), home_results.filter(cond))
                for cond in self._blocks(bounded_queries)
            )
            return reduce(
                DataFrame.union, (self._finish(*block, skip_own_id) for block in blocks)
            )

    def recall_of(
        self, queries: DataFrame, results: DataFrame, skip_own_id: bool = True
    ) -> float:
        """Return the recall of ``results``, an output of :meth:`search`, or 1 if the queries have no true neighbors.

        The search radius is tuned on indexed vectors, so out-of-distribution queries may have lower recall. This
        compares each query with every indexed vector, one segment at a time, so use it on a small evaluation set.
        """
        exact_index = copy.copy(self)
        exact_index.cell_reach = exact_index.leaf_reach = math.inf
        ground_truth = exact_index.search(queries, skip_own_id)
        n_true = ground_truth.count()
        return (
            ground_truth.join(results, ["query_id", "vec_id"], "left_semi").count()
            / n_true
            if n_true
            else 1.0
        )

    def _blocks(self, queries: DataFrame) -> list[str]:
        """Return SQL predicates that split the queries into blocks, each with about as many probes as indexed vectors."""
        (n_vectors,) = self.segments.selectExpr("coalesce(sum(n_vectors), 0)").first()
        n_blocks = max(
            math.ceil(
                self._visits(queries, False).count()
                / max(n_vectors, MIN_VISITS_PER_BLOCK)
            ),
            1,
        )
        return [
            f"pmod(xxhash64(query_id), {n_blocks}) = {block}"
            for block in range(n_blocks)
        ]

    def _finish(
        self, queries: DataFrame, home_results: DataFrame, skip_own_id: bool
    ) -> DataFrame:
        """Materialize the final results for a block of queries. Its probes are deleted before the next block starts."""
        with scratch_tables() as store:
            results = home_results.union(
                store(
                    self._search_segments(
                        store(self._visits(queries, False)), skip_own_id
                    )
                )
            )
            candidate_counts = sql.aggregate(
                results, ["query_id"], n_candidates="sum(n_candidates)"
            )
            top_k = _select_top_k(results, self.k).select(
                "query_id", "rank", "vec_id", "score"
            )
            return materialize(top_k.join(candidate_counts, "query_id"))

    def _visits(self, queries: DataFrame, home_cell_only: bool) -> DataFrame:
        """Pair each query with every segment ``file`` of either its home cell or all other cells within the search radius."""
        broadcast_quantizer = self._shared_crown
        dimension = self.dimension
        cell_radius = self.cell_reach

        def select_cells(point: np.ndarray, min_score: float) -> Iterator[int]:
            cells = (
                cell
                for _, cell in broadcast_quantizer.value.nearest_leaves(
                    point, compute_search_bound(cell_radius, min_score)
                )
            )
            return islice(cells, 1) if home_cell_only else islice(cells, 1, None)

        def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells_per_query = map(
                    select_cells,
                    unit(to_rows(batch["embedding"], dimension)),
                    batch["floor"].to_pylist(),
                )
                pairs = (
                    (row, cell)
                    for row, cells in enumerate(cells_per_query)
                    for cell in cells
                )
                for chunk in batched(pairs, VISITS_PER_TASK):
                    rows, cells = np.array(chunk, np.int64).T
                    yield batch.take(rows).append_column("cell", pa.array(cells))

        routed_queries = queries.mapInArrow(route, sql.add(queries, cell="0L").schema)
        return join_summary(
            routed_queries, self.segments.select("cell", "file"), ["cell"], "inner"
        )

    def _search_segments(self, probes: DataFrame, skip_own_id: bool) -> DataFrame:
        uri = self._uri
        dimension = self.dimension
        k = self.k
        leaf_radius = self.leaf_reach

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            read_segment = _make_segment_reader(uri)
            for batch in batches:
                ids, min_scores, files = (
                    batch[name].to_pylist() for name in ("query_id", "floor", "file")
                )
                probe_rows = zip(
                    ids, to_rows(batch["embedding"], dimension), min_scores, files
                )
                yield _to_results_batch(
                    (
                        query_id,
                        read_segment(file).search(
                            query,
                            query_id if skip_own_id else None,
                            k,
                            leaf_radius,
                            min_score,
                        ),
                    )
                    for query_id, query, min_score, file in probe_rows
                )

        # Range partitioning limits the segments each task loads, and spreads a hot segment across many tasks.
        partitioned_probes = probes.repartitionByRange(
            _get_task_count(probes, VISITS_PER_TASK), "file", "query_id"
        )
        return partitioned_probes.sortWithinPartitions("file").mapInArrow(
            search_partition, _SEARCH_RESULTS_SCHEMA
        )


def _get_most_common_dimension(vectors: DataFrame) -> int:
    sizes = vectors.filter(_is_valid_vector_expr("size(embedding)")).selectExpr(
        "size(embedding) AS size"
    )
    most_common = (
        sizes.groupBy("size").count().orderBy(desc("count"), desc("size")).first()
    )
    return most_common["size"] if most_common else 1


def _is_valid_vector_expr(dimension: str) -> str:
    is_finite = "coalesce(abs(double(x)) < double('inf'), false)"
    is_finite_nonzero = (
        f"forall(embedding, x -> {is_finite}) AND exists(embedding, x -> x != 0)"
    )
    return (
        f"vec_id IS NOT NULL AND size(embedding) = {dimension} AND {is_finite_nonzero}"
    )


def _select_valid_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Return one valid ``embedding`` per ``vec_id``. Float arrays keep their type; all others are cast to double."""
    is_float32 = df.schema["embedding"].dataType.simpleString() == "array<float>"
    embedding_expr = (
        "embedding" if is_float32 else "cast(embedding AS array<double>) AS embedding"
    )
    valid_df = df.selectExpr("bigint(vec_id) AS vec_id", embedding_expr).filter(
        _is_valid_vector_expr(str(dimension))
    )
    return sql.aggregate(valid_df, ["vec_id"], embedding="min(embedding)")


def _entries(vectors: DataFrame, max_ids: int) -> DataFrame:
    """Deduplicate by ``embedding``, collecting up to ``max_ids`` of each vector's smallest ids in ``ids``.

    Sorting by hash first avoids nearly all full-vector comparisons. A second window collects the ids
    using the existing partitioning; grouping by the vector would require another shuffle.
    """
    keys = ["hash", "embedding"]
    ranked = top_per_group(
        sql.add(vectors, hash="xxhash64(embedding)"), keys, ["vec_id"], max_ids
    )
    ids = sort_array(collect_list("vec_id").over(Window.partitionBy(*keys)))
    return ranked.withColumn("ids", ids).filter("rank = 1").select("embedding", "ids")


def _sample_by_hash(entries: DataFrame, size: int, seed: int) -> pa.Table:
    """Return the ``size`` entries with the smallest hashes, in hash order. A prefilter avoids sorting most other rows."""
    uniform_hash_expr = (
        f"shiftrightunsigned(xxhash64({int(seed)}L, ids[0]), 11) / {sql.double(2**53)}"
    )
    oversample_fraction = (2 * size + 100) / max(entries.count(), 1)
    candidates = sql.add(entries, level=uniform_hash_expr).filter(
        f"level < {sql.double(oversample_fraction)}"
    )
    return candidates.orderBy("level").limit(size).toArrow()


def _write_segments(
    entries: DataFrame,
    quantizer: Forest,
    uri: str,
    settings: IndexSettings,
    store: StoreFn,
) -> DataFrame:
    """Build and write the segments. Orphan files from failed or retried tasks are harmless, as the result omits them."""
    broadcast_quantizer = share(entries.sparkSession, quantizer)
    dimension = quantizer.directions.shape[2]

    @arrow_udf("bigint")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_quantizer.value.leaves_of(unit(to_rows(vectors, dimension)))[:, 0]
        )

    def write_segment(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("first_id")
        cell = rows["cell"][0].as_py()
        part = rows["part"][0].as_py()
        ids = rows["ids"].combine_chunks()
        vectors = to_rows(rows["embedding"].combine_chunks(), dimension)
        rng = np.random.default_rng([settings.seed, cell, part])
        forest_params = settings.n_trees, settings.leaf_size
        segment = Segment.grow(
            vectors, list_lengths(ids), ids.flatten().to_numpy(), *forest_params, rng
        )
        file = f"forests/{cell:05d}/{part:05d}-{uuid.uuid4().hex[:12]}.npz"
        Folder(uri).write_all({file: segment.to_bytes()})
        return pa.table({"cell": [cell], "file": [file], "n_vectors": [len(rows)]})

    assigned = store(entries.withColumn("cell", assign_cell("embedding")))
    part_counts = sql.aggregate(
        assigned, ["cell"], n_parts=f"ceil(count(*) / {2 * settings.segment_size})"
    )
    salted = sql.add(
        join_summary(assigned, part_counts, ["cell"]),
        first_id="ids[0]",
        part="pmod(xxhash64(ids[0]), n_parts)",
    )
    repartitioned = salted.repartition(
        _get_task_count(assigned, SEGMENTS_PER_TASK * settings.segment_size),
        "cell",
        "part",
    )
    return repartitioned.groupBy("cell", "part").applyInArrow(
        write_segment, _SEGMENTS_SCHEMA
    )


def _tune_search_radii(
    segments: DataFrame,
    quantizer: Forest,
    uri: str,
    sample: pa.Table,
    settings: IndexSettings,
) -> list[float]:
    """Return the cell and leaf search radii, giving each half of the allowed recall loss."""
    if not len(sample):
        return [math.inf, math.inf]
    queries = to_rows(
        sample["embedding"].combine_chunks(), quantizer.directions.shape[2]
    )
    broadcast_queries = share(
        segments.sparkSession, (queries, [ids[0] for ids in sample["ids"].to_pylist()])
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_segment, (vectors, ids) = (
            _make_segment_reader(uri),
            broadcast_queries.value,
        )
        for row in (row for batch in batches for row in batch.to_pylist()):
            segment = read_segment(row["file"])
            rankings = [
                segment.scan(query, own_id, settings.k)
                for query, own_id in zip(vectors, ids)
            ]
            results = _to_results_batch(enumerate(rankings)).drop_null()
            leaves = segment.leaves[
                np.concatenate([ranking.entries for ranking in rankings])
            ]
            leaf_costs = segment.forest.detours(
                unit(vectors)[results["query_id"].to_numpy()], leaves
            )
            cells = pa.repeat(row["cell"], len(results))
            yield results.append_column("cell", cells).append_column(
                "detour", pa.array(leaf_costs)
            )

    repartitioned = segments.repartition(
        _get_task_count(segments, SEGMENTS_PER_TASK), "file"
    )
    ground_truth = _select_top_k(
        repartitioned.mapInArrow(
            scan_partition, f"{_SEARCH_RESULTS_SCHEMA}, cell bigint, detour double"
        ),
        settings.k,
    ).toArrow()
    if not len(ground_truth):
        return [math.inf, math.inf]
    query_indices = ground_truth["query_id"].to_numpy()
    min_scores = np.ones(len(queries))
    np.minimum.at(min_scores, query_indices, ground_truth["score"].to_numpy())
    cell_costs = quantizer.detours(
        unit(queries)[query_indices], ground_truth["cell"].to_numpy()[:, None]
    )
    required_radii = np.stack(
        [cell_costs, ground_truth["detour"].to_numpy()]
    ) / cosine_to_squared_distance(min_scores[query_indices])
    return np.quantile(
        required_radii, (1 + settings.recall) / 2, axis=1, method="higher"
    ).tolist()


def _make_segment_reader(uri: str) -> Callable[[str], Segment]:
    """Return a function that loads a segment by file name and caches the most recent one."""
    folder = Folder(uri)
    return lru_cache(maxsize=1)(lambda file: Segment.from_bytes(folder.read(file)))


def _to_results_batch(rankings: Iterable[tuple[int, Ranking]]) -> pa.RecordBatch:
    """Convert per-segment rankings to one row per neighbor, plus a row with a null ``vec_id`` for each candidate count."""
    rows = []
    for query_id, ranking in rankings:
        rows.append((query_id, None, None, ranking.n_candidates))
        rows += (
            (query_id, *neighbor, 0)
            for neighbor in zip(ranking.ids.tolist(), ranking.scores.tolist())
        )
    column_types = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "n_candidates": pa.int64(),
    }
    return pa.record_batch(
        list(zip(*rows)) or [()] * len(column_types), pa.schema(column_types)
    )


def _select_top_k(results: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        results.filter("vec_id IS NOT NULL"), ["query_id"], [desc("score"), "vec_id"], k
    )


def _get_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Size tasks by row count rather than bytes, since these rows are small but expensive to process."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // rows_per_task
    )
