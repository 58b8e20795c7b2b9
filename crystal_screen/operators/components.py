"""Connected components of a graph of any size or diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.kernels.graphs import component_roots
from crystal_screen.operators.skew import salted_join
from crystal_screen.storage import materialize

EDGES_PER_STEP = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_step: int = EDGES_PER_STEP
) -> DataFrame:
    """Map each ``node`` to the minimum id in its connected component, returned as ``parent``.

    Input edges must point from a ``node`` to a smaller ``parent``. The result has one row for every
    node except the minimum of each component. Large-star and small-star steps alternate (Kiveris
    et al., SoCC 2014), so long chains converge in a logarithmic number of passes. After each pass,
    components are also merged within each partition, ``edges_per_step`` edges at a time.
    """

    def merge_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((0, 2), np.int64)
        for batch in batches:
            buffer = np.concatenate(
                [buffer, np.column_stack([batch["node"], batch["parent"]])]
            )
            while len(buffer) >= edges_per_step:
                yield _compute_local_components(buffer[:edges_per_step])
                buffer = buffer[edges_per_step:]
        yield _compute_local_components(buffer)

    edges = edges.filter("node != parent").select("node", "parent").distinct()
    while True:
        edges = materialize(
            edges.mapInArrow(merge_local_components, "node bigint, parent bigint")
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _compute_local_components(edges: np.ndarray) -> pa.RecordBatch:
    ids, endpoints = np.unique(edges, return_inverse=True)
    roots = ids[component_roots(len(ids), *endpoints.T)]
    return pa.record_batch({"node": ids[ids != roots], "parent": roots[ids != roots]})


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return sql.aggregate(edges, ["node"], least="min(parent)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, ["parent"])
    return joined.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's minimum parent."""
    joined = salted_join(edges, _get_min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    node_flags = sql.aggregate(
        endpoints, ["id"], is_tangled="any(has_parent) AND count(*) > 1"
    )
    return node_flags.filter("is_tangled").isEmpty()
