"""PCA and k-means clustering of structures on their standardised features."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import EPSILON, snap_to_zero
from crystal_screen.models.moments import measure
from crystal_screen.operators.features import FEATURES
from crystal_screen.storage import materialize


def with_principal_components(
    complete_df: DataFrame, n_components: int = 2
) -> DataFrame:
    """Add ``pc1``, ``pc2``, ...: the projections onto the leading principal components.

    Each component's sign is chosen so that its largest loading is positive; a zero-variance component gives 0.
    """
    df = materialize(complete_df)
    projections = ["0D"] * n_components
    if moments := measure(df, FEATURES):
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        for k, component in enumerate(
            eigenvectors.T[eigenvalues > EPSILON][::-1][:n_components]
        ):
            loadings = component * np.sign(component[np.abs(component).argmax()])
            terms = zip(loadings, moments.standardised(FEATURES))
            projections[k] = " + ".join(
                f"{sql.double(weight)} * {value}" for weight, value in terms
            )
    return sql.add(
        df, **{f"pc{k}": value for k, value in enumerate(projections, start=1)}
    )


def cluster_kmeans(complete_df: DataFrame, k: int = 8) -> DataFrame:
    """Run k-means and return each structure's ``cluster_id`` and ``distance`` to the cluster mean.

    A cluster's id is its smallest structure id. There are fewer than ``k`` clusters only if there are
    fewer than ``k`` distinct points.
    """
    df = materialize(complete_df)
    if not (moments := measure(df, FEATURES)):
        return df.selectExpr(
            "structure_id", "structure_id AS cluster_id", "0D AS distance"
        )
    points = df.selectExpr(
        "structure_id", f"{sql.array(moments.standardised(FEATURES))} AS point"
    )
    vectors = points.select(array_to_vector(points.point).alias("features"))
    model = KMeans(k=k, seed=1, maxIter=50, tol=0.02).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    mean_expr = sql.array(f"avg(point[{i}])" for i in range(len(FEATURES)))
    while True:
        assigned = _assign_clusters(points, centroids)
        clusters = sql.aggregate(
            assigned, ["centre_no"], id="min(structure_id)", mean=mean_expr
        ).collect()
        if len(clusters) == k:
            break
        # K-means can return fewer than k clusters. Seed a new one with the point farthest from its centroid.
        farthest = assigned.orderBy("gap", "structure_id", ascending=False).first()
        if farthest.gap < EPSILON:
            break
        centroids = [centroids[row.centre_no] for row in clusters] + [farthest.point]

    cluster_lookup = sql.constant(
        {row.centre_no: {"id": row.id, "mean": row.mean} for row in clusters},
        "map<string, struct<id:bigint, mean:array<double>>>",
    )
    return sql.with_columns_once(
        assigned, own=f"{cluster_lookup}[string(centre_no)]"
    ).selectExpr(
        "structure_id",
        "own.id AS cluster_id",
        f"{snap_to_zero(_distance_expr('own.mean'))} AS distance",
    )


def _distance_expr(centroid: str) -> str:
    return f"sqrt({' + '.join(f'pow(point[{i}] - {centroid}[{i}], 2)' for i in range(len(FEATURES)))})"


def _assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the index of the nearest centroid (``centre_no``) and the distance to it (``gap``)."""
    distances_expr = f"transform({sql.constant(centroids, 'array<array<double>>')}, c -> {_distance_expr('c')})"
    return sql.add(
        sql.with_columns_once(points, gaps=distances_expr),
        centre_no="int(array_position(gaps, array_min(gaps))) - 1",
        gap="array_min(gaps)",
    )
