"""Single-pass means and covariances: the sufficient statistics for linear methods."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.storage import collect_bounded

MAX_GROUPS = 100


@dataclass(frozen=True)
class Moments:
    """The row count, column means and population covariance of a dataset."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        weight = other.n / (self.n + other.n)
        delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(
            self.n + other.n, self.mean + weight * delta, within_cov + between_cov
        )

    @property
    def inverse_scale(self) -> np.ndarray:
        """The reciprocal of each standard deviation; 0 for a column that is constant up to rounding error."""
        std = np.sqrt(self.covariance.diagonal().clip(min=0))
        has_variance = std > 1e-12 * np.maximum(np.abs(self.mean), 1)
        return np.divide(1, std, out=np.zeros_like(std), where=has_variance)

    @property
    def correlation(self) -> np.ndarray:
        return self.covariance * np.outer(self.inverse_scale, self.inverse_scale)

    def standardised(self, columns: Sequence[str]) -> list[str]:
        """Return SQL expressions that scale the columns to mean 0 and variance 1; constant columns become 0."""
        return [
            (
                f"(({name} - {sql.double(mean)}) * {sql.double(factor)})"
                if factor
                else "0D"
            )
            for name, mean, factor in zip(columns, self.mean, self.inverse_scale)
        ]


def measure(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of ``columns``, or return None if the DataFrame is empty."""
    return compute_group_moments(df, columns, group="0").get(0)


def compute_group_moments(
    df: DataFrame, columns: Sequence[str], group: str
) -> dict[int, Moments]:
    """Compute the moments for each value of ``group``, a low-cardinality SQL expression."""
    vector_expr = sql.array(f"double({name})" for name in columns)
    exploded = df.selectExpr(
        f"{group} AS key", *columns, f"posexplode({vector_expr}) AS (i, value)"
    )
    matrix_rows = sql.aggregate(
        exploded,
        ["key", "i"],
        n="count(*)",
        mean="if(min(value) = max(value), min(value), avg(value))",
        covariances=sql.array(f"covar_pop(value, {name})" for name in columns),
    )
    collected = sorted(
        collect_bounded(matrix_rows, MAX_GROUPS * len(columns), "rows of covariances")
    )
    moments = {}
    for key, group_rows in groupby(collected, key=lambda row: row.key):
        _, _, counts, means, covariances = zip(*group_rows)
        moments[key] = Moments(counts[0], np.array(means), np.array(covariances))
    return moments
