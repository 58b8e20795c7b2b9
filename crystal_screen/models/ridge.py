"""Ridge regression on standardised features, solved from moments computed in a single pass."""

from functools import reduce
from operator import add
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame

from crystal_screen.models.linear import INTERCEPT
from crystal_screen.models.moments import Moments, measure, compute_group_moments
from crystal_screen.operators.features import FEATURES
from crystal_screen.storage import create_local_df

PENALTIES = (0.001, 0.01, 0.1, 1.0)
_COLUMNS = (*FEATURES, "label")


def fit_ridge(examples: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Fit a ridge model and return ``feature``, ``weight`` and ``n_examples``.

    Weights are in the original feature units. The result is empty if there are no examples.
    """
    rows = []
    if moments := measure(examples, _COLUMNS):
        intercept, weights = _solve_ridge(moments, penalty)
        rows = [
            {"feature": feature, "weight": float(weight), "n_examples": moments.n}
            for feature, weight in [(INTERCEPT, intercept), *zip(FEATURES, weights)]
        ]
    return create_local_df(
        examples.sparkSession, rows, "feature string, weight double, n_examples bigint"
    )


def cross_validate(
    examples: DataFrame, penalties: tuple[float, ...] = PENALTIES
) -> DataFrame:
    """Run k-fold cross-validation and return the held-out RMSE for each fold and penalty.

    All fits and errors are derived from per-fold moments, so only one pass over the data is needed.
    ``is_best`` marks the penalty with the lowest mean RMSE; ties go to the larger penalty.
    """
    folds = compute_group_moments(examples, _COLUMNS, group="fold")
    rows = []
    for fold, test in folds.items() if len(folds) > 1 else ():
        train = reduce(
            add,
            (moments for other_fold, moments in folds.items() if other_fold != fold),
        )
        rows += [
            {
                "penalty_no": penalty_no,
                "fold": fold,
                "penalty": penalty,
                "n_train": train.n,
                "n_test": test.n,
                "rmse": _compute_rmse(test, *_solve_ridge(train, penalty)),
            }
            for penalty_no, penalty in enumerate(penalties, start=1)
        ]

    def sort_key(penalty: float) -> tuple[float, float]:
        return (
            round(fmean(row["rmse"] for row in rows if row["penalty"] == penalty), 12),
            -penalty,
        )

    best_penalty = min({row["penalty"] for row in rows}, key=sort_key, default=None)
    return create_local_df(
        examples.sparkSession,
        [{**row, "is_best": row["penalty"] == best_penalty} for row in rows],
        "penalty_no int, fold int, penalty double, n_train bigint, n_test bigint,"
        " rmse double, is_best boolean",
    )


def _solve_ridge(moments: Moments, penalty: float) -> tuple[float, np.ndarray]:
    inverse_scale = moments.inverse_scale[:-1]
    system = moments.correlation[:-1, :-1] + penalty * np.eye(len(FEATURES))
    weights = inverse_scale * np.linalg.solve(
        system, inverse_scale * moments.covariance[:-1, -1]
    )
    return moments.mean[-1] - weights @ moments.mean[:-1], weights


def _compute_rmse(moments: Moments, intercept: float, weights: np.ndarray) -> float:
    """Compute the RMSE from moments alone.

    The residual is linear in the columns, and its mean square is its variance plus its squared mean.
    """
    residual_coeffs = np.append(weights, -1)
    variance = max(residual_coeffs @ moments.covariance @ residual_coeffs, 0)
    return float(np.sqrt(variance + (intercept + residual_coeffs @ moments.mean) ** 2))
