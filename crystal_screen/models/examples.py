"""Build labels and training examples from calculated magnetic moments."""

from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import is_finite
from crystal_screen.functions.paths import SOURCE
from crystal_screen.operators.elements import Elements
from crystal_screen.operators.features import FEATURES, IS_COMPLETE, with_features

N_FOLDS = 5


def with_label(structures: DataFrame, moment_labels: DataFrame) -> DataFrame:
    """Add ``label``: the latest finite moment, or null if there is none. Ties go to the larger moment."""
    finite_moments = moment_labels.filter(is_finite("moment"))
    labels = sql.aggregate(
        finite_moments,
        ["structure_id"],
        label="max(struct(computed_at, moment)).moment",
    )
    return structures.join(labels, "structure_id", "left")


def select_complete_features(
    structures: DataFrame, elements: Elements, *extra_columns: str
) -> DataFrame:
    """Select ``extra_columns``, ``source``, ``fold`` and the features for structures with no missing features.

    The fold depends only on the set of elements, so a chemical system never spans two folds and a
    model is always tested on unseen systems.
    """
    atomic_number_expr = (
        f"{elements.lookup('part.element', 'atomic_number')}.atomic_number"
    )
    fold_expr = f"int(pmod({sql.total('composition', 'part', atomic_number_expr)}, {N_FOLDS})) AS fold"
    complete_df = with_features(structures, elements).filter(IS_COMPLETE)
    return complete_df.selectExpr(*extra_columns, SOURCE, fold_expr, *FEATURES)
