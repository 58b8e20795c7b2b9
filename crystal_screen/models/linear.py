"""Linear models, stored as (model, feature, weight) rows."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crystal_screen.functions import sql
from crystal_screen.operators.features import FEATURE_VECTOR, FEATURES
from crystal_screen.storage import collect_bounded

INTERCEPT = "intercept"
# Weights are embedded in the query plan as literals. This limit allows roughly ten thousand models.
MAX_WEIGHTS = 200_000


@dataclass(frozen=True)
class LinearModel:
    """An intercept plus a weighted sum of features. ``weights`` lists only the features that the model uses."""

    weights: Mapping[str, float]

    @classmethod
    def load(cls, model_weights: DataFrame, name: str) -> "LinearModel":
        """Load the named model, or return a model without weights if it is not in the table."""
        return load_linear_models(model_weights.filter(col("model") == name)).get(
            name, cls({})
        )

    @property
    def is_usable(self) -> bool:
        """Whether the model has weights and uses only known features. Otherwise it predicts null."""
        return bool(self.weights) and self.weights.keys() <= {INTERCEPT, *FEATURES}

    @property
    def intercept(self) -> float:
        return self.weights.get(INTERCEPT, 0.0)

    @property
    def terms(self) -> list[tuple[str, float]]:
        return [(name, self.weights[name]) for name in FEATURES if name in self.weights]

    def expression(self) -> str:
        if not self.is_usable:
            return "double(NULL)"
        products = (f" + {sql.double(weight)} * {name}" for name, weight in self.terms)
        return f"if(featurized, {sql.double(self.intercept)}{''.join(products)}, NULL)"

    def predict(self, features: DataFrame) -> DataFrame:
        return sql.with_columns_once(features, prediction=self.expression())


@dataclass(frozen=True)
class MultiLinearModel:
    """Scores several linear models in one pass, exploding each input row into one row per ``model``."""

    models: Mapping[str, LinearModel]

    def predict(self, features: DataFrame) -> DataFrame:
        model_specs = [
            {
                "name": name,
                "intercept": model.intercept if model.is_usable else None,
                "terms": [
                    {"at": FEATURES.index(f), "weight": weight}
                    for f, weight in model.terms
                ],
            }
            for name, model in self.models.items()
        ]
        term_type = "struct<at:int, weight:double>"
        models_literal = sql.constant(
            model_specs,
            f"array<struct<name:string, intercept:double, terms:array<{term_type}>>>",
        )
        prediction_expr = (
            "aggregate(m.terms, m.intercept, (sum, t) -> sum + t.weight * vector[t.at])"
        )
        result_struct = sql.struct(
            model="m.name", prediction=f"if(featurized, {prediction_expr}, NULL)"
        )
        results_expr = sql.let(
            "vector",
            FEATURE_VECTOR,
            f"transform({models_literal}, m -> {result_struct})",
        )
        return features.selectExpr("*", f"inline({results_expr})")


def load_linear_models(model_weights: DataFrame) -> dict[str, LinearModel]:
    weights = defaultdict(dict)
    for row in collect_bounded(model_weights, MAX_WEIGHTS, "weights of linear models"):
        weights[row.model][row.feature] = row.weight
    return {name: LinearModel(weights[name]) for name in sorted(weights)}
