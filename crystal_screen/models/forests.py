"""Random forest training with Spark MLlib, and scoring with any saved MLlib pipeline."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.operators.features import FEATURES

FOREST_SETTINGS = {
    "numTrees": 24,
    "maxDepth": 8,
    "maxBins": 64,
    "featureSubsetStrategy": "0.6",
    "minInstancesPerNode": 3,
    "seed": 1,
}
_MIN_TASKS = 8
_EXAMPLES_PER_TASK = 500_000


def fit_forest(train_df: DataFrame, label_col: str, prior: float) -> PipelineModel:
    """Fit a random forest pipeline that maps the feature columns to a ``prediction`` of ``label_col``.

    With 0/1 labels the prediction is a probability. With an empty training set it is always
    ``prior``. Training is deterministic regardless of input partitioning or cluster size.
    """
    assembler = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"
    )
    if not (n_examples := train_df.count()):
        statement = f"SELECT *, {sql.double(prior)} AS prediction FROM __THIS__"
        return PipelineModel([assembler, SQLTransformer(statement=statement)])
    # MLlib samples per partition, so the partition count must depend only on the data.
    n_partitions = max(_MIN_TASKS, n_examples // _EXAMPLES_PER_TASK)
    sorted_df = train_df.repartition(n_partitions, "structure_id").sortWithinPartitions(
        "structure_id"
    )
    forest = RandomForestRegressor(labelCol=label_col, **FOREST_SETTINGS)
    return Pipeline(stages=[assembler, forest]).fit(sorted_df)


@dataclass(frozen=True)
class SavedPipeline:
    """An MLlib pipeline that starts with a ``VectorAssembler`` of features and outputs ``prediction``."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> "SavedPipeline":
        return cls(PipelineModel.load(path))

    @property
    def features(self) -> list[str]:
        return self.pipeline.stages[0].getInputCols()

    def predict(self, features: DataFrame) -> DataFrame:
        is_valid = sql.all_of(
            ["featurized", *(f"{name} IS NOT NULL" for name in self.features)]
        )
        # Zero-fill invalid rows so that no stage rejects them, then set their predictions to null.
        inputs = features.selectExpr(
            "struct(*) AS _row",
            *(f"if({is_valid}, {name}, 0D) AS {name}" for name in self.features),
        )
        predictions = self.pipeline.transform(inputs).select("_row.*", "prediction")
        return sql.with_columns_once(
            predictions, prediction=f"if({is_valid}, prediction, NULL)"
        )
