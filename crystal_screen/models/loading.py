"""Load a saved model in any supported format."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from crystal_screen.models.forests import SavedPipeline
from crystal_screen.models.linear import load_linear_models
from crystal_screen.models.supplied import SuppliedModel
from crystal_screen.models.trees import TreeEnsemble
from crystal_screen.operators.scoring import Model
from crystal_screen.sources.commits import OutputFolder
from crystal_screen.storage import Location

# Subdirectory of a training job's output that contains the model.
TRAINED_MODEL_DIR = "model"


def load_model(
    spark: SparkSession,
    path: str,
    name: str | None = None,
    features: Sequence[str] | None = None,
) -> Model:
    """Load a pickle or ONNX file, an MLlib pipeline, or a Parquet table of weights or tree nodes.

    A training job's output folder resolves to its most recently trained model. ``name`` selects one
    of several linear models in a table. ``features`` are the inputs of a pickle or ONNX file, in order.
    """
    if path.lower().endswith((".pkl", ".pickle", ".onnx")):
        return SuppliedModel.from_file(spark, path, features)
    if features:
        raise ValueError(f"The model in {path} names its own features.")
    if committed_paths := OutputFolder(spark, path).visible():
        path = f"{committed_paths[-1]}/{TRAINED_MODEL_DIR}"
    if "stages" in Location(spark, path).names():
        return SavedPipeline.load(path)

    model_df = spark.read.parquet(path)
    if "tree_no" in model_df.columns:
        return TreeEnsemble(model_df)
    models = load_linear_models(model_df)
    matching = [model for key, model in models.items() if name in (None, key)]
    if len(matching) != 1:
        raise ValueError(f"Name one of the models in {path}: {', '.join(models)}.")
    return matching[0]
