"""Train models on the calculated magnetic moments and save them for the scoring jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from crystal_screen.functions import sql
from crystal_screen.models.evaluation import error_metrics
from crystal_screen.models.forests import SavedPipeline, fit_forest
from crystal_screen.models.loading import TRAINED_MODEL_DIR
from crystal_screen.models.ridge import fit_ridge
from crystal_screen.sources.commits import atomic_overwrite
from crystal_screen.sources.csv_files import write_csv_file
from crystal_screen.storage import materialize, write_table

HELD_OUT_FOLD = 0
# Minimum moment per atom (inclusive) for a structure to be labelled magnetic.
MAGNETIC_MOMENT_THRESHOLD = 0.5

HELD_OUT_ERROR_CSV = "held_out_error.csv"


def train_ridge(
    examples: DataFrame, output_dir: str, name: str = "ridge", penalty: float = 0.01
) -> DataFrame:
    """Fit a ridge regression on all examples, then save and return its weights."""
    weights = fit_ridge(examples, penalty)
    with atomic_overwrite(examples.sparkSession, output_dir) as folder:
        model_weights = weights.select(lit(name).alias("model"), "feature", "weight")
        write_table(model_weights, f"{folder}/{TRAINED_MODEL_DIR}")
    return weights


def train_moment_model(examples: DataFrame, output_dir: str) -> DataFrame:
    """Train and save a forest that predicts the moment, and return its predictions for the held-out fold."""
    return _train_and_evaluate(examples, output_dir, prior=0.0)


def train_magnetic_classifier(examples: DataFrame, output_dir: str) -> DataFrame:
    """Train and save a forest that predicts whether a structure is magnetic, and return held-out probabilities."""
    binary_examples = sql.add(
        examples, label=f"double(label >= {MAGNETIC_MOMENT_THRESHOLD})"
    )
    return _train_and_evaluate(binary_examples, output_dir, prior=0.5).selectExpr(
        "structure_id", "label = 1 AS is_magnetic", "prediction AS probability"
    )


def _train_and_evaluate(
    examples: DataFrame, output_dir: str, prior: float
) -> DataFrame:
    """Train and save a forest, then evaluate the reloaded model, since that is what scoring jobs will use."""
    materialized_examples = materialize(examples)
    held_out = sql.add(
        materialized_examples.filter(col("fold") == HELD_OUT_FOLD), featurized="true"
    )
    with atomic_overwrite(examples.sparkSession, output_dir) as folder:
        model_path = f"{folder}/{TRAINED_MODEL_DIR}"
        fit_forest(
            materialized_examples.filter(col("fold") != HELD_OUT_FOLD), "label", prior
        ).save(model_path)
        predictions = SavedPipeline.load(model_path).predict(held_out)
        write_csv_file(
            error_metrics(predictions), f"{folder}/{HELD_OUT_ERROR_CSV}", "n_structures"
        )
    return predictions.select("structure_id", "label", "prediction")
