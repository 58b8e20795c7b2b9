"""Score files and write the predictions, compact failure log and debug failure log as CSV."""

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.functions import sql
from crystal_screen.functions.paths import extract_source
from crystal_screen.models.examples import select_complete_features
from crystal_screen.models.shapley import explain_trees
from crystal_screen.models.trees import TreeEnsemble
from crystal_screen.operators.elements import Elements
from crystal_screen.operators.scoring import Model, outcomes, split_outcomes
from crystal_screen.schemas import FAILURES_SCHEMA, PREDICTIONS_SCHEMA
from crystal_screen.sources.cif import CIF_GLOB, parse_cif
from crystal_screen.sources.commits import atomic_overwrite
from crystal_screen.sources.csv_files import read_csv, write_csv
from crystal_screen.sources.file_tree import FileSource, as_file_table
from crystal_screen.sources.xyz import read_frames
from crystal_screen.storage import (
    materialize,
    materialized,
    run_concurrently,
    write_table,
)

PREDICTIONS_CSV = "predictions"
FAILURES_CSV = "failures"
DEBUG_FAILURES_CSV = "failures_debug"
CONTRIBUTIONS_TABLE = "contributions"


def predict_cif(
    spark: SparkSession,
    files: FileSource,
    elements: Elements,
    model: Model,
    output_dir: str,
) -> DataFrame:
    """Score a directory tree or table of CIF files. Each file produces either a prediction or a failure."""
    structures = parse_cif(as_file_table(spark, files, CIF_GLOB))
    with atomic_overwrite(spark, output_dir) as folder:
        write_outcomes(materialize(outcomes(structures, elements, model)), folder)
    return read_outcomes(spark, folder)


def predict_xyz(
    spark: SparkSession,
    files: FileSource,
    elements: Elements,
    model: Model,
    output_dir: str,
) -> DataFrame:
    """Score every frame of extended-XYZ files. A file with no frames produces a single failure."""
    structures = read_frames(spark, files)
    with atomic_overwrite(spark, output_dir) as folder:
        write_outcomes(materialize(outcomes(structures, elements, model)), folder)
    return read_outcomes(spark, folder)


def explain_cif(
    spark: SparkSession,
    files: FileSource,
    elements: Elements,
    model: Model,
    output_dir: str,
) -> DataFrame:
    """Write and return the feature ``contributions`` to a tree ensemble's prediction for each file.

    The baseline is the average over these files. Files with missing features are excluded.
    """
    if not isinstance(model, TreeEnsemble):
        raise ValueError(
            "Only a model that is stored as a table of tree nodes can be explained."
        )
    complete_features = select_complete_features(
        parse_cif(as_file_table(spark, files, CIF_GLOB)), elements, "path"
    )
    with materialized(complete_features) as features, atomic_overwrite(
        spark, output_dir
    ) as folder:
        return write_table(
            explain_trees(features, model, ["path"]), f"{folder}/{CONTRIBUTIONS_TABLE}"
        )


def write_outcomes(materialized_outcomes: DataFrame, folder: str) -> None:
    predictions, failures = split_outcomes(materialized_outcomes)
    run_concurrently(
        materialized_outcomes.sparkSession,
        lambda: write_csv(predictions, f"{folder}/{PREDICTIONS_CSV}"),
        lambda: write_failures(failures, folder),
    )


def write_failures(failures: DataFrame, folder: str) -> None:
    """Write the failures to a compact CSV without tracebacks and to a debug CSV with them."""
    run_concurrently(
        failures.sparkSession,
        lambda: write_csv(failures.drop("traceback"), f"{folder}/{FAILURES_CSV}"),
        lambda: write_csv(failures, f"{folder}/{DEBUG_FAILURES_CSV}"),
    )


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions and compact failures into a single DataFrame."""
    predictions = read_csv(spark, f"{folder}/{PREDICTIONS_CSV}", PREDICTIONS_SCHEMA)
    failures = read_csv(spark, f"{folder}/{FAILURES_CSV}", FAILURES_SCHEMA)
    all_outcomes = predictions.unionByName(failures, allowMissingColumns=True)
    return sql.add(all_outcomes, source=extract_source("path"))
