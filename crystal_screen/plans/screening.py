"""Queries that score structures and select promising candidates."""

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.jobs.predict import predict_cif, predict_xyz
from crystal_screen.jobs.screen import screen
from crystal_screen.models.evaluation import prediction_percentiles
from crystal_screen.models.shapley import explain_trees
from crystal_screen.models.trees import TreeEnsemble
from crystal_screen.operators import coverage, shortlists
from crystal_screen.operators.scoring import select_scored, with_prediction
from crystal_screen.operators.symmetry import with_atoms
from crystal_screen.plans.inputs import Inputs
from crystal_screen.sources.cif import parse_cif
from crystal_screen.storage import materialize, new_temp_path


def predict_cif_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all CIF files, write three CSV outputs, and read back the result for each file."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_temp_path(spark, "predictions")
    results_df = predict_cif(
        spark, inputs.cif_files(), inputs.elements, inputs.model(), output_dir
    )
    return results_df.select(
        "path",
        "source",
        "formula",
        "n_atoms",
        "has_warning",
        "prediction",
        "stage",
        "error",
    )


def predict_xyz_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the frames of all extended-XYZ files, with the same outputs as for CIF files."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_temp_path(spark, "predictions")
    results_df = predict_xyz(
        spark, inputs.xyz_files(), inputs.elements, inputs.model(), output_dir
    )
    return results_df.select(
        "path", "frame", "stage", "formula", "n_atoms", "prediction"
    )


def screen_and_diagnose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and diagnose all CIF files, and report scored file counts and failure reasons per source."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_temp_path(spark, "screening")
    return screen(
        spark, inputs.cif_files(), inputs.elements, inputs.model(), output_dir
    )


def score_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each structure with every stored linear model, returning the prediction or the failed stage."""
    inputs = Inputs(spark, data_dir)
    scored_df = with_prediction(
        inputs.structures(), inputs.elements, inputs.every_model()
    )
    return scored_df.select("structure_id", "model", "stage", "prediction")


def score_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each structure with the stored tree ensemble, including the spread of per-tree predictions."""
    inputs = Inputs(spark, data_dir)
    model = TreeEnsemble(inputs.table("model_nodes"))
    scored_df = with_prediction(inputs.structures(), inputs.elements, model)
    return scored_df.select("structure_id", "stage", "prediction", "spread")


def explain_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values, relative to the mean tree prediction, for each structure with complete features."""
    inputs = Inputs(spark, data_dir)
    features_df = materialize(inputs.complete_structures().drop("source", "fold"))
    return explain_trees(
        features_df, TreeEnsemble(inputs.table("model_nodes")), ["structure_id"]
    )


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty distinct formulas per source, considering only plausible CIF structures."""
    inputs = Inputs(spark, data_dir)
    structures_df = with_atoms(parse_cif(inputs.cif_files()))
    return shortlists.get_top_formulas(
        select_scored(structures_df, inputs.elements, inputs.model())
    )


def pareto_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto front for high moment, low rare-earth content and low density."""
    return shortlists.compute_pareto_front(Inputs(spark, data_dir).scored_structures())


def diverse_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select twenty-five promising, chemically diverse structures for expensive follow-up calculations."""
    return shortlists.select_diverse_shortlist(
        Inputs(spark, data_dir).scored_structures()
    )


def element_pair_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring element pairs with their observed-to-expected frequency and predicted moments."""
    return coverage.compute_element_pair_moments(
        Inputs(spark, data_dir).scored_structures()
    )


def chemical_system_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chemical systems explored so far, each with its coverage and best candidate."""
    inputs = Inputs(spark, data_dir)
    return coverage.build_chemical_system_catalog(
        inputs.labelled(inputs.scored_structures())
    )


def approx_prediction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of predicted moments per source, for setting thresholds."""
    return prediction_percentiles(Inputs(spark, data_dir).scored_structures())
