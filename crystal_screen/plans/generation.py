"""Queries that analyze the output of structure generators and their runs."""

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.models.evaluation import prediction_summary
from crystal_screen.operators import coverage, generation_runs
from crystal_screen.operators.equivalence import match_equivalent
from crystal_screen.operators.scoring import with_prediction
from crystal_screen.plans.inputs import Inputs
from crystal_screen.sources.cif import parse_cif
from crystal_screen.sources.tables import read_table


def run_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's yield of usable files and compare it with the source's previous run."""
    return generation_runs.compute_run_yield(Inputs(spark, data_dir).cif_files())


def missing_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing samples from numbering gaps, since files that were never written appear in no error log."""
    return generation_runs.find_missing_samples(
        read_table(spark, data_dir, "cif_files")
    )


def consolidate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one file per sample, falling back to a snapshot if the final file is empty or missing."""
    return generation_runs.consolidate_snapshots(
        read_table(spark, data_dir, "cif_files")
    )


def duplicate_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with identical content and the storage that deduplication would save."""
    return generation_runs.find_duplicate_contents(
        read_table(spark, data_dir, "cif_files")
    )


def requested_formula_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a prompted source generates the formula requested in the file name."""
    return generation_runs.compute_formula_fidelity(Inputs(spark, data_dir).cif_files())


def condition_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize predicted moments by source and by the generation condition in the file name."""
    inputs = Inputs(spark, data_dir)
    final_files_df = generation_runs.select_conditioned_files(
        inputs.cif_files()
    ).filter("snapshot_no IS NULL")
    scored_df = with_prediction(
        parse_cif(final_files_df), inputs.elements, inputs.model()
    )
    return prediction_summary(scored_df, "source", "condition_no")


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sources by how many of their files are parseable, plausible, distinct and novel."""
    inputs = Inputs(spark, data_dir)
    return coverage.build_source_scorecard(
        parse_cif(inputs.cif_files()), inputs.valid_structures()
    )


def _match_archive(inputs: Inputs, table: str) -> DataFrame:
    valid_df = parse_cif(inputs.table(table, spread_by="path")).filter("reason IS NULL")
    matches_df = match_equivalent(valid_df, inputs.valid_structures())
    return matches_df.selectExpr(
        "path", "formula", "structure_id IS NOT NULL AS is_known", "structure_id"
    )


def match_equivalent_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each valid file to the ID of an equivalent archived structure, if any, regardless of cell choice."""
    return _match_archive(Inputs(spark, data_dir), "cif_files")


def match_resubmitted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag resubmitted files that are equivalent to an archived structure and need no further review."""
    return _match_archive(Inputs(spark, data_dir), "resubmitted_files")


def element_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each element per source."""
    return coverage.compute_element_prevalence(
        Inputs(spark, data_dir).valid_structures()
    )


def approx_distinct_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct formulas and chemical systems, per source and overall."""
    return coverage.estimate_distinct_formulas(
        Inputs(spark, data_dir).valid_structures()
    )
