"""Queries over the prediction error log."""

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.jobs import diagnose as diagnose_job
from crystal_screen.jobs.predict import DEBUG_FAILURES_CSV, write_failures
from crystal_screen.operators import diagnosis, error_history, error_report
from crystal_screen.plans.inputs import Inputs
from crystal_screen.schemas import ERROR_LOG_SCHEMA
from crystal_screen.sources.commits import atomic_overwrite
from crystal_screen.sources.csv_files import read_csv
from crystal_screen.sources.tables import read_table
from crystal_screen.storage import materialize, new_temp_path


def _read_errors_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.table("prediction_errors"), inputs.table("cif_files")


def _diagnose_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.diagnose(*_read_errors_and_files(spark, data_dir))


def _materialize_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _diagnose_failures(spark, data_dir).select(
            "path", "source", "error", "category"
        )
    )


def diagnose_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged failure by inspecting its file, and write the detailed and compact diagnoses."""
    errors_df, files_df = _read_errors_and_files(spark, data_dir)
    diagnosis_df = diagnose_job.diagnose_failures(
        spark, errors_df, files_df, new_temp_path(spark, "diagnosis")
    )
    return diagnosis_df.select("batch_id", *diagnosis.DIAGNOSIS_COLUMNS)


def locate_parse_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of the missing or invalid values in each unparseable CIF file, with line numbers."""
    return diagnose_job.list_faults(
        spark, Inputs(spark, data_dir).cif_files(), new_temp_path(spark, "faults")
    )


def render_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Markdown error report and return one row per entry."""
    with atomic_overwrite(spark, new_temp_path(spark, "report")) as output_dir:
        return diagnose_job.write_report(
            _materialize_diagnosis(spark, data_dir), output_dir
        )


def compact_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failure counts per source and category to a single CSV file and return them."""
    report_df = materialize(
        diagnosis.build_compact_report(_materialize_diagnosis(spark, data_dir))
    )
    with atomic_overwrite(spark, new_temp_path(spark, "report")) as output_dir:
        diagnose_job.write_compact_report(report_df, output_dir)
    return report_df


def write_debug_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the error log as compact and debug CSVs, then read back and return the debug CSV."""
    with atomic_overwrite(spark, new_temp_path(spark, "error-log")) as output_dir:
        write_failures(read_table(spark, data_dir, "prediction_errors"), output_dir)
    return read_csv(spark, f"{output_dir}/{DEBUG_FAILURES_CSV}", ERROR_LOG_SCHEMA)


def error_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all logged failures."""
    return error_report.count_errors(read_table(spark, data_dir, "prediction_errors"))


def errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged failures per category, with rank, share of total and hint."""
    return error_report.count_errors_by_category(_diagnose_failures(spark, data_dir))


def errors_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged failures per source, with rank and share of total."""
    errors_df = read_table(spark, data_dir, "prediction_errors")
    return error_report.count_errors_by_source(diagnosis.with_logged_source(errors_df))


def top_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent original error messages per failure category."""
    return error_report.get_top_messages(_diagnose_failures(spark, data_dir))


def example_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three example files per failure category."""
    return error_report.get_example_files(_diagnose_failures(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest failure categories, each with its most frequent message and an example file."""
    return error_report.get_top_categories(_materialize_diagnosis(spark, data_dir))


def sample_failures_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to twenty failed files per source and category, with weights."""
    return diagnosis.sample_for_review(_diagnose_failures(spark, data_dir))


def compare_error_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's failure counts per category with those of the previous batch."""
    batches_df = read_table(spark, data_dir, "prediction_batches")
    return error_history.compare_batches(
        _diagnose_failures(spark, data_dir), batches_df
    )


def failure_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files with new, persisting, recurring and resolved failures in each batch."""
    inputs = Inputs(spark, data_dir)
    errors_df = inputs.table("prediction_errors")
    batches_df = inputs.table("prediction_batches")
    return error_history.count_failure_transitions(errors_df, batches_df)


def traceback_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by exception type and location, since the same message can have several causes."""
    errors_df = read_table(spark, data_dir, "prediction_errors", spread_by="logged_at")
    return error_history.group_by_traceback_signature(errors_df)


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously failed files that now parse and can be rescored."""
    return error_history.find_retry_candidates(*_read_errors_and_files(spark, data_dir))


def reprocess_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the reprocessing queue of logged files whose post-processing failed."""
    errors_df, files_df = _read_errors_and_files(spark, data_dir)
    return diagnose_job.write_reprocess_queue(
        errors_df, files_df, new_temp_path(spark, "reprocess")
    )


def reprocess_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files queued for reprocessing have since been fixed, deleted, or rewritten but still fail."""
    queue_df = error_history.build_reprocess_queue(
        *_read_errors_and_files(spark, data_dir)
    )
    return error_history.get_reprocess_results(
        queue_df, read_table(spark, data_dir, "file_events")
    )
