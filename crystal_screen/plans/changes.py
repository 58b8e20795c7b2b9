"""Queries over the stored file change feed. The streaming jobs replay it in multiple micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.jobs.incremental import PredictionTable
from crystal_screen.plans.inputs import Inputs
from crystal_screen.sources.tables import read_table
from crystal_screen.storage import new_temp_path
from crystal_screen.streaming.monitoring import (
    ErrorMonitor,
    FileCatalog,
    RepairTimes,
    RunSessions,
)
from crystal_screen.streaming.scoring import InferenceQueue, Predictions, TopCandidates


def _read_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_events")


def upsert_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the initial CIF files, merge in the change feed, and return the result for each current file."""
    inputs = Inputs(spark, data_dir)
    table = PredictionTable(
        spark, new_temp_path(spark, "current"), inputs.elements, inputs.model()
    )
    table.load(inputs.cif_files())
    table.merge(_read_file_events(spark, data_dir))
    return table.read().select("path", "version_ts", "event_id", "stage", "prediction")


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring result for each put event exactly once."""
    inputs = Inputs(spark, data_dir)
    job = Predictions(
        spark, new_temp_path(spark, "predictions"), inputs.elements, inputs.model()
    )
    predictions_df = job.replay(_read_file_events(spark, data_dir))
    return predictions_df.select(
        "event_id", "path", "event_ts", "stage", "formula", "prediction"
    )


def stream_inference_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the parseable files from put events for inference, deduplicated by content."""
    queue_df = InferenceQueue(spark, new_temp_path(spark, "queue")).replay(
        _read_file_events(spark, data_dir)
    )
    return queue_df.select("sha256", "path", "formula", "n_atoms", "has_warning")


def stream_top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten predictions per source, using the current version of each changed file."""
    inputs = Inputs(spark, data_dir)
    job = TopCandidates(
        spark, new_temp_path(spark, "ranking"), inputs.elements, inputs.model()
    )
    return job.replay(_read_file_events(spark, data_dir))


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable and failed put events per source and hour."""
    return ErrorMonitor(spark, new_temp_path(spark, "monitor")).replay(
        _read_file_events(spark, data_dir)
    )


def stream_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each changed file."""
    return FileCatalog(spark, new_temp_path(spark, "catalog")).replay(
        _read_file_events(spark, data_dir)
    )


def stream_run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each run's put events to reveal stalls and periods of empty output."""
    return RunSessions(spark, new_temp_path(spark, "sessions")).replay(
        _read_file_events(spark, data_dir)
    )


def stream_repair_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unparseable put event to the rewrite that repaired the file within a day, if any."""
    return RepairTimes(spark, new_temp_path(spark, "repairs")).replay(
        _read_file_events(spark, data_dir)
    )
