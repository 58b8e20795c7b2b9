"""Classify failures and write the detailed diagnosis, the compact diagnosis and the Markdown report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crystal_screen.functions import sql
from crystal_screen.functions.paths import normalize_separators
from crystal_screen.jobs.predict import FAILURES_CSV
from crystal_screen.operators.diagnosis import (
    DIAGNOSIS_COLUMNS,
    POSTPROCESS_FAILED,
    build_compact_report,
    diagnose,
)
from crystal_screen.operators.error_history import compare_runs, build_reprocess_queue
from crystal_screen.operators.error_report import (
    render_markdown_report,
    build_report_entries,
)
from crystal_screen.schemas import (
    DIAGNOSIS_SCHEMA,
    ERROR_LOG_SCHEMA,
    FAILURES_SCHEMA,
    parse_column_types,
)
from crystal_screen.sources.cif import CIF_GLOB
from crystal_screen.sources.cif_faults import locate_faults
from crystal_screen.sources.commits import resolve_committed_path, atomic_overwrite
from crystal_screen.sources.csv_files import (
    parse_csv_records,
    read_csv_by_header,
    read_csv_records,
    write_csv,
    write_csv_file,
)
from crystal_screen.sources.file_tree import FileSource, FileTree, as_file_table
from crystal_screen.storage import (
    materialize,
    run_concurrently,
    write_single_file,
    write_table,
    write_tables,
)

DETAILED_CSV = "diagnosis_detailed"
COMPACT_CSV = "diagnosis_compact.csv"
REPORT_FILE = "error_report.md"
REPROCESS_CSV = "reprocess"
QUARANTINE_CSV = "quarantine"
FAULTS_CSV = "faults"
COMPARISON_CSV = "comparison.csv"
LOG_TABLE = "error_log"
MALFORMED_TABLE = "malformed"

_REQUIRED_LOG_COLUMNS = ("path", "error")


def diagnose_failures(
    spark: SparkSession,
    errors: DataFrame | str,
    files: FileSource,
    output_dir: str,
    follow_up: bool = False,
) -> DataFrame:
    """Classify the failures in a table or CSV log by inspecting their files, and return the diagnosis.

    ``errors`` may also be the output directory of a scoring job or of :func:`ingest_error_log`. A CSV header
    must include ``path`` and ``error``; malformed records are written to ``quarantine``.

    A directory tree is not listed: each logged path is opened directly, once. The tree's selection filter also
    applies to the failures. With ``follow_up``, the job also writes the Markdown report and the list of files
    whose post-processing must be rerun.
    """
    errors, malformed_records = (
        _read_log(spark, errors) if isinstance(errors, str) else (errors, None)
    )
    if not isinstance(files, DataFrame):
        tree = FileTree.of(spark, files)
        errors = tree.selection.apply(errors)
        files = tree.look_up(
            errors.selectExpr(f"{normalize_separators('path')} AS path")
        )
    diagnosis = diagnose(errors.drop("traceback"), files)
    extra_columns = [
        name for name in diagnosis.columns if name not in DIAGNOSIS_COLUMNS
    ]
    materialized_diagnosis = materialize(
        diagnosis.select(*DIAGNOSIS_COLUMNS, *extra_columns)
    )
    with atomic_overwrite(spark, output_dir) as folder:
        write_diagnosis(materialized_diagnosis, folder)
        if malformed_records is not None:
            write_csv(malformed_records, f"{folder}/{QUARANTINE_CSV}")
        if follow_up:
            write_report(materialized_diagnosis, folder)
            postprocess_failures = materialized_diagnosis.filter(
                materialized_diagnosis.category == POSTPROCESS_FAILED
            )
            write_csv(
                postprocess_failures.select("path", "source").distinct(),
                f"{folder}/{REPROCESS_CSV}",
            )
    return materialized_diagnosis


def ingest_error_log(
    spark: SparkSession, csv_file: str, output_dir: str, range_bytes: int | None = None
) -> DataFrame:
    """Load one compact or debug failure CSV of any size into the typed ``error_log`` table and return it.

    The file is split across tasks, and no text is shuffled. Each row has a 1-based ``record_no`` and the
    ``line_no`` on which it starts. Schema columns missing from the file are null, and extra columns are
    dropped. Malformed records keep their numbers and are written to the ``malformed`` table with their raw text.
    """
    records = read_csv_records(
        spark, csv_file, ERROR_LOG_SCHEMA, _REQUIRED_LOG_COLUMNS, range_bytes
    )
    present_columns = [
        f"row.{name}"
        for name in parse_column_types(ERROR_LOG_SCHEMA)
        if name in records.schema["row"].dataType.names
    ]
    target_schema = StructType.fromDDL(
        f"record_no bigint, line_no bigint, {ERROR_LOG_SCHEMA}, record string"
    )
    typed_records = records.select(
        "record_no", "line_no", *present_columns, "record"
    ).to(target_schema)
    routed_records = sql.add(
        typed_records, table=f"if(record IS NULL, '{LOG_TABLE}', '{MALFORMED_TABLE}')"
    )
    with atomic_overwrite(spark, output_dir) as folder:
        error_log, _ = write_tables(
            routed_records, folder, "table", [LOG_TABLE, MALFORMED_TABLE]
        )
    return error_log.drop("record")


def _read_log(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame | None]:
    """Return the failures logged at ``path`` and, for CSV input, the malformed records."""
    table_path = resolve_committed_path(spark, path, LOG_TABLE)
    if table_path != path and table_path.endswith(f"/{LOG_TABLE}"):
        return (
            spark.read.schema(
                f"record_no bigint, line_no bigint, {ERROR_LOG_SCHEMA}"
            ).parquet(table_path),
            None,
        )
    return read_csv_by_header(
        spark,
        resolve_committed_path(spark, path, FAILURES_CSV),
        ERROR_LOG_SCHEMA,
        _REQUIRED_LOG_COLUMNS,
    )


def write_diagnosis(materialized_diagnosis: DataFrame, folder: str) -> None:
    run_concurrently(
        materialized_diagnosis.sparkSession,
        lambda: write_csv(materialized_diagnosis, f"{folder}/{DETAILED_CSV}"),
        lambda: write_compact_report(
            build_compact_report(materialized_diagnosis), folder
        ),
    )


def write_compact_report(report: DataFrame, folder: str) -> None:
    write_csv_file(report, f"{folder}/{COMPACT_CSV}", "source", "category")


def write_report(materialized_diagnosis: DataFrame, folder: str) -> DataFrame:
    """Write the Markdown report and return its entries."""
    entries = materialize(build_report_entries(materialized_diagnosis))
    write_single_file(
        entries.sparkSession,
        f"{folder}/{REPORT_FILE}",
        render_markdown_report(entries).write.text,
    )
    return entries


def read_diagnosis(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the detailed diagnosis from the output directory of a diagnosis or screening job."""
    diagnosis, _ = read_csv_by_header(
        spark,
        resolve_committed_path(spark, job_dir, DETAILED_CSV),
        DIAGNOSIS_SCHEMA,
        DIAGNOSIS_COLUMNS,
    )
    return diagnosis


def list_faults(spark: SparkSession, files: FileSource, output_dir: str) -> DataFrame:
    """Write and return the missing or invalid values in each unreadable CIF file, with their locations."""
    faults = materialize(locate_faults(as_file_table(spark, files, CIF_GLOB)))
    with atomic_overwrite(spark, output_dir) as folder:
        write_csv(faults, f"{folder}/{FAULTS_CSV}")
    return faults


def compare_diagnoses(
    spark: SparkSession, before_dir: str, after_dir: str, output_dir: str
) -> DataFrame:
    """Compare the failures per category between the outputs of two diagnosis or screening jobs."""
    before, after = (
        read_diagnosis(spark, job_dir) for job_dir in (before_dir, after_dir)
    )
    comparison = materialize(compare_runs(before, after))
    with atomic_overwrite(spark, output_dir) as folder:
        write_csv_file(comparison, f"{folder}/{COMPARISON_CSV}", "category")
    return comparison


def write_reprocess_queue(
    errors: DataFrame, files: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the ``work_list`` table of logged files whose post-processing failed."""
    with atomic_overwrite(errors.sparkSession, output_dir) as folder:
        return write_table(
            build_reprocess_queue(errors, files).drop("modified_at"),
            f"{folder}/work_list",
        )


def import_failure_logs(
    spark: SparkSession, csv_files: FileSource, output_dir: str
) -> DataFrame:
    """Load many small failure CSV files into a table and quarantine malformed records.

    Returns both valid and malformed rows, with their ``file_name`` and a ``malformed`` flag.
    """
    if isinstance(csv_files, str):
        csv_files = resolve_committed_path(spark, csv_files, FAILURES_CSV)
    files = as_file_table(spark, csv_files, "*.csv").selectExpr(
        "path AS file_name", "text"
    )
    records = materialize(parse_csv_records(files, FAILURES_SCHEMA))
    valid_records = records.filter("NOT malformed").select(
        "file_name", *parse_column_types(FAILURES_SCHEMA)
    )
    malformed_records = records.filter("malformed").select("file_name", "record")
    with atomic_overwrite(spark, output_dir) as folder:
        run_concurrently(
            spark,
            lambda: write_table(valid_records, f"{folder}/failures"),
            lambda: write_table(malformed_records, f"{folder}/quarantine"),
        )
    return records.drop("record")
