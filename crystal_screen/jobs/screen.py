"""End-to-end screening: score files, diagnose the failures and write the report in a single job."""

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.functions import sql
from crystal_screen.functions.text import TEXT_BYTES
from crystal_screen.jobs.diagnose import read_diagnosis, write_diagnosis, write_report
from crystal_screen.jobs.predict import PREDICTIONS_CSV, write_outcomes
from crystal_screen.operators.diagnosis import (
    DIAGNOSIS_COLUMNS,
    classify_errors,
    with_percentage,
)
from crystal_screen.operators.elements import Elements
from crystal_screen.operators.scoring import Model, outcomes
from crystal_screen.schemas import PREDICTIONS_SCHEMA
from crystal_screen.sources.cif import CIF_GLOB, parse_cif
from crystal_screen.sources.commits import OutputFolder, atomic_overwrite
from crystal_screen.sources.csv_files import read_csv
from crystal_screen.sources.file_tree import FileSource, FileTree, as_file_table
from crystal_screen.storage import materialize, run_concurrently

LISTING_TABLE = "listing"
_LISTING_SCHEMA = "path string, size_bytes bigint, is_stale boolean"
_IS_STALE = (
    "size_bytes IS NULL OR coalesce(size_bytes != listed_bytes, false) AS is_stale"
)


def screen(
    spark: SparkSession,
    files: FileSource,
    elements: Elements,
    model: Model,
    output_dir: str,
) -> DataFrame:
    """Write all scoring and diagnosis outputs, reading each file only once.

    If the files come from a listing with sizes, the ``listing`` table records each file's current ``size_bytes``
    and an ``is_stale`` flag, which is set when the file is missing or its size has changed.

    Returns file counts by source and ``outcome``, which is ``predicted`` or a failure category.
    """
    file_table = as_file_table(spark, files, CIF_GLOB)
    if isinstance(files, DataFrame):
        # Derive the size from the text to detect empty files. It is null only if the file could not be opened.
        file_table = sql.with_columns_once(
            file_table, size_bytes=f"if(size_bytes IS NULL, NULL, {TEXT_BYTES})"
        )
    size_columns = [
        name for name in ("size_bytes", "listed_bytes") if name in file_table.columns
    ]
    results = classify_errors(
        materialize(outcomes(parse_cif(file_table), elements, model, *size_columns))
    )
    failures = results.filter("stage IS NOT NULL")
    diagnosis = failures.select(*DIAGNOSIS_COLUMNS, "frame", "stage", "detail")
    with atomic_overwrite(spark, output_dir) as folder:
        run_concurrently(
            spark,
            lambda: write_report(diagnosis, folder),
            lambda: write_diagnosis(diagnosis, folder),
            lambda: write_outcomes(results, folder),
        )
        if "listed_bytes" in size_columns:
            results.selectExpr("path", "size_bytes", _IS_STALE).write.parquet(
                f"{folder}/{LISTING_TABLE}"
            )

    outcome_counts = sql.aggregate(
        sql.add(results, outcome="if(stage IS NULL, 'predicted', category)"),
        ["source", "outcome"],
        n_files="count(*)",
        n_failed="nullif(count(stage), 0)",
        example_path="min(path)",
    )
    return with_percentage(outcome_counts, "n_failed").select(
        "source", "outcome", "n_files", "share", "example_path"
    )


def screen_listed_files(
    root: str, listing: DataFrame, elements: Elements, model: Model, output_dir: str
) -> DataFrame:
    """Run :func:`screen` on every file in a ``listing`` of ``path`` and ``size_bytes``, regardless of file name.

    The directory tree is not listed, and file contents go directly to the parser. Returns one row per listed
    path, read back from the outputs: ``size_bytes``, ``is_stale``, and either the ``prediction`` or the
    ``stage`` and ``category`` of the failure. A missing file fails with ``file_not_found``.
    """
    spark = listing.sparkSession
    screen(
        spark,
        FileTree(root, listing.select("path", "size_bytes"), pattern="*"),
        elements,
        model,
        output_dir,
    )
    output = OutputFolder(spark, output_dir)
    predictions = read_csv(
        spark, f"{output.current()}/{PREDICTIONS_CSV}", PREDICTIONS_SCHEMA
    ).select("path", "prediction")
    failures = read_diagnosis(spark, output_dir).select("path", "stage", "category")
    results = output.read(LISTING_TABLE, _LISTING_SCHEMA).join(
        predictions.unionByName(failures, True), "path"
    )
    return results.select(
        "path", "size_bytes", "is_stale", "stage", "prediction", "category"
    )
