"""Classify logged failures. Most share one error message, so the category is derived from the file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, sha2

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import percent
from crystal_screen.functions.paths import extract_source, normalize_separators
from crystal_screen.operators.ordering import top_per_group
from crystal_screen.operators.prefilter import prefilter_by_key
from crystal_screen.operators.skew import salted_join
from crystal_screen.schemas import DIAGNOSIS_SCHEMA, parse_column_types
from crystal_screen.sources.cif import HAS_WARNING
from crystal_screen.storage import materialize

# The failure categories in order of precedence, and the hint that reports show for each.
HINTS = {
    "file_not_found": "File not found.",
    "empty_file": "Generated CIF is empty (0 bytes).",
    "crystallm_postprocess_failed": "CrystaLLM reported post-processing failure.",
    "no_structures_parsed": "Parser could not build any structure from CIF.",
    "other": "See the original error.",
}
FILE_NOT_FOUND, EMPTY_FILE, POSTPROCESS_FAILED, NO_STRUCTURES, OTHER = HINTS

DIAGNOSIS_COLUMNS = tuple(parse_column_types(DIAGNOSIS_SCHEMA))

CATEGORY_EXPR = f"""CASE
    WHEN size_bytes IS NULL THEN '{FILE_NOT_FOUND}'
    WHEN size_bytes = 0 THEN '{EMPTY_FILE}'
    WHEN has_warning THEN '{POSTPROCESS_FAILED}'
    WHEN contains(error, 'no structures') THEN '{NO_STRUCTURES}'
    ELSE '{OTHER}'
END"""


def diagnose(errors: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per logged failure, with its file metadata, ``category`` and ``hint``."""
    return classify_errors(attach_evidence(errors, files))


def with_logged_source(errors: DataFrame) -> DataFrame:
    """Normalise logged paths and errors, and add ``source``."""
    path = f"nullif({normalize_separators('path')}, '')"
    return sql.add(
        errors,
        path=path,
        source=f"coalesce({extract_source(path)}, 'unknown')",
        error="nullif(error, '')",
    )


def attach_evidence(errors: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``source``, and the ``size_bytes`` and ``has_warning`` of the logged file.

    Files are prefiltered by logged path and their text is reduced to a flag before the join, so the
    shuffle scales with the size of the log rather than the corpus.
    """
    error_log = with_logged_source(errors)
    candidates = prefilter_by_key(
        files.select("path", "size_bytes", "text"), error_log, "path"
    ).filter("size_bytes IS NOT NULL")
    return salted_join(
        error_log,
        candidates.selectExpr("path", "size_bytes", f"{HAS_WARNING} AS has_warning"),
        ["path"],
    )


def classify_errors(enriched_errors: DataFrame) -> DataFrame:
    """Add ``category`` and ``hint`` based on ``error``, ``size_bytes`` and ``has_warning``."""
    return with_hint(sql.add(enriched_errors, category=CATEGORY_EXPR))


def with_hint(df: DataFrame, category_col: str = "category") -> DataFrame:
    return sql.add(df, hint=sql.map_lookup(category_col, HINTS))


def with_percentage(counts: DataFrame, count_col: str = "n") -> DataFrame:
    """Add ``share``: each row's count as a percentage of the total."""
    with_total = counts.withColumn("_total", counts.agg(F.sum(count_col)).scalar())
    return sql.add(with_total, share=percent(count_col, "_total")).drop("_total")


def build_compact_report(diagnosis: DataFrame) -> DataFrame:
    """Return the error count, distinct file count and share of all errors per source and category."""
    counts = diagnosis.groupBy("source", "category").agg(
        count("*").alias("n_errors"), count_distinct("path").alias("n_files")
    )
    report = with_percentage(with_hint(counts), "n_errors")
    return report.select("source", "category", "hint", "n_errors", "n_files", "share")


def sample_for_review(diagnosis: DataFrame, size: int = 20) -> DataFrame:
    """Sample up to ``size`` files per source and category, deterministically by path hash.

    ``weight`` is the sampling weight: the number of files that each sampled file represents.
    """
    strata_cols = ["source", "category"]
    files = materialize(
        diagnosis.filter("path IS NOT NULL").select(*strata_cols, "path").distinct()
    )
    strata_sizes = files.groupBy(*strata_cols).agg(count("*").alias("n_files"))
    sample = top_per_group(files, strata_cols, [sha2("path", 256)], size).join(
        strata_sizes, strata_cols
    )
    weight = f"n_files / least(n_files, {size}) AS weight"
    return sample.selectExpr(*strata_cols, "rank", "path", "n_files", weight)
