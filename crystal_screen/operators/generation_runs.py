"""Analyse generation runs: yield, missing samples, duplicates and fidelity to the prompt."""

from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.functions.formulas import parse_structural_formula
from crystal_screen.functions.paths import SOURCE, extract_file_name, extract_folder
from crystal_screen.functions.text import IS_EMPTY, TEXT_BYTES, TEXT_SHA256
from crystal_screen.operators.composition import with_composition
from crystal_screen.operators.ordering import with_previous
from crystal_screen.sources.cif import parse_cif

FRACTION_TOLERANCE = 1e-6

_CONDITIONED_NAME_PATTERN = r"FM([0-9]{1,9})(?:_([0-9]{1,9}))?_([0-9]{1,9})\.cif\z"
_NUMBERED_NAME_PATTERN = r"(?<![0-9])([0-9]{1,18})\.cif\z"
_PROMPTED_NAME_PATTERN = (
    r"(?s)\A(?:(.*)_)?((?:[A-Z][a-z]?(?:0*[1-9][0-9]*)?)++)__[0-9]{1,9}\.cif\z"
)

# Aggregates over parsed files: the number of valid files and a breakdown of failures by cause.
YIELD_METRICS = {
    "n_files": "count(*)",
    "n_empty": "count_if(reason = 'empty_file')",
    "n_parsed": "count_if(reason IS NULL)",
    "n_postprocess_failed": "count_if(reason != 'empty_file' AND has_warning)",
    "n_no_structures": "count_if(reason != 'empty_file' AND NOT has_warning)",
    "failure_rate": "count(reason) / count(*)",
}


def compute_run_yield(files: DataFrame) -> DataFrame:
    """Compute :data:`YIELD_METRICS` per source and run, along with the previous run's failure rate."""
    parsed = parse_cif(files.selectExpr(SOURCE, "run_id", "modified_at", "text"))
    runs = sql.aggregate(
        parsed, ["source", "run_id"], started_at="min(modified_at)", **YIELD_METRICS
    )
    return with_previous(
        runs, ["source"], ["started_at", "run_id"], "failure_rate", "previous_rate"
    )


def find_missing_samples(files: DataFrame) -> DataFrame:
    """Find gaps in each series of numbered files, which indicate samples that were never written."""
    digits = f"regexp_extract(path, {sql.text(_NUMBERED_NAME_PATTERN)})"
    numbered_files = sql.with_columns_once(files.select("path"), digits=digits).filter(
        "digits != ''"
    )
    samples = numbered_files.selectExpr(
        "left(path, length(path) - length(digits || '.cif')) AS series",
        "bigint(digits) AS number",
    )
    lagged = with_previous(
        samples.distinct(), ["series"], ["number"], "number", "previous"
    )
    return lagged.filter("number - previous > 1").selectExpr(
        "series",
        "previous + 1 AS first_missing",
        "number - 1 AS last_missing",
        "number - previous - 1 AS n_missing",
    )


def select_conditioned_files(files: DataFrame) -> DataFrame:
    """Select files named ``FM<condition>[_<snapshot>]_<sample>.cif`` and extract the three numbers."""
    pattern = sql.text(_CONDITIONED_NAME_PATTERN)
    number_exprs = {
        name: f"int(nullif(regexp_extract(path, {pattern}, {group}), ''))"
        for group, name in enumerate(
            ("condition_no", "snapshot_no", "sample_no"), start=1
        )
    }
    return sql.add(files.filter(f"path RLIKE {pattern}"), **number_exprs)


def consolidate_snapshots(files: DataFrame) -> DataFrame:
    """Select each sample's final file or, if it is empty or missing, the latest non-empty snapshot."""
    versions = sql.add(
        select_conditioned_files(files),
        folder=extract_folder("path"),
        content=f"if({IS_EMPTY}, NULL, unhex({TEXT_SHA256}))",
    )
    sort_key = sql.struct(
        is_empty="content IS NULL",
        is_snapshot="snapshot_no IS NOT NULL",
        age="-snapshot_no",
        path="path",
    )
    sample_keys = ["folder", "condition_no", "sample_no"]
    return sql.aggregate(
        versions,
        sample_keys,
        chosen=f"min({sort_key})",
        n_files="count(*)",
        n_versions="count(DISTINCT content)",
    ).selectExpr(
        *sample_keys,
        "chosen.path AS chosen_path",
        "if(chosen.is_empty, 'lost', if(chosen.is_snapshot, 'recovered', 'final')) AS status",
        "n_files",
        "n_versions",
    )


def find_duplicate_contents(files: DataFrame) -> DataFrame:
    """Find duplicate files by content hash, with the path to keep and the bytes deduplication would save."""
    digests = sql.add(
        files.filter(f"NOT {IS_EMPTY}"), sha256=TEXT_SHA256, n_bytes=TEXT_BYTES
    )
    return sql.aggregate(
        digests,
        ["sha256"],
        n_files="count(*)",
        n_runs="count(DISTINCT run_id)",
        keep_path="min(struct(modified_at, path)).path",
        redundant_bytes="sum(n_bytes) - max(n_bytes)",
    ).filter("n_files > 1")


def compute_formula_fidelity(files: DataFrame) -> DataFrame:
    """Compute how often files named ``[<family>_]<formula>__<n>.cif`` match the requested formula."""
    file_name = extract_file_name("path")
    pattern = sql.text(_PROMPTED_NAME_PATTERN)
    prompted_files = files.filter(f"{file_name} RLIKE {pattern}").selectExpr(
        f"regexp_extract({file_name}, {pattern}, 1) AS family",
        f"regexp_extract({file_name}, {pattern}, 2) AS formula",
        "text",
    )
    parsed = sql.with_columns_once(
        with_composition(parse_cif(prompted_files)),
        requested=parse_structural_formula("formula"),
    )
    same_elements = "composition.element = requested.element"
    deviations = (
        "zip_with(composition, requested, (c, r) -> abs(c.fraction - r.amount / whole))"
    )
    max_deviation = sql.let(
        "whole", sql.total("requested", "r", "r.amount"), f"array_max({deviations})"
    )
    counts = sql.aggregate(
        parsed,
        ["family", "formula"],
        n_files="count(*)",
        n_parsed="count_if(reason IS NULL)",
        n_same_elements=f"count_if({same_elements})",
        n_on_target=f"count_if({same_elements} AND {max_deviation} <= {FRACTION_TOLERANCE})",
    )
    return sql.add(counts, hit_rate="n_on_target / n_files")
