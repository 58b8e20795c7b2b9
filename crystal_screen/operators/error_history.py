"""Track logged failures across batches, retries and reprocessing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crystal_screen.functions import sql
from crystal_screen.functions.paths import (
    SOURCE,
    extract_file_name,
    normalize_separators,
)
from crystal_screen.functions.text import IS_EMPTY
from crystal_screen.operators.changes import IS_CHANGE, get_latest_changes
from crystal_screen.operators.ordering import with_previous
from crystal_screen.operators.prefilter import prefilter_by_key
from crystal_screen.operators.skew import join_summary, salted_join
from crystal_screen.sources.cif import HAS_WARNING, parse_cif
from crystal_screen.storage import materialize

_TRACEBACK_FRAME_PATTERN = r'(?s)\A *File "(.*?)", line [0-9]+, in (.*)\z'
_FAILURE_STATES = ("new", "persisting", "returned", "resolved")


def compare_runs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare error counts per category between two diagnoses. A missing category counts as 0."""
    counts = sql.aggregate(before, ["category"], n_before="count(*)").join(
        sql.aggregate(after, ["category"], n_after="count(*)"), "category", "full"
    )
    return sql.add(counts.fillna(0), change="n_after - n_before")


def compare_batches(diagnosis: DataFrame, batches: DataFrame) -> DataFrame:
    """Compare each batch's error counts per category with those of the previous batch."""
    batch_pairs = _with_previous_batch(batches).filter("previous_batch_id IS NOT NULL")
    exploded_pairs = batch_pairs.selectExpr(
        "*", "explode(array(previous_batch_id, batch_id)) AS logged_in"
    )
    counts = diagnosis.groupBy(col("batch_id").alias("logged_in"), "category").count()
    comparison = sql.aggregate(
        counts.join(exploded_pairs, "logged_in"),
        ["batch_id", "category", "previous_batch_id"],
        n_before="sum(if(logged_in = previous_batch_id, count, 0))",
        n_after="sum(if(logged_in = batch_id, count, 0))",
    )
    return sql.add(comparison, change="n_after - n_before")


def count_failure_transitions(errors: DataFrame, batches: DataFrame) -> DataFrame:
    """Count the files with new, persisting, returned and resolved failures in each batch."""
    batch_sequence = _with_adjacent_batches(batches)
    failures = _with_normalised_path(errors).select("path", "batch_id").distinct()
    file_window = "OVER (PARTITION BY path ORDER BY started_at, batch_id)"
    history = sql.add(
        join_summary(failures, batch_sequence, ["batch_id"], "inner"),
        last_failed=f"lag(batch_id) {file_window}",
        next_failed=f"lead(batch_id) {file_window}",
    )
    current_state = "if(last_failed IS NULL, 'new', if(last_failed = previous_batch_id, 'persisting', 'returned'))"
    next_state = "if(next_failed = next_batch_id, NULL, 'resolved')"
    counts = sql.aggregate(
        history.selectExpr(
            f"stack(2, batch_id, {current_state}, next_batch_id, {next_state}) AS (batch_id, state)"
        ),
        ["batch_id"],
        n_failing="count_if(state != 'resolved')",
        **{f"n_{state}": f"count_if(state = '{state}')" for state in _FAILURE_STATES},
    )
    return batch_sequence.select("batch_id").join(counts, "batch_id", "left").fillna(0)


def group_by_traceback_signature(errors: DataFrame) -> DataFrame:
    """Group failures by exception type and the file and function that raised it."""
    frame_pattern = sql.text(_TRACEBACK_FRAME_PATTERN)
    last_frame_pos = f"array_max(transform(lines, (line, i) -> if(line RLIKE {frame_pattern}, i + 1, NULL)))"
    traceback_tail = sql.let(
        "lines",
        r"split(traceback, '\r?\n')",
        f"slice(lines, {last_frame_pos}, size(lines))",
    )
    message = r"get(filter(ending, (line, i) -> i > 0 AND line RLIKE '\\A[^ \t]'), 0)"
    frame_path = normalize_separators(f"regexp_extract(ending[0], {frame_pattern}, 1)")
    signature = {
        "exception": f"substring_index({message}, ':', 1)",
        "file_name": extract_file_name(frame_path),
        "function_name": f"regexp_extract(ending[0], {frame_pattern}, 2)",
    }
    with_signature = sql.add(
        sql.with_columns_once(errors, ending=traceback_tail), **signature
    )
    return sql.aggregate(
        with_signature.fillna("", subset=list(signature)),
        list(signature),
        n_errors="count(*)",
        n_files=f"count(DISTINCT {normalize_separators('path')})",
        first_seen="min(logged_at)",
        last_seen="max(logged_at)",
    )


def find_retry_candidates(errors: DataFrame, files: DataFrame) -> DataFrame:
    """Return files with logged failures that now contain a valid structure.

    Files are prefiltered by logged path and parsed before the join, so only validation results are shuffled.
    """
    error_log = _with_normalised_path(errors)
    history = sql.aggregate(
        error_log,
        ["path"],
        n_errors="count(*)",
        n_batches="count(DISTINCT batch_id)",
        last_logged_at="max(logged_at)",
        last_error="min_by(error, struct(-unix_micros(logged_at), error IS NULL, error))",
    )
    candidates = prefilter_by_key(
        files.filter(f"NOT {IS_EMPTY}").select("path", "text"), error_log, "path"
    )
    return history.join(
        parse_cif(candidates).filter("reason IS NULL").select("path", "has_warning"),
        "path",
    )


def build_reprocess_queue(errors: DataFrame, files: DataFrame) -> DataFrame:
    """Return logged files whose post-processing failed and must be rerun."""
    history = sql.aggregate(
        _with_normalised_path(errors),
        ["path"],
        n_errors="count(*)",
        first_logged_at="min(logged_at)",
        last_logged_at="max(logged_at)",
    )
    flagged = files.filter(f"size_bytes != 0 AND {HAS_WARNING}")
    return flagged.selectExpr("path", SOURCE, "run_id", "modified_at").join(
        history, "path"
    )


def get_reprocess_results(queue: DataFrame, events: DataFrame) -> DataFrame:
    """Return each queued file's status: ``waiting``, ``deleted``, ``fixed`` or ``still_failing``."""
    queued = materialize(queue.select("path", "modified_at"))
    status = """CASE WHEN op = 'delete' THEN 'deleted'
                     WHEN reason IS NULL AND NOT has_warning THEN 'fixed'
                     ELSE 'still_failing' END AS status"""
    parsed_events = parse_cif(
        prefilter_by_key(events.filter(IS_CHANGE), queued, "path")
    )
    event_statuses = materialize(
        parsed_events.selectExpr("path", "op", "event_id", "event_ts", status)
    )
    changes = salted_join(event_statuses, queued, ["path"], "inner").filter(
        "event_ts >= modified_at"
    )
    attempts = sql.aggregate(
        changes.filter("op = 'put'"), ["path"], n_attempts="count(DISTINCT event_id)"
    )
    latest = get_latest_changes(changes).select("path", "status", "event_ts")
    return (
        queued.join(latest, "path", "left")
        .join(attempts, "path", "left")
        .fillna({"status": "waiting", "n_attempts": 0})
        .selectExpr("path", "status", "n_attempts", "event_ts AS changed_at")
    )


def _with_normalised_path(errors: DataFrame) -> DataFrame:
    return sql.add(errors.filter("path IS NOT NULL"), path=normalize_separators("path"))


def _with_previous_batch(batches: DataFrame) -> DataFrame:
    order_cols = ["started_at", "batch_id"]
    return with_previous(
        batches.select(order_cols), [], order_cols, "batch_id", "previous_batch_id"
    )


def _with_adjacent_batches(batches: DataFrame) -> DataFrame:
    """Add ``previous_batch_id`` and ``next_batch_id``, ordering batches by start time."""
    previous_ids = _with_previous_batch(batches)
    next_ids = previous_ids.selectExpr(
        "previous_batch_id AS batch_id", "batch_id AS next_batch_id"
    )
    return materialize(previous_ids.join(next_ids, "batch_id", "left"))
