"""Queries against their statement in DuckDB SQL."""

import pytest

from crystal_screen.plans import (
    changes,
    changes_sql,
    failures,
    failures_sql,
    generation,
    generation_sql,
    structures,
    structures_sql,
)
from tests.support import assert_matches_duckdb

SQL_BY_FUNCTION = {
    failures.diagnose_failed_files: failures_sql.FAILURE_DIAGNOSIS,
    failures.render_error_report: failures_sql.REPORT_ENTRIES,
    failures.compact_error_report: failures_sql.ERRORS_BY_SOURCE_AND_CATEGORY,
    failures.write_debug_errors: failures_sql.EXPORTED_LOG,
    failures.error_total: failures_sql.ERROR_TOTAL,
    failures.errors_by_category: failures_sql.ERRORS_BY_CATEGORY,
    failures.errors_by_source: failures_sql.ERRORS_BY_SOURCE,
    failures.top_messages: failures_sql.TOP_MESSAGES,
    failures.example_files: failures_sql.EXAMPLE_FILES,
    failures.top_categories: failures_sql.TOP_CATEGORIES,
    failures.sample_failures_for_review: failures_sql.REVIEW_SAMPLE,
    failures.compare_error_batches: failures_sql.BATCH_COMPARISON,
    failures.failure_transitions: failures_sql.FAILURE_TRANSITIONS,
    failures.traceback_signatures: failures_sql.TRACEBACK_SIGNATURES,
    failures.reprocess_queue: failures_sql.REPROCESS_QUEUE,
    generation.missing_samples: generation_sql.MISSING_SAMPLES,
    generation.consolidate_snapshots: generation_sql.CONSOLIDATED_SNAPSHOTS,
    generation.duplicate_file_contents: generation_sql.DUPLICATE_CONTENTS,
    structures.validate_structures: structures_sql.VALIDITY,
    structures.normalize_site_order: structures_sql.ORDERED_SITES,
    structures.structure_composition: structures_sql.COMPOSITION,
    structures.duplicate_structures: structures_sql.DUPLICATE_STRUCTURES,
    changes.stream_file_catalog: changes_sql.FILE_CATALOG,
    changes.stream_run_sessions: changes_sql.RUN_SESSIONS,
}


@pytest.mark.parametrize("query", SQL_BY_FUNCTION)
def test_query_equals_its_sql(run, database, query):
    assert_matches_duckdb(run(query), database.sql(SQL_BY_FUNCTION[query]))
