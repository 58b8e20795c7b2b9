"""Small test cases with hand-computed expected results. All paths and logs are synthetic."""

from hashlib import sha256

import pytest

from crystal_screen.operators import error_history, generation_runs
from crystal_screen.operators.diagnosis import diagnose, sample_for_review
from crystal_screen.operators.error_report import get_top_categories
from crystal_screen.storage import materialize
from tests.builders import at, file, make_logged_error
from tests.support import assert_rows_equal, table

# Batches started in the order 7, 3, 9, 5; batch 9 had no failures. File "s/a" is empty and "s/c" is missing.
BATCHES = [
    {"batch_id": batch_id, "started_at": at(days=day)}
    for day, batch_id in enumerate((7, 3, 9, 5))
]
INGESTION_LOG_ROWS = [
    (7, "s\\a"),
    (7, "s/a"),
    (7, "s/b"),
    (3, "s/a"),
    (3, "s/c"),
    (5, "s/b"),
]


@pytest.fixture(scope="module")
def diagnosis(spark):
    errors_df = table(
        spark,
        "prediction_errors",
        [
            make_logged_error(path, batch_id=batch_id)
            for batch_id, path in INGESTION_LOG_ROWS
        ],
    )
    return materialize(
        diagnose(
            errors_df, table(spark, "cif_files", [file("s/a", ""), file("s/b", "junk")])
        )
    )


def test_compares_batches_in_start_time_order(spark, diagnosis):
    assert_rows_equal(
        error_history.compare_batches(
            diagnosis, table(spark, "prediction_batches", BATCHES)
        ),
        [
            (3, "empty_file", 7, 2, 1, -1),
            (3, "no_structures_parsed", 7, 1, 0, -1),
            (3, "file_not_found", 7, 0, 1, 1),
            (9, "empty_file", 3, 1, 0, -1),
            (9, "file_not_found", 3, 1, 0, -1),
            (5, "no_structures_parsed", 9, 0, 1, 1),
        ],
    )


def test_counts_new_persistent_recurring_and_resolved_failures(spark, diagnosis):
    assert_rows_equal(
        error_history.count_failure_transitions(
            diagnosis, table(spark, "prediction_batches", BATCHES)
        ),
        [
            (7, 2, 2, 0, 0, 0),
            (3, 2, 1, 1, 0, 1),
            (9, 0, 0, 0, 0, 2),
            (5, 1, 0, 0, 1, 0),
        ],
    )


def test_ranks_categories_with_percentage_of_total(diagnosis):
    assert_rows_equal(
        get_top_categories(diagnosis, 2).select(
            "rank", "category", "n", "share", "example_path"
        ),
        [
            (1, "empty_file", 3, 50.0, "s/a"),
            (2, "no_structures_parsed", 2, 33.33, "s/b"),
        ],
    )


def test_review_sample_is_weighted_by_stratum_size(spark):
    # The SHA-256 digests of a, b and c start with ca, 3e and 2e.
    rows = [("s", "big", path) for path in ("a", "b", "c", "c", None)] + [
        ("s", "small", "a")
    ]
    sample_df = sample_for_review(
        spark.createDataFrame(rows, "source string, category string, path string"),
        size=2,
    )
    assert_rows_equal(
        sample_df,
        [
            ("s", "big", 1, "c", 3, 1.5),
            ("s", "big", 2, "b", 3, 1.5),
            ("s", "small", 1, "a", 1, 1.0),
        ],
    )


def test_groups_tracebacks_by_exception_type_and_last_frame(spark):
    traceback_template = 'Traceback:\n  File "main.py", line 1, in run\n  File "C:\\lib\\cif.py", line {}, in parse\n    code\n{}'
    rows = [
        make_logged_error(
            "a",
            traceback=traceback_template.format(5, "ValueError: one"),
            logged_at=at(days=1),
        ),
        make_logged_error(
            "a", traceback=traceback_template.format(9, "ValueError: two: three")
        ),
        make_logged_error("b", traceback=traceback_template.format(5, "KeyError")),
        make_logged_error("c"),
    ]
    assert_rows_equal(
        error_history.group_by_traceback_signature(
            table(spark, "prediction_errors", rows)
        ),
        [
            ("ValueError", "cif.py", "parse", 2, 1, at(), at(days=1)),
            ("KeyError", "cif.py", "parse", 1, 1, at(), at()),
            ("", "", "", 1, 1, at(), at()),
        ],
    )


def test_reports_sequence_gaps_as_missing_samples(spark):
    paths = [
        "r/g_2.cif",
        "r/g_003.cif",
        "r/g_3.cif",
        "r/g_7.cif",
        "r/g_9.cif",
        "r/g_8.CIF",
        "q/g_5.cif",
    ]
    gaps_df = generation_runs.find_missing_samples(
        table(spark, "cif_files", [file(path, "") for path in paths])
    )
    assert_rows_equal(gaps_df, [("r/g_", 4, 6, 3), ("r/g_", 8, 8, 1)])


def test_recovers_sample_from_latest_non_empty_snapshot(spark):
    content_by_name = {
        "FM0_1": "x",
        "FM0_5_1": "y",
        "FM0_2": "",
        "FM0_9_2": "z",
        "FM0_10_2": "z",
        "FM0_11_2": None,
        "FM1_2": "",
    }
    files_df = table(
        spark,
        "cif_files",
        [file(f"r/{name}.cif", content) for name, content in content_by_name.items()],
    )
    assert_rows_equal(
        generation_runs.consolidate_snapshots(files_df),
        [
            ("r", 0, 1, "r/FM0_1.cif", "final", 2, 2),
            ("r", 0, 2, "r/FM0_10_2.cif", "recovered", 4, 1),
            ("r", 1, 2, "r/FM1_2.cif", "lost", 1, 0),
        ],
    )


def test_content_deduplication_keeps_oldest_file(spark):
    rows = [file("a", "é", 1), file("b", "é", 1, at(days=-20)), file("c", "é")]
    rows += [file("d", "É"), file("e", ""), file("f", "")]
    duplicates_df = generation_runs.find_duplicate_contents(
        table(spark, "cif_files", rows)
    )
    assert_rows_equal(duplicates_df, [(sha256("é".encode()).hexdigest(), 3, 1, "b", 4)])
