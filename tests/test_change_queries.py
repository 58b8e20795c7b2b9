"""Test queries over the replayed change feed against brute-force reference implementations."""

import pytest

from crystal_screen.plans import changes
from tests.brute_force import feed
from tests.support import assert_rows_equal


def test_upsert_changed_files(run, data):
    latest_by_path = {s.path: (s.modified_at, None, s) for s in data.cif_files}
    for event in data.changes:
        if (
            event.path not in latest_by_path
            or event.event_ts >= latest_by_path[event.path][0]
        ):
            latest_by_path[event.path] = (
                event.event_ts,
                event.event_id,
                event.op == "put" and event,
            )
    expected = [
        (path, ts, event_id, s.stage, s.prediction)
        for path, (ts, event_id, s) in latest_by_path.items()
        if s
    ]
    assert_rows_equal(run(changes.upsert_changed_files), expected)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (changes.stream_predictions, feed.predictions),
        (changes.stream_top_candidates, feed.top_candidates),
        (changes.stream_error_monitor, feed.error_monitor),
        (changes.stream_file_catalog, feed.file_catalog),
        (changes.stream_run_sessions, feed.run_sessions),
        (changes.stream_repair_times, feed.repair_times),
    ],
)
def test_replayed_stream(run, data, query, expected):
    assert_rows_equal(run(query), expected(data.changes))


def test_replayed_inference_queue(run, data):
    assert_rows_equal(
        run(changes.stream_inference_queue).drop("path"),
        feed.inference_queue(data.changes),
    )
