"""Tests that streaming results are unaffected by out-of-order events, duplicates and crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crystal_screen.storage import materialize
from crystal_screen.streaming import monitoring, scoring
from crystal_screen.streaming.feed import read_event_stream
from tests.brute_force import feed
from tests.brute_force.formats import read_cif
from tests.builders import at, make_cif_text, make_event
from tests.support import assert_rows_equal, table

STREAMING_JOB_CASES = {
    scoring.Predictions: (
        feed.predictions,
        "event_id path event_ts stage formula prediction",
    ),
    scoring.InferenceQueue: (
        feed.inference_queue,
        "sha256 formula n_atoms has_warning",
    ),
    scoring.TopCandidates: (feed.top_candidates, "*"),
    monitoring.ErrorMonitor: (feed.error_monitor, "*"),
    monitoring.FileCatalog: (feed.file_catalog, "*"),
    monitoring.RunSessions: (feed.run_sessions, "*"),
    monitoring.RepairTimes: (feed.repair_times, "*"),
}


@pytest.fixture(scope="module")
def shuffled_feed(data, tmp_path_factory):
    """Write every event twice, in random order, across three Parquet files and return their directory."""
    events = pq.read_table(f"{data.folder}/file_events.parquet")
    indices = 2 * list(range(len(events)))
    random.Random(1).shuffle(indices)
    feed_dir = tmp_path_factory.mktemp("feed")
    for part in range(3):
        pq.write_table(events.take(indices[part::3]), feed_dir / f"{part}.parquet")
    return str(feed_dir)


def test_repair_times_handle_out_of_order_events_on_hot_keys(spark, tmp_path):
    rng = random.Random(2)
    events = [
        make_event(
            event_id,
            rng.choice("abc"),
            make_cif_text() if rng.random() < 0.1 else "",
            at(minutes=30 * rng.randrange(500)),
        )
        for event_id in range(300)
    ]
    sorted_events = sorted(
        map(read_cif, events), key=lambda e: (e.event_ts, e.event_id)
    )
    events_df = materialize(table(spark, "file_events", events).coalesce(1))
    result_df = monitoring.RepairTimes(spark, str(tmp_path)).replay(
        events_df, n_batches=10
    )
    assert_rows_equal(result_df, feed.repair_times(sorted_events))


def test_running_stream_ingests_new_files_and_compacts_output(
    spark, data, shuffled_feed, tmp_path
):
    job = monitoring.FileCatalog(spark, str(tmp_path / "out"))
    job.table.max_parts = 2
    (input_dir := tmp_path / "feed").mkdir()
    query = job.start(
        read_event_stream(spark, str(input_dir), 10),
        every="100 milliseconds",
        state_partitions=2,
    )
    try:
        for batch_id, part_file in enumerate(Path(shuffled_feed).iterdir()):
            (input_dir / part_file.name).hardlink_to(part_file)
            # The first call can return based on a directory listing taken just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.output.last_number() == batch_id
    finally:
        query.stop()
    assert len(job.output.visible()) == 1
    assert_rows_equal(job.result(), feed.file_catalog(data.changes))


def test_compaction_limits_directory_count_for_appended_batches(
    spark, data, inputs, tmp_path
):
    job = scoring.InferenceQueue(spark, str(tmp_path))
    job.max_parts = 2
    queue_df = job.replay(inputs.table("file_events"), n_batches=7)
    assert job.output.last_number() >= 6 and len(job.output.visible()) <= 3
    compute_expected, columns = STREAMING_JOB_CASES[scoring.InferenceQueue]
    assert_rows_equal(queue_df.select(columns.split()), compute_expected(data.changes))


def inject_batch_failure(job, failing_batch_id, after_publishing):
    """Patch the job to fail in the given batch, just before or just after publishing its output."""
    write_batch = job.write_batch
    publish = job.output.publish

    def raise_failure(*_):
        raise InterruptedError("stopped on purpose")

    def write_batch_with_failure(batch_df, batch_id):
        job.output.publish = (
            raise_failure
            if batch_id == failing_batch_id and not after_publishing
            else publish
        )
        write_batch(batch_df, batch_id)
        if batch_id == failing_batch_id:
            raise_failure()

    job.write_batch = write_batch_with_failure
    return job


@pytest.mark.parametrize("kind", STREAMING_JOB_CASES)
def test_stream_recovers_from_failures_before_and_after_publishing(
    spark, data, inputs, shuffled_feed, tmp_path, kind
):
    needs_model = kind in (scoring.Predictions, scoring.TopCandidates)
    job_args = (inputs.elements, inputs.model()) if needs_model else ()

    def make_job():
        return kind(spark, str(tmp_path), *job_args)

    def run_to_completion(job):
        job.start(
            read_event_stream(spark, shuffled_feed, 1), state_partitions=2
        ).awaitTermination()

    for failure_point in ((1, False), (1, True)):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run_to_completion(inject_batch_failure(make_job(), *failure_point))
    run_to_completion(make_job())

    compute_expected, columns = STREAMING_JOB_CASES[kind]
    assert make_job().output.last_number() == 2
    assert_rows_equal(
        make_job().result().select(columns.split()), compute_expected(data.changes)
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
