"""Read the file change feed as a stream and write each micro-batch exactly once.

Events can arrive days late or be redelivered at any time, and none may be dropped. Jobs therefore
set no watermark and keep their state on disk in RocksDB instead of on the heap.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crystal_screen.schemas import FILE_EVENTS_SCHEMA
from crystal_screen.sources.commits import MAX_PARTS, OutputFolder
from crystal_screen.storage import (
    Location,
    new_temp_path,
    run_concurrently,
    get_table_size_bytes,
)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_TASK_BYTES = 2**17
_MAX_TASK_BYTES = 2**27


def read_event_stream(
    spark: SparkSession, feed_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream events from Parquet files as they arrive in ``feed_dir``."""
    reader = spark.readStream.schema(FILE_EVENTS_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(feed_dir)


class FeedJob(ABC):
    """Base class for streaming jobs that store their checkpoint and results in one output directory.

    A job restarted with the same directory resumes from its checkpoint.
    """

    output_mode = "update"
    max_parts = MAX_PARTS

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output = OutputFolder(spark, output_dir)

    @abstractmethod
    def transform(self, events_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the event stream."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The last step must be the commit to ``output`` under ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(
        self,
        events_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process available events and stop, or trigger at the interval ``every``, such as ``"1 minute"``."""
        writer = (
            self.transform(events_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output.root}/_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._write_once)
        )
        partition_conf = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        with _override_conf(self.spark, STATE_STORE_CONF | partition_conf):
            return writer.start()

    def replay(self, events_df: DataFrame, n_batches: int = 3) -> DataFrame:
        """Replay a file-backed event table as a stream of micro-batches and return the result."""
        n_tasks = _tasks_per_batch(
            self.spark, get_table_size_bytes(events_df) // n_batches
        )
        events_per_file = math.ceil(events_df.count() / (n_batches * n_tasks))
        feed_dir = new_temp_path(self.spark, "feed")
        events_df.write.option("maxRecordsPerFile", events_per_file).parquet(feed_dir)
        Location(self.spark, feed_dir).discard_on_exit()
        self.start(
            read_event_stream(self.spark, feed_dir, n_tasks), state_partitions=n_tasks
        ).awaitTermination()
        return self.result()

    def append_tables(self, batch_id: int, **tables: DataFrame) -> None:
        """Append to several tables atomically, compacting small earlier commits when needed."""
        parts_to_compact = self.output.due_for_folding(batch_id, self.max_parts)

        def append_table(commit_dir: str, name: str, df: DataFrame) -> None:
            df.union(
                self.output.read(name, df.schema.toDDL(), parts_to_compact)
            ).write.parquet(f"{commit_dir}/{name}")

        with self.output.write(parts_to_compact, batch_id) as commit_dir:
            run_concurrently(
                self.spark,
                *(
                    partial(append_table, commit_dir, *table)
                    for table in tables.items()
                ),
            )

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.output.last_number():
            self.write_batch(batch_df, batch_id)
        else:
            # This batch was committed before a restart, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()


def _tasks_per_batch(spark: SparkSession, batch_bytes: int) -> int:
    """Choose the task count. Each task has its own state files, so small replays should not use all cores."""
    target_tasks = min(
        batch_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return max(1, target_tasks, batch_bytes // _MAX_TASK_BYTES)


@contextmanager
def _override_conf(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override session config. A query copies it on start, so it can be restored right after."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
