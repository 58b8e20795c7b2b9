"""Incremental scoring: resume an interrupted job, or upsert the outcomes of changed files."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.functions import sql
from crystal_screen.functions.text import UNREADABLE
from crystal_screen.operators.changes import IS_CHANGE, IS_PUT, VERSION_EXPR
from crystal_screen.operators.elements import Elements
from crystal_screen.operators.prefilter import prefilter_by_key
from crystal_screen.operators.scoring import Model, outcomes
from crystal_screen.operators.skew import join_summary
from crystal_screen.schemas import OUTCOMES_SCHEMA
from crystal_screen.sources.cif import CIF_GLOB, parse_cif
from crystal_screen.sources.commits import KeyedTable, OutputFolder
from crystal_screen.sources.file_tree import FileSource, FileTree, read_files
from crystal_screen.storage import materialized, scratch_tables

MIN_BATCHES = 8
FILES_PER_COMMIT = 20_000_000
# FIFO scheduling gives the earliest job all the cores it can use. Later jobs are planned in the meantime
# and use the cores that become idle while its last tasks finish.
MAX_CONCURRENT_BATCHES = 4


class ResumableScoring:
    """A scoring job that can resume after an interruption without losing or duplicating files."""

    def __init__(
        self, spark: SparkSession, store_dir: str, elements: Elements, model: Model
    ):
        self.store = OutputFolder(spark, store_dir)
        self._elements = elements
        self._model = model

    def finished(self) -> DataFrame:
        """Return the committed outcomes, each with the ``attempt`` that wrote it.

        Failures are not retried, except for files that could not be opened, which are left for the next attempt.
        """
        return self.store.read("outcomes", f"attempt int, {OUTCOMES_SCHEMA}")

    def run(
        self, files: FileSource, attempt: int, files_per_commit: int = FILES_PER_COMMIT
    ) -> int:
        """Score the files that have no committed outcome and return their count.

        Pending files are found once, by path, and partitioned into batches that each read only their own
        files. A batch holds about an eighth of them, or ``files_per_commit`` if that is smaller. Each batch is
        committed as soon as it completes, so an interruption loses only the batches in progress.
        """
        tree = (
            None
            if isinstance(files, DataFrame)
            else FileTree.of(self.store.spark, files, CIF_GLOB)
        )
        input_files = tree.paths(self.store.spark) if tree else files
        with scratch_tables() as write_scratch:
            pending_paths = write_scratch(
                input_files.select("path").join(self.finished(), "path", "left_anti")
            )
            if not (n_pending := pending_paths.count()):
                return 0
            if tree:
                input_files = pending_paths
            elif self.store.visible():
                input_files = join_summary(
                    prefilter_by_key(input_files, pending_paths, "path"),
                    pending_paths,
                    ["path"],
                    "left_semi",
                )
            n_batches = max(math.ceil(n_pending / files_per_commit), MIN_BATCHES)
            partitioned_files = write_scratch(
                sql.add(input_files, portion=f"pmod(xxhash64(path), {n_batches})"),
                "portion",
            )

            def score_batch(batch_id: int, folder: str) -> None:
                batch = partitioned_files.filter(partitioned_files.portion == batch_id)
                self.write_portion(
                    read_files(batch, tree.root) if tree else batch, attempt, folder
                )

            batch_ids = sorted(partitioned_files.select("portion").distinct().collect())
            self.store.append_each(
                [partial(score_batch, batch_id) for (batch_id,) in batch_ids],
                MAX_CONCURRENT_BATCHES,
            )
        return n_pending

    def write_portion(self, files: DataFrame, attempt: int, folder: str) -> None:
        structures = parse_cif(files).filter(f"reason IS DISTINCT FROM '{UNREADABLE}'")
        batch_outcomes = outcomes(structures, self._elements, self._model)
        sql.add(batch_outcomes, attempt=str(attempt)).write.parquet(
            f"{folder}/outcomes"
        )


class PredictionTable:
    """A table of outcomes for the latest version of each file, updated from a change feed.

    Deleted files are kept as tombstones so that an older, late-arriving put cannot restore them.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, elements: Elements, model: Model
    ):
        schema = f"op string, event_ts timestamp, event_id bigint, {OUTCOMES_SCHEMA}"
        self._table = KeyedTable(
            OutputFolder(spark, store_dir), "outcomes", schema, ["path"]
        )
        self._elements = elements
        self._model = model

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter(IS_PUT)
            .drop("op")
            .withColumnRenamed("event_ts", "version_ts")
        )

    def load(self, files: DataFrame) -> None:
        """Upsert a listing of distinct files as puts at ``modified_at``. Change events take precedence on ties."""
        put_events = sql.add(
            files, op="'put'", event_ts="modified_at", event_id="bigint(NULL)"
        )
        if self._table.output.visible():
            self.merge(put_events)
        else:
            self._table.upsert(self._scored(put_events))

    def merge(self, events: DataFrame) -> None:
        """Merge put and delete events idempotently, regardless of arrival order.

        The latest change per path is selected using only key columns, and kept if it is newer than the stored
        version. Text is then fetched and scored for those changes only.
        """
        changes = sql.add(events.filter(IS_CHANGE), version=VERSION_EXPR)
        latest_versions = sql.aggregate(changes, ["path"], version="max(version)")
        stored_versions = self._table.read(
            keys_of=latest_versions.select("path")
        ).selectExpr("path", f"{VERSION_EXPR} AS stored")
        newer_versions = latest_versions.join(stored_versions, "path", "left").filter(
            "stored IS NULL OR version > stored"
        )
        with materialized(newer_versions.drop("stored")) as upsert_keys:
            candidate_changes = prefilter_by_key(changes, upsert_keys, "path, version")
            latest_changes = join_summary(
                candidate_changes, upsert_keys, ["path", "version"], "left_semi"
            )
            self._table.upsert(self._scored(latest_changes).dropDuplicates(["path"]))

    def _scored(self, changes: DataFrame) -> DataFrame:
        structures = parse_cif(sql.add(changes, text=f"if({IS_PUT}, text, NULL)"))
        return outcomes(
            structures, self._elements, self._model, "op", "event_ts", "event_id"
        )
