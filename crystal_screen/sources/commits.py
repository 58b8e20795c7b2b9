"""Output folders with atomic commits.

Each write goes to its own numbered folder and commits by creating a marker with its number in
``_commits``. The latest marker lists the folders visible to readers. An interrupted job leaves no
marker, so the previous results remain visible. Nothing is ever overwritten or deleted.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from crystal_screen.operators.prefilter import prefilter_by_key
from crystal_screen.schemas import parse_column_types
from crystal_screen.storage import Location, run_concurrently

_LOG = logging.getLogger(__name__)

COMMITS_DIR = "_commits"
WRITE_NAME_PATTERN = re.compile(r"[0-9]{10}-write-[0-9a-f]{12}")
MAX_PARTS = 32


def find_latest_commit_marker(list_dir: Callable[[str], list[str]]) -> str | None:
    """Return the latest commit marker's relative path, using ``list_dir`` to list the output's subfolders.

    Markers are grouped into buckets of 100 to keep the lookup fast for long-running streams.
    """
    for bucket in sorted(list_dir(COMMITS_DIR), reverse=True):
        if markers := [
            name for name in list_dir(f"{COMMITS_DIR}/{bucket}") if name.isdigit()
        ]:
            return f"{COMMITS_DIR}/{bucket}/{max(markers)}"
    return None


class OutputFolder:
    """Manages the committed writes under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def last_number(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        marker = self._newest_marker()
        return int(marker.rpartition("/")[2]) if marker else -1

    def visible(self) -> list[str]:
        """Return the folders visible to readers, oldest first."""
        marker = self._newest_marker()
        return (
            [f"{self.root}/{name}" for name in self._at(marker).read_text().split()]
            if marker
            else []
        )

    def current(self) -> str:
        """Return the folder of the latest committed write."""
        if not (folders := self.visible()):
            raise FileNotFoundError(f"No job has finished writing to {self.root}.")
        return folders[-1]

    def read(
        self, table: str, schema: str, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a Parquet table from ``folders``, which defaults to all visible folders."""
        folders = self.visible() if folders is None else folders
        row_type = StructType.fromDDL(schema)
        df = (
            self.spark.read.schema(row_type)
            .parquet(*(f"{part}/{table}" for part in folders))
            .select(row_type.names)
        )
        # With no folders to read, limit(0) lets Spark optimize away joins with the empty table.
        return df if folders else df.limit(0)

    def due_for_folding(self, number: int, max_parts: int) -> list[str]:
        """Return the visible folders that write ``number`` should compact.

        Compaction is tiered: every ``max_parts``-th write compacts the writes since the last compaction,
        every ``max_parts``-th compaction does the same one tier up, and so on. After n writes, both the
        number of visible folders and the number of rewrites per row are O(log n).
        """
        span = 1
        while number and number % (span * max_parts) == 0:
            span *= max_parts
        min_number = 0 if number == span > 1 else number - span + 1
        return [
            folder
            for folder in self.visible()
            if int(folder.rpartition("/")[2].split("-")[0]) >= min_number
        ]

    @contextmanager
    def write(
        self, replace: bool | Sequence[str], number: int | None = None
    ) -> Iterator[str]:
        """Yield a new folder and commit it if the block exits without an error.

        ``replace`` selects the visible folders it supersedes: all (True), none (False) or those listed.
        """
        number = self.last_number() + 1 if number is None else number
        retained = (
            []
            if replace is True
            else [folder for folder in self.visible() if folder not in (replace or ())]
        )
        folder = self._new_folder(number)
        yield folder
        self.publish(number, [*retained, folder])

    def append_each(
        self, writers: Sequence[Callable[[str], None]], max_workers: int
    ) -> None:
        """Run each writer on a new folder, ``max_workers`` at a time, and commit each as it finishes.

        If a writer fails, those already running still finish and commit, but no new ones start.
        """
        start = self.last_number() + 1
        existing = self.visible()
        committed = []
        lock = Lock()

        def append(number: int, writer: Callable[[str], None]) -> None:
            folder = self._new_folder(number)
            writer(folder)
            with lock:
                self.publish(start + len(committed), [*existing, *committed, folder])
                committed.append(folder)

        run_concurrently(
            self.spark,
            *(partial(append, *item) for item in enumerate(writers, start)),
            at_once=max_workers,
        )

    def publish(self, number: int, folders: Sequence[str]) -> None:
        """Create a commit marker listing ``folders``. If writers race for the same number, only one succeeds."""
        marker = self._at(f"{COMMITS_DIR}/{number // 100:08d}/{number:010d}")
        manifest = "\n".join(folder.rpartition("/")[2] for folder in folders)
        if self.last_number() >= number or not marker.create_once(manifest):
            raise RuntimeError(f"Another job wrote to {self.root} in the meantime.")
        _LOG.info("Published %s", folders[-1])

    def _new_folder(self, number: int) -> str:
        self._at(COMMITS_DIR).create_folder()
        return f"{self.root}/{number:010d}-write-{uuid.uuid4().hex[:12]}"

    def _at(self, path: str) -> Location:
        return Location(self.spark, f"{self.root}/{path}")

    def _newest_marker(self) -> str | None:
        return find_latest_commit_marker(lambda path: self._at(path).names())


def atomic_overwrite(
    spark: SparkSession, output_dir: str
) -> AbstractContextManager[str]:
    """Return a context manager for a new folder that atomically replaces all previous results on success."""
    return OutputFolder(spark, output_dir).write(replace=True)


def resolve_committed_path(spark: SparkSession, path: str, name: str) -> str:
    """Resolve ``name`` in the latest committed write under ``path``, falling back to that write's folder.

    Return ``path`` unchanged if it is not a job's output folder.
    """
    if not Location(spark, f"{path}/{COMMITS_DIR}").exists():
        return path
    folder = OutputFolder(spark, path).current()
    return (
        f"{folder}/{name}" if Location(spark, f"{folder}/{name}").exists() else folder
    )


@dataclass
class KeyedTable:
    """A merge-on-read table in an output folder, with one current row per key.

    An upsert writes only its own rows, which supersede earlier rows with the same key. Once
    ``max_parts`` writes accumulate in the same tier, they are compacted into a single part.
    """

    output: OutputFolder
    name: str
    schema: str
    keys: list[str]
    max_parts: int = MAX_PARTS

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally semi-joined with ``keys_of`` on the key columns it contains."""
        folders = self.output.visible()
        versions = self._versions(folders)
        if keys_of is not None:
            candidates = prefilter_by_key(versions, keys_of, ", ".join(keys_of.columns))
            versions = candidates.join(keys_of, keys_of.columns, "left_semi")
        latest = self._newest(versions) if len(folders) > 1 else versions
        return latest.select(*parse_column_types(self.schema))

    def upsert(self, updates: DataFrame, number: int | None = None) -> None:
        """Insert or replace the rows in ``updates``, which must have unique keys. They are evaluated only once."""
        number = self.output.last_number() + 1 if number is None else number
        versions = updates.selectExpr(
            *parse_column_types(self.schema), f"{number}L AS write_no"
        )
        if folders_to_compact := self.output.due_for_folding(number, self.max_parts):
            versions = self._newest(
                versions.unionByName(self._versions(folders_to_compact))
            )
        with self.output.write(folders_to_compact, number) as folder:
            versions.sortWithinPartitions(self.keys).write.parquet(
                f"{folder}/{self.name}"
            )

    def _versions(self, folders: list[str]) -> DataFrame:
        return self.output.read(self.name, f"{self.schema}, write_no bigint", folders)

    def _newest(self, versions: DataFrame) -> DataFrame:
        values = struct(
            *(column for column in versions.columns if column not in self.keys)
        )
        latest = versions.groupBy(*self.keys).agg(
            max_by(values, "write_no").alias("newest")
        )
        return latest.select(*self.keys, "newest.*")
