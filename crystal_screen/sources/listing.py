"""List a directory tree on the executors, in rounds of tasks that defer remaining work to the next round."""

import fnmatch
import posixpath
import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from itertools import batched, islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import arrow_udf, count, count_if

from crystal_screen.operators.provenance import Selection
from crystal_screen.sources.commits import WRITE_NAME_PATTERN, find_latest_commit_marker
from crystal_screen.sources.folders import Folder, escape_undecodable_bytes
from crystal_screen.sources.name_ranges import split_remaining_range
from crystal_screen.storage import Location, materialize

FOLDERS_PER_TASK = 2_000
FOLDERS_IN_FIRST_TASK = 16
NAMES_PER_RANGE = 50_000
RANGES_PER_TASK = 4

# An entry is a file or a directory still to be listed, optionally limited to the name range (after, until].
_ENTRY_SCHEMA = "path string, is_folder boolean, after string, until string"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "after": pa.string(),
        "until": pa.string(),
    }
)


def list_files(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    folders_per_task: int = FOLDERS_PER_TASK,
    selection: Selection = Selection(),
    names_per_range: int = NAMES_PER_RANGE,
) -> DataFrame:
    """Return the ``path`` of every selected file under ``root`` whose name matches a case-insensitive glob.

    Each task lists a limited number of the directories it discovers and returns the rest, which are
    repartitioned for the next round. In stores with paginated listing, large directories are likewise split
    into name ranges. Directories that cannot contain a selected file are pruned. For output directories
    within the tree, only visible, committed writes are included.
    """
    walker = _DirectoryWalker(
        resolve_existing_uri(spark, root),
        pattern,
        selection,
        folders_per_task,
        names_per_range,
    )
    pending_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "'' AS after", "string(NULL) AS until"
    )
    round_dfs = []
    while True:
        round_walker = (
            walker
            if round_dfs
            else replace(walker, allowance=min(folders_per_task, FOLDERS_IN_FIRST_TASK))
        )
        observation = Observation()
        counts = count_if("is_folder").alias("folders"), count("after").alias("ranges")
        round_dfs.append(
            materialize(
                pending_df.mapInArrow(round_walker.run, _ENTRY_SCHEMA).observe(
                    observation, *counts
                )
            )
        )
        if not observation.get["folders"]:
            return selection.apply(
                reduce(DataFrame.union, round_dfs)
                .filter("NOT is_folder")
                .select("path")
            )
        num_tasks = (
            observation.get["folders"] // FOLDERS_PER_TASK
            + observation.get["ranges"] // RANGES_PER_TASK
        )
        pending_df = (
            round_dfs[-1]
            .filter("is_folder")
            .repartition(task_count(spark, num_tasks), "path", "after")
        )


def resolve_existing_uri(spark: SparkSession, root: str) -> str:
    """Return the URI of ``root``. Fail if it does not exist, so a typo is not mistaken for missing files."""
    location = Location(spark, root)
    if not location.exists():
        raise FileNotFoundError(f"There is no folder {location.uri}.")
    return location.uri


def task_count(spark: SparkSession, min_tasks: int) -> int:
    """Return the greater of ``min_tasks`` and the default parallelism.

    Paths are small but each costs a request, so tasks are sized by count rather than by bytes.
    """
    return max(spark.sparkContext.defaultParallelism, min_tasks)


def filter_by_filename(paths_df: DataFrame, pattern: str) -> DataFrame:
    """Keep rows whose ``path`` ends in a filename that matches a case-insensitive glob."""
    if pattern == "*":
        return paths_df.filter("path != '' AND NOT endswith(path, '/')")
    matches_pattern = _build_filename_matcher(pattern)

    @arrow_udf("boolean")
    def has_matching_filename(column: pa.Array) -> pa.Array:
        return pa.array(
            [matches_pattern(path or "") for path in column.to_pylist()], pa.bool_()
        )

    return paths_df.filter(has_matching_filename("path"))


def _build_filename_matcher(pattern: str) -> Callable[[str], bool]:
    match_name = re.compile(fnmatch.translate(pattern), re.IGNORECASE | re.ASCII).match
    return lambda path: bool((name := posixpath.basename(path)) and match_name(name))


def _list_committed_writes(folder: Folder, path: str) -> list[str]:
    """Return the names of the committed writes visible to readers of an output directory."""
    marker = find_latest_commit_marker(
        lambda subfolder: folder.names_in(posixpath.join(path, subfolder))
    )
    return folder.read(posixpath.join(path, marker)).decode().split() if marker else []


@dataclass(frozen=True)
class _DirectoryWalker:
    """Lists a task's input directories and up to ``allowance`` of the subdirectories it discovers."""

    uri: str
    pattern: str
    selection: Selection
    allowance: int
    names_per_range: int

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(self._entries(batches), NAMES_PER_RANGE):
            yield pa.RecordBatch.from_pylist(list(rows), _ENTRY_ARROW_SCHEMA)

    def _entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        folder = Folder(self.uri)
        matches_pattern = _build_filename_matcher(self.pattern)
        remaining_quota = self.allowance
        get_committed_writes = cache(partial(_list_committed_writes, folder))

        def should_traverse(path: str) -> bool:
            parent, name = posixpath.split(path)
            may_contain_files = self.selection.may_lie_in(
                escape_undecodable_bytes(path)
            )
            return may_contain_files and (
                not WRITE_NAME_PATTERN.fullmatch(name)
                or name in get_committed_writes(parent)
            )

        for batch in batches:
            queue = deque(batch.select(["path", "after", "until"]).to_pylist())
            while queue:
                children, remaining_ranges = self._list(folder, **queue.popleft())
                yield from remaining_ranges
                for path, is_folder in children:
                    if not (
                        should_traverse(path) if is_folder else matches_pattern(path)
                    ):
                        continue
                    # Never defer a directory whose name needs escaping: a later task could not open it.
                    if is_folder and (
                        remaining_quota > 0 or escape_undecodable_bytes(path) != path
                    ):
                        remaining_quota -= 1
                        queue.append({"path": path})
                    else:
                        yield {
                            "path": escape_undecodable_bytes(path),
                            "is_folder": is_folder,
                        }

    def _list(
        self,
        folder: Folder,
        path: str,
        after: str | None = None,
        until: str | None = None,
    ) -> tuple[Iterator[tuple[str, bool]], list[dict]]:
        """Return the directory entries this task handles and the name ranges deferred to later tasks."""
        if not folder.is_paged:
            return folder.children(path), []
        names = takewhile(
            lambda name: until is None or name <= until,
            folder.names_after(path, after or ""),
        )
        listed_names = list(islice(names, self.names_per_range))
        ranges = split_remaining_range(listed_names, until) if next(names, None) else []
        children = (
            (posixpath.join(path, name.removesuffix("/")), name.endswith("/"))
            for name in listed_names
        )
        return children, [
            {"path": path, "is_folder": True, "after": low, "until": high}
            for low, high in ranges
        ]
