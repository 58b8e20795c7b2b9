"""List, read and write directory trees of many small files on the executors.

Spark's built-in file sources skip zero-byte files and names that start with an underscore, and hold the
whole listing in one process. Empty files are the most common failure here, so they must not be skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crystal_screen.functions import sql
from crystal_screen.kernels.ragged import to_memoryviews
from crystal_screen.operators.prefilter import prefilter_by_key
from crystal_screen.operators.provenance import Selection
from crystal_screen.sources.commits import resolve_committed_path
from crystal_screen.sources.folders import Folder
from crystal_screen.sources.listing import (
    resolve_existing_uri,
    list_files,
    task_count,
    filter_by_filename,
)
from crystal_screen.storage import Location, materialize

CIF_FOLDER = "cif"
FILES_PER_TASK = 50_000
FILES_PER_READ = 64

_FILE_STATUS_TYPE = pa.struct(
    {"size_bytes": pa.int64(), "modified_at": pa.timestamp("us", "UTC")}
)


@dataclass(frozen=True)
class FileTree:
    """The files under ``root`` that a job should read. Every job accepts this in place of a root path.

    If ``listing`` is given (a DataFrame with a ``path`` column, such as an object store inventory report),
    no directory is listed, so even one with billions of files is processed in parallel. The listing may be
    stale: files are read in their current state, and missing files have a null size. Paths are deduplicated,
    and null and directory paths are ignored. ``pattern`` is a filename glob that overrides the job's default.
    """

    root: str
    listing: DataFrame | None = None
    selection: Selection = Selection()
    pattern: str | None = None

    @classmethod
    def of(
        cls, spark: SparkSession, source: "FileTree | str", default_pattern: str = "*"
    ) -> "FileTree":
        """Resolve a source to a ``FileTree``. A job's CIF output directory resolves to its latest committed tree."""
        tree = cls(source) if isinstance(source, str) else source
        root = resolve_existing_uri(
            spark, resolve_committed_path(spark, tree.root, CIF_FOLDER)
        )
        return replace(tree, root=root, pattern=tree.pattern or default_pattern)

    def paths(self, spark: SparkSession) -> DataFrame:
        """Return a materialized DataFrame with one row per ``path``.

        If the listing has ``size_bytes``, the maximum per path is included as ``listed_bytes``.
        """
        if self.listing is None:
            return list_files(
                spark, self.root, self.pattern or "*", selection=self.selection
            )
        listing_df = filter_by_filename(
            self.selection.apply(self.listing), self.pattern or "*"
        )
        if "size_bytes" in listing_df.columns:
            return materialize(
                sql.aggregate(
                    listing_df, ["path"], listed_bytes="max(bigint(size_bytes))"
                )
            )
        return materialize(listing_df.select("path").distinct())

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read the files in :meth:`paths`, adding ``size_bytes``, ``sha256`` and ``text``."""
        return read_files(self.paths(spark), self.root)

    def look_up(self, requested_df: DataFrame) -> DataFrame:
        """Like :meth:`scan`, but read only the requested ``path`` values, once each, without walking the tree.

        The cost scales with the number of requested paths, not the size of the tree. Matching is exact and
        case-sensitive. If there is a listing, paths missing from it are dropped.
        """
        paths_df = materialize(
            self.selection.apply(requested_df.select("path").dropna()).distinct()
        )
        if self.listing is not None:
            listing_df = prefilter_by_key(self.listing.select("path"), paths_df, "path")
            paths_df = materialize(paths_df.join(listing_df.distinct(), "path"))
        return read_files(paths_df, self.root)


# Jobs accept input files as a DataFrame with ``path`` and ``text``, or as a directory tree.
FileSource = DataFrame | FileTree | str


def as_file_table(
    spark: SparkSession, source: FileSource, default_pattern: str
) -> DataFrame:
    return (
        source
        if isinstance(source, DataFrame)
        else FileTree.of(spark, source, default_pattern).scan(spark)
    )


def scan_files(
    spark: SparkSession, root: FileTree | str, pattern: str = "*"
) -> DataFrame:
    """Return the ``path``, ``size_bytes``, ``sha256`` and ``text`` of all matching files under ``root``."""
    return FileTree.of(spark, root, pattern).scan(spark).drop("listed_bytes")


def read_files(
    listing_df: DataFrame, root: str, path_column: str = "path"
) -> DataFrame:
    """Add ``size_bytes``, ``sha256`` and ``text`` to a materialized listing, with nulls for unreadable files.

    Files are range-partitioned evenly by path, regardless of directory layout. This co-locates a run's
    duplicate snapshots so that they are parsed only once. Invalid UTF-8 bytes become the replacement
    character in ``text``.
    """
    return _with_file_contents(
        _range_partition_by_path(listing_df, path_column), root, path_column
    )


def read_manifest_files(
    manifest_df: DataFrame, root: str, path_column: str = "path"
) -> DataFrame:
    """Like :func:`read_files`, but lazily evaluated, for a manifest returned by :func:`write_files`.

    The number of read tasks is based on the number of write tasks, which avoids counting the rows.
    """
    num_tasks = task_count(manifest_df.sparkSession, len(manifest_df.inputFiles()))
    return _with_file_contents(
        manifest_df.repartition(num_tasks, path_column), root, path_column
    )


def stat_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Materialize each listed ``path`` with its ``size_bytes`` and ``modified_at``, both null for missing files."""
    uri = Location(listing_df.sparkSession, root).uri

    def stat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        for batch in batches:
            statuses = folder.describe_all(
                folder.exactly_named(batch["path"].to_pylist())
            )
            yield batch.append_column("status", pa.array(statuses, _FILE_STATUS_TYPE))

    schema = "path string, status struct<size_bytes bigint, modified_at timestamp>"
    status_df = _range_partition_by_path(listing_df.select("path"), "path").mapInArrow(
        stat_batches, schema
    )
    return materialize(status_df.select("path", "status.*"))


def write_files(files_df: DataFrame, root: str, path_column: str = "path") -> DataFrame:
    """Write each non-null ``text`` to its path under ``root``, and return the remaining columns.

    Writes are idempotent: a retried task writes the same bytes again.
    """
    target = Location(files_df.sparkSession, root)
    target.create_folder()
    uri = target.uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        for batch in batches:
            rows = zip(batch[path_column].to_pylist(), to_memoryviews(batch["text"]))
            folder.write_all(
                {
                    path: text
                    for path, text in rows
                    if path is not None and text is not None
                }
            )
            yield batch.drop_columns("text")

    return materialize(files_df.mapInArrow(write_batches, files_df.drop("text").schema))


def _range_partition_by_path(listing_df: DataFrame, path_column: str) -> DataFrame:
    num_tasks = task_count(
        listing_df.sparkSession, listing_df.count() // FILES_PER_TASK
    )
    return listing_df.repartitionByRange(num_tasks, path_column).sortWithinPartitions(
        path_column
    )


def _with_file_contents(
    partitioned_df: DataFrame, root: str, path_column: str
) -> DataFrame:
    uri = Location(partitioned_df.sparkSession, root).uri

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        for batch in batches:
            paths = folder.exactly_named(batch[path_column].to_pylist())
            for start in range(0, len(batch), FILES_PER_READ):
                contents = folder.read_all(paths[start : start + FILES_PER_READ])
                yield batch.slice(start, FILES_PER_READ).append_column(
                    "_content", pa.array(contents, pa.binary())
                )

    return sql.add(
        partitioned_df.mapInArrow(
            read_batches, sql.add(partitioned_df, _content="binary(NULL)").schema
        ),
        size_bytes="bigint(length(_content))",
        sha256="sha2(_content, 256)",
        text="make_valid_utf8(string(_content))",
    ).drop("_content")
