"""Shared storage utilities: temporary directories, lineage truncation and file system operations."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from threading import Event

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from crystal_screen.functions import sql

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

StoreFn = Callable[..., DataFrame]


class Location:
    """A file or directory on any Hadoop file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified, unescaped URI."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_once(self, text: str) -> bool:
        """Atomically create a small file if it does not exist. Return whether it was created."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        created = self._link_to(temp_path) or (
            not self.exists() and self._fs.rename(temp_path, self._path)
        )
        self._fs.delete(temp_path, False)
        return created

    def rename(self, target: "Location") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri} to {target.uri}.")

    def discard(self) -> None:
        """Delete recursively. Use only on uniquely named temporary directories created by this run."""
        self._fs.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Like :meth:`discard`, but defer deletion until the application exits."""
        self._fs.deleteOnExit(self._path)

    def _link_to(self, source: JavaObject) -> bool:
        """Try to create a hard link to ``source``. Unlike a local rename, this never overwrites a file."""
        if self._fs.getUri().getScheme() != "file":
            return False
        try:
            os.link(
                *(
                    self._fs.makeQualified(path).toUri().getPath()
                    for path in (source, self._path)
                )
            )
        except OSError:
            return False
        return True


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crystal-screen-"))
    return spark.sparkContext.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_table_size_bytes(df: DataFrame) -> int:
    """Return a file-backed table's size from plan statistics, which Spark derives from the file listing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    df: DataFrame,
    base_dir: str,
    table_col: str,
    table_names: list[str],
    *partition_by: str,
) -> list[DataFrame]:
    """Split ``df`` by ``table_col`` into new tables under ``base_dir`` in a single write, and read them back."""
    spark = df.sparkSession
    df.write.parquet(base_dir, partitionBy=[table_col, *partition_by])
    for name in table_names:
        partition_dir = Location(spark, f"{base_dir}/{table_col}={name}")
        partition_dir.create_folder()
        partition_dir.rename(Location(spark, f"{base_dir}/{name}"))
    return [
        spark.read.schema(df.drop(table_col).schema).parquet(f"{base_dir}/{name}")
        for name in table_names
    ]


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it is computed once and survives executor loss.

    The table is deleted when the application exits.
    """
    temp_dir = new_temp_path(df.sparkSession, "step")
    materialized_df = write_table(df, temp_dir)
    Location(df.sparkSession, temp_dir).discard_on_exit()
    return materialized_df


@contextmanager
def materialized(df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on context exit. Use this in long-running jobs."""
    temp_dir = new_temp_path(df.sparkSession, "step")
    try:
        yield write_table(df, temp_dir, *partition_by)
    finally:
        Location(df.sparkSession, temp_dir).discard()


@contextmanager
def scratch_tables() -> Iterator[StoreFn]:
    """Yield a function that creates tables with :func:`materialized`. All are deleted on context exit."""
    with ExitStack() as stack:
        yield lambda df, *partition_by: stack.enter_context(
            materialized(df, *partition_by)
        )


def write_single_file(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` to write a single part file to a staging directory, then move it to ``path``."""
    staging_dir = f"{path}.{uuid.uuid4().hex}.parts"
    write_fn(staging_dir)
    (name,) = (
        name
        for name in Location(spark, staging_dir).names()
        if name.startswith("part-")
    )
    Location(spark, f"{staging_dir}/{name}").rename(Location(spark, path))
    Location(spark, staging_dir).discard()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int | None = None
) -> list:
    """Run independent Spark actions concurrently so they share the cluster. ``at_once`` limits concurrency.

    After a failure, pending actions are skipped and the error is raised once running actions finish.
    """
    stop_event = Event()

    def run_action(action: Callable[[], object]) -> object:
        try:
            return None if stop_event.is_set() else action()
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(at_once or len(actions)) as pool, ExitStack() as stack:
        # Only this thread receives interrupts, so it must signal pending actions not to start.
        stack.callback(stop_event.set)
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
        return [future.result() for future in futures]


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}.")
    return rows


def create_local_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as the weights of a fitted model."""
    return spark.sql(f"SELECT inline({sql.constant(rows, f'array<struct<{schema}>>')})")
