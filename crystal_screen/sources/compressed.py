"""Read non-splittable compressed files of any size.

Decompression is the only step that must run sequentially, and it is by far the cheapest. A single task
streams each file into the shared folder, and many tasks then read byte ranges of the decompressed copy.
"""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.sources.decompression import CODECS
from crystal_screen.sources.folders import Folder
from crystal_screen.sources.listing import task_count
from crystal_screen.storage import Location, materialize, new_temp_path

COMPRESSED_BYTES_PER_TASK = 2**25

_IS_COMPRESSED = "coalesce(size_bytes > 0, false) AND path RLIKE " + sql.text(
    rf"\.(?:{'|'.join(CODECS)})\z"
)


def read_with_decompression(
    files: DataFrame,
    uri: str,
    reader: Callable[[DataFrame, str], DataFrame],
    path_column: str = "path",
) -> DataFrame:
    """Read ``files`` (``path`` relative to ``uri``, ``size_bytes``) with ``reader``, decompressing as needed.

    For compressed files, ``reader`` receives temporary copies and their decompressed sizes, and the original
    paths are restored in the result's ``path_column``. A corrupt or truncated archive raises an error.
    The copies are deleted when the application exits.
    """
    compressed = files.filter(_IS_COMPRESSED)
    if compressed.isEmpty():
        return reader(files, uri)
    temp_dir = Location(
        files.sparkSession, new_temp_path(files.sparkSession, "unpacked")
    )
    temp_dir.create_folder()
    temp_dir.discard_on_exit()
    df = reader(_decompress_files(compressed, uri, temp_dir.uri), temp_dir.uri)
    with_original_paths = sql.add(
        df, **{path_column: f"substring({path_column}, instr({path_column}, '/') + 1)"}
    )
    return reader(files.filter(f"NOT ({_IS_COMPRESSED})"), uri).unionByName(
        with_original_paths
    )


def _decompress_files(files: DataFrame, uri: str, target_uri: str) -> DataFrame:
    """Decompress ``files`` into ``target_uri`` and return a materialized listing of the copies.

    Each copy gets a unique folder, so a task retry cannot corrupt one that is in use.
    """

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, target = Folder(uri), Folder(target_uri)
        for batch in batches:
            paths = batch["path"].to_pylist()
            target_paths = [f"{uuid.uuid4().hex}/{path}" for path in paths]
            sizes = [
                _decompress_file(source, path, target, target_path)
                for path, target_path in zip(paths, target_paths)
            ]
            columns = dict(zip(batch.column_names, batch.columns)) | {
                "path": target_paths,
                "size_bytes": sizes,
            }
            yield pa.record_batch(columns, batch.schema)

    (n_tasks,) = files.selectExpr(
        f"least(count(*), sum(size_bytes) DIV {COMPRESSED_BYTES_PER_TASK})"
    ).first()
    return materialize(
        files.repartition(task_count(files.sparkSession, n_tasks)).mapInArrow(
            decompress, files.schema
        )
    )


def _decompress_file(
    source: Folder, path: str, target: Folder, target_path: str
) -> int:
    """Decompress one file in small chunks and return its decompressed size."""
    with source.open(path) as source_file, target.create(target_path) as target_file:
        try:
            for chunk in CODECS[path.rpartition(".")[2]](source_file):
                target_file.write(chunk)
        except OSError as error:
            raise OSError(f"Could not unpack {path}: {error}") from error
        return target_file.tell()
