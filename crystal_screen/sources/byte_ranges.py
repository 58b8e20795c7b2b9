"""Parallel reads of large text files with multiline records.

A task cannot determine record boundaries or record numbers from its byte range alone, so files are read
in two passes. The first scans the lines that start in each byte range and returns summary statistics.
Running totals over those statistics then give record-aligned *spans*, which the second pass reads.
No text is shuffled, and no task holds more than about one range in memory.
"""

from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crystal_screen.functions import sql
from crystal_screen.sources.folders import Folder
from crystal_screen.sources.listing import task_count
from crystal_screen.storage import materialize

RANGES_PER_TASK = 8
# A span exceeds its range by at most one record, so a span over this limit indicates a missing delimiter.
MAX_SPAN_BYTES = 2**30

# Window specs over the scanned ranges of a file.
PRECEDING_RANGES_WINDOW = "OVER (PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_FOLLOWING_RANGES_WINDOW = "OVER (PARTITION BY path ORDER BY start DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_PROBE_BYTES = 2**13


def scan_byte_ranges(
    files: DataFrame,
    uri: str,
    range_bytes: int,
    scan_range: Callable[[BinaryIO, int, bytes], dict],
    columns: str,
) -> DataFrame:
    """Return a materialized DataFrame with one row per byte range of each file.

    ``files`` must have ``path`` (relative to ``uri``) and ``size_bytes``. A range covers the lines that start
    in it, from ``start`` (inclusive) to ``end`` (exclusive). ``scan_range`` computes the additional ``columns``
    from the file, ``start`` and those bytes. Ranges in which no line starts are skipped. Data appended to a
    file after its size was recorded is ignored.
    """
    schema = StructType.fromDDL(
        f"path string, size_bytes bigint, start bigint, end bigint, {columns}"
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with folder.open(row["path"]) as file:
                limit = min(row["start"] + range_bytes, row["size_bytes"])
                if (start := _find_line_start(file, row["start"], limit)) < limit:
                    end = _find_line_start(file, limit, row["size_bytes"])
                    stats = scan_range(
                        file, start, _read(file, row["path"], start, end)
                    )
                    yield pa.RecordBatch.from_pylist(
                        [row | {"start": start, "end": end} | stats], arrow_schema
                    )

    starts_expr = f"explode(sequence(0L, size_bytes - 1, {range_bytes}L)) AS start"
    ranges = files.where("size_bytes > 0").selectExpr("path", "size_bytes", starts_expr)
    return materialize(_repartition_ranges(ranges).mapInArrow(scan_partition, schema))


def align_to_record_boundaries(ranges: DataFrame) -> DataFrame:
    """Align each range to run from its ``first_record`` offset to the next range's, dropping ranges without one."""
    with_end = sql.add(
        ranges,
        end=f"coalesce(min(first_record) {_FOLLOWING_RANGES_WINDOW}, size_bytes)",
    )
    return sql.add(
        with_end.where("first_record IS NOT NULL"), start="first_record"
    ).drop("first_record")


def read_spans(
    spans: DataFrame, uri: str, parse_span: Callable[[dict, bytes], dict], schema: str
) -> DataFrame:
    """Read each span and convert its row and bytes into output columns with ``parse_span``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        for span in (span for batch in batches for span in batch.to_pylist()):
            with folder.open(span["path"]) as file:
                yield pa.record_batch(
                    parse_span(
                        span, _read(file, span["path"], span["start"], span["end"])
                    )
                )

    return _repartition_ranges(materialize(spans)).mapInArrow(read_partition, schema)


def _repartition_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.repartition(
        task_count(ranges.sparkSession, ranges.count() // RANGES_PER_TASK)
    )


def _find_line_start(file: BinaryIO, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, or ``limit`` if there is none before it."""
    if not offset:
        return 0
    for probe_start in range(offset - 1, limit - 1, _PROBE_BYTES):
        file.seek(probe_start)
        if (
            newline_index := file.read(min(_PROBE_BYTES, limit - probe_start)).find(
                b"\n"
            )
        ) >= 0:
            return probe_start + newline_index + 1
    return limit


def _read(file: BinaryIO, path: str, start: int, end: int) -> bytes:
    if end - start > MAX_SPAN_BYTES:
        raise ValueError(
            f"A record after byte {start} of {path} does not end within {MAX_SPAN_BYTES} bytes."
        )
    file.seek(start)
    if len(content := file.read(end - start)) < end - start:
        raise OSError(f"{path} became shorter while it was being read.")
    return content
