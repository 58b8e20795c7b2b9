"""Read CSV files of any size by byte range, even when quoted fields contain line breaks.

Spark's CSV source reads a multi-line file in a single task. Here each range is scanned twice, assuming
it starts outside quotes and then inside. Chaining the results gives each range's actual quote state,
and hence its record offsets, record numbers and line numbers, without relying on heuristics.
"""

import codecs
import math
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.kernels.csv_syntax import CsvLines
from crystal_screen.sources.byte_ranges import (
    PRECEDING_RANGES_WINDOW,
    align_to_record_boundaries,
    read_spans,
    scan_byte_ranges,
)

MIN_RANGE_BYTES = 2**14
MAX_RANGE_BYTES = 2**24
MAX_HEADER_BYTES = 2**16

_PARSE_STATE_TYPE = "struct<ends_quoted boolean, n_records bigint, first_record bigint, first_line bigint>"
_RANGE_SCAN_SCHEMA = f"header array<string>, n_lines bigint, if_outside {_PARSE_STATE_TYPE}, if_inside {_PARSE_STATE_TYPE}"
_RECORDS_SCHEMA = "file string, record_no bigint, line_no bigint, fields array<binary>, is_cut_off boolean"


def split_csv_files(
    files_df: DataFrame, uri: str, range_bytes: int | None = None
) -> tuple[list[list[str]], DataFrame]:
    """Up to two different headers of the files (``path`` below ``uri``, ``size_bytes``), and the records after them.

    A record has its ``file``, its ``record_no`` there from 1, the ``line_no`` on which it starts, and its raw
    ``fields``. It ``is_cut_off`` if the file ends within its quotes. Lines end in LF or CRLF; empty ones and a
    byte order mark are skipped. By default the ranges are sized to keep all cores busy. Their size changes no row.
    """
    if range_bytes is None:
        (total_bytes,) = files_df.selectExpr("coalesce(sum(size_bytes), 0)").first()
        bytes_per_core = math.ceil(
            total_bytes / files_df.sparkSession.sparkContext.defaultParallelism
        )
        range_bytes = min(max(bytes_per_core, MIN_RANGE_BYTES), MAX_RANGE_BYTES)
    ranges_df = scan_byte_ranges(
        files_df, uri, range_bytes, _scan_range, _RANGE_SCAN_SCHEMA
    )
    headers = [
        row.header for row in ranges_df.select("header").dropna().distinct().take(2)
    ]
    records_df = read_spans(
        _resolve_spans(ranges_df.drop("header")),
        uri,
        _parse_span_records,
        _RECORDS_SCHEMA,
    )
    return headers, records_df.filter("record_no > 0")


def _scan_range(file: BinaryIO, start: int, content: bytes) -> dict:
    header = None if start else _read_header(file)
    if not start and content.startswith(codecs.BOM_UTF8):
        start, content = len(codecs.BOM_UTF8), content.removeprefix(codecs.BOM_UTF8)
    lines = CsvLines(content)

    def scan(starts_quoted: bool) -> dict:
        record_lines = lines.record_lines(starts_quoted)
        offsets = (
            {
                "first_line": record_lines[0],
                "first_record": start + lines.starts[record_lines[0]],
            }
            if len(record_lines)
            else {}
        )
        return {
            "ends_quoted": lines.ends_quoted(starts_quoted),
            "n_records": len(record_lines),
        } | offsets

    return {
        "header": header,
        "n_lines": len(lines.starts),
        "if_outside": scan(False),
        "if_inside": scan(True),
    }


def _read_header(file: BinaryIO) -> list[str] | None:
    file.seek(0)
    for fields in (
        CsvLines(file.read(MAX_HEADER_BYTES).removeprefix(codecs.BOM_UTF8))
        .fields()[:1]
        .to_pylist()
    ):
        names = (field.decode(errors="replace") for field in fields)
        return [
            name[1:-1].replace('""', '"') if name.startswith('"') else name
            for name in names
        ]
    return None


def _resolve_spans(ranges_df: DataFrame) -> DataFrame:
    """Resolve each range's starting quote state, and count the records and lines before its first record.

    A range that ends in the same state under both assumptions resets the quote state. Any other range
    preserves or flips it. The starting state is thus the state at the last reset, with all later flips applied.
    """
    flips_state = "int(if_outside.ends_quoted AND NOT if_inside.ends_quoted)"
    flip_counts_df = sql.add(
        ranges_df, n_flips=f"coalesce(sum({flips_state}) {PRECEDING_RANGES_WINDOW}, 0)"
    )
    reset_state = "if(if_outside.ends_quoted = if_inside.ends_quoted, int(if_inside.ends_quoted) + n_flips, NULL)"
    starts_quoted = f"(coalesce(last({reset_state}, true) {PRECEDING_RANGES_WINDOW}, 0) + n_flips) % 2 = 1"
    resolved_df = sql.add(
        flip_counts_df, reading=f"if({starts_quoted}, if_inside, if_outside)"
    )
    return align_to_record_boundaries(
        resolved_df.selectExpr(
            "path",
            "size_bytes",
            "start",
            "reading.first_record",
            f"coalesce(sum(reading.n_records) {PRECEDING_RANGES_WINDOW}, 0) AS records_before",
            f"coalesce(sum(n_lines) {PRECEDING_RANGES_WINDOW}, 0) + reading.first_line AS lines_before",
        )
    )


def _parse_span_records(span: dict, content: bytes) -> dict:
    lines = CsvLines(content)
    record_lines = lines.record_lines(False)
    record_indices = np.arange(len(record_lines))
    return {
        "file": pa.repeat(span["path"], len(record_indices)),
        "record_no": span["records_before"] + record_indices,
        "line_no": span["lines_before"] + record_lines + 1,
        "fields": lines.fields(),
        "is_cut_off": (record_indices == record_indices[-1]) & lines.ends_quoted(False),
    }
