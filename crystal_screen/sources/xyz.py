"""Parse extended-XYZ text into one structure per frame.

A frame consists of an atom count line, a header with ``Lattice="nine numbers"``, and one line per
atom. Frame boundaries are detected by matching count lines rather than by skipping the declared
number of atoms, so a malformed frame does not corrupt later frames and a large file can be split at
any count line.
"""

import re
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crystal_screen.functions import lattice, sql
from crystal_screen.functions.numbers import is_finite, parse_number
from crystal_screen.functions.text import missing_text_reason
from crystal_screen.schemas import AXES
from crystal_screen.sources.byte_ranges import (
    PRECEDING_RANGES_WINDOW,
    align_to_record_boundaries,
    read_spans,
    scan_byte_ranges,
)
from crystal_screen.sources.compressed import read_with_decompression
from crystal_screen.sources.file_tree import (
    FileSource,
    FileTree,
    stat_files,
    read_files,
)

XYZ_GLOB = "*.*xyz"
RANGE_BYTES = 2**22

_FRAME_BOUNDARY_PATTERN = r"\n(?=[ \t]*+[0-9]++[ \t]*+(?:\n|\z))"
# Equivalent pattern for raw bytes, where line endings have not been normalized.
_FRAME_BOUNDARY_BYTES_PATTERN = re.compile(rb"\n(?=[ \t]*+[0-9]++[ \t]*+(?:\r?\n|\Z))")
_LATTICE_PATTERN = r'(?<![A-Za-z0-9_])Lattice="([^"]*)"'

# Predicate that excludes the placeholder rows emitted for files without frames.
IS_FRAME = (
    "(reason IS NULL OR reason NOT IN ('empty_file', 'unreadable_file', 'no_frames'))"
)


def read_frames(
    spark: SparkSession, files: FileSource, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Apply :func:`split_frames` to a DataFrame or directory tree. Rows from a tree include ``modified_at``.

    Files larger than ``range_bytes`` are never loaded whole. Tasks read chunks of about that size, aligned
    to count lines, and frame numbers are preserved. The chunk size does not affect the output. Compressed
    files matched by the tree's glob, such as ``*.xyz.gz``, are decompressed transparently.
    """
    if isinstance(files, DataFrame):
        return split_frames(files)
    tree = FileTree.of(spark, files, XYZ_GLOB)
    metadata_df = stat_files(tree.paths(spark), tree.root)
    return split_frames(
        read_with_decompression(
            metadata_df, tree.root, partial(_read_text_chunks, range_bytes=range_bytes)
        )
    ).drop("sha256")


def split_frames(files: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per frame, with ``frame``, ``reason``, ``cell`` and ``sites``.

    Sites have wrapped fractional coordinates. ``reason`` is ``bad_lattice``, ``bad_count`` or
    ``bad_atom`` for a rejected frame. A file without frames yields one placeholder row, as frame 0
    with the reason ``empty_file``, ``unreadable_file`` or ``no_frames``. Input rows that hold a chunk
    of a file give their frame number offset in ``first_frame``.
    """
    split_expr = rf"split('\n' || replace(text, '\r\n', '\n'), {sql.text(_FRAME_BOUNDARY_PATTERN)})"
    passthrough_cols = [
        f"`{name}`" for name in files.columns if name not in ("text", "first_frame")
    ]
    frames_df = files.selectExpr(
        *passthrough_cols,
        f"{missing_text_reason(files.columns)} AS _lack",
        "first_frame" if "first_frame" in files.columns else "0 AS first_frame",
        f"posexplode_outer(filter({split_expr}, (piece, i) -> i > 0)) AS (frame, _frame_text)",
    )
    lines_df = sql.with_columns_once(frames_df, _lines=r"split(_frame_text, '\n')")

    atom_expr = sql.struct(
        element="fields[0]",
        **{
            axis: parse_number(f"get(fields, {i})")
            for i, axis in enumerate(AXES, start=1)
        },
    )
    atom_fields = f"transform(slice(_lines, 3, size(_lines)), line -> {_split_fields_expr('line')})"
    lattice_fields = _split_fields_expr(
        f"regexp_extract(get(_lines, 1), {sql.text(_LATTICE_PATTERN)})"
    )
    parsed_df = sql.with_columns_once(
        lines_df,
        _announced=f"try_cast({_split_fields_expr('_lines[0]')}[0] AS int)",
        _matrix=f"transform({lattice_fields}, field -> {parse_number('field')})",
        _atoms=f"transform(filter({atom_fields}, fields -> size(fields) > 0), fields -> {atom_expr})",
    )
    validated_df = sql.with_columns_once(
        sql.with_columns_once(parsed_df, cell=lattice.matrix_to_cell("_matrix")),
        reason=_invalid_reason_expr(),
    )
    with_sites_df = sql.with_columns_once(
        validated_df, sites=f"if(reason IS NULL, {_sites_expr()}, NULL)"
    )
    return with_sites_df.selectExpr(
        *passthrough_cols,
        "coalesce(frame, 0) + coalesce(first_frame, 0) AS frame",
        "reason",
        "false AS has_warning",
        "if(reason IS NULL, cell, NULL) AS cell",
        "cast(NULL AS array<string>) AS symops",
        "sites",
    )


def _read_text_chunks(files: DataFrame, uri: str, range_bytes: int) -> DataFrame:
    """Read ``text`` in full for small files and in chunks for large files."""
    is_large = f"coalesce(size_bytes > {range_bytes}, false)"
    small_files_df = read_files(files.filter(f"NOT {is_large}"), uri)
    if (large_files_df := files.filter(is_large)).isEmpty():
        return small_files_df
    return small_files_df.unionByName(
        _pieces(large_files_df, uri, range_bytes), allowMissingColumns=True
    )


def _pieces(files: DataFrame, uri: str, range_bytes: int) -> DataFrame:
    """Read the complete frames that start in each byte range, or only the first range if a file has no frames."""

    def scan_frame_boundaries(_: BinaryIO, start: int, lines: bytes) -> dict:
        offsets = [
            match.start()
            for match in _FRAME_BOUNDARY_BYTES_PATTERN.finditer(b"\n" + lines)
        ]
        return {
            "n_frames": len(offsets),
            "first_record": start + offsets[0] if offsets else None,
        }

    def build_chunk(span: dict, content: bytes) -> dict:
        metadata = {
            name: [span[name]] for name in ("path", "size_bytes", "first_frame")
        }
        return metadata | {
            "micros": pa.array([span["micros"]], pa.int64()),
            "content": [content],
        }

    ranges_df = scan_byte_ranges(
        files,
        uri,
        range_bytes,
        scan_frame_boundaries,
        "n_frames bigint, first_record bigint",
    )
    offsets_df = sql.add(
        ranges_df.join(
            files.selectExpr("path", "unix_micros(modified_at) AS micros"), "path"
        ),
        first_frame=f"coalesce(sum(n_frames) {PRECEDING_RANGES_WINDOW}, 0)",
        has_frames="sum(n_frames) OVER (PARTITION BY path) > 0",
    )
    spans_df = align_to_record_boundaries(offsets_df).unionByName(
        offsets_df.filter("start = 0 AND NOT has_frames").drop("first_record")
    )
    schema = "path string, size_bytes bigint, first_frame bigint, micros bigint, content binary"
    return read_spans(spans_df, uri, build_chunk, schema).selectExpr(
        "path",
        "size_bytes",
        "int(first_frame) AS first_frame",
        "timestamp_micros(micros) AS modified_at",
        "make_valid_utf8(string(content)) AS text",
    )


def _split_fields_expr(line: str) -> str:
    return rf"array_remove(split(replace({line}, '\t', ' '), ' '), '')"


def _invalid_reason_expr() -> str:
    has_finite_coords = sql.all_of(is_finite(f"atom.{axis}") for axis in AXES)
    return f"""CASE
        WHEN _lack IS NOT NULL THEN _lack
        WHEN frame IS NULL THEN 'no_frames'
        WHEN size(_matrix) != 9 OR NOT {lattice.is_valid_cell("cell")} THEN 'bad_lattice'
        WHEN size(_atoms) = 0 OR size(_atoms) IS DISTINCT FROM _announced THEN 'bad_count'
        WHEN exists(_atoms, atom -> NOT coalesce({has_finite_coords}, false)) THEN 'bad_atom'
    END"""


def _sites_expr() -> str:
    position = [f"atom.{axis}" for axis in AXES]
    reciprocal_rows = lattice.matrix_rows("reciprocal")
    fractional_expr = sql.struct(
        element="atom.element",
        **{
            axis: lattice.dot(position, row) for axis, row in zip(AXES, reciprocal_rows)
        },
    )
    site_expr = sql.struct(
        element="atom.element",
        label="string(NULL)",
        multiplicity="1",
        **{axis: lattice.wrap_coordinate(f"atom.{axis}") for axis in AXES},
        occupancy="1D",
    )
    sites_expr = (
        f"transform(transform(_atoms, atom -> {fractional_expr}), atom -> {site_expr})"
    )
    return sql.let("reciprocal", lattice.reciprocal_matrix("_matrix"), sites_expr)
