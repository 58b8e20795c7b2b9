"""Compact the small CIF files in each directory into a few extended-XYZ files for downstream calculations."""

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.functions import sql
from crystal_screen.functions.paths import extract_folder
from crystal_screen.operators.geometry import cartesian_position_exprs, with_lattice
from crystal_screen.operators.ordering import with_running_totals
from crystal_screen.operators.symmetry import with_atoms
from crystal_screen.sources.cif import CIF_GLOB, parse_cif
from crystal_screen.sources.commits import atomic_overwrite
from crystal_screen.sources.csv_files import write_csv
from crystal_screen.sources.file_tree import (
    FileSource,
    as_file_table,
    read_manifest_files,
    write_files,
)
from crystal_screen.storage import materialized, write_table

FRAMES_PER_FILE = 1000
XYZ_FOLDER = "xyz"
INDEX_TABLE = "index"
SKIPPED_CSV = "skipped"

_FRAME_HEADER_TEMPLATE = '%d\nLattice="%s 0.0 %s %s %s %s 0.0 0.0 %s" Properties=species:S:1:pos:R:3 pbc="T T T"\n'
# The output format has no occupancy field and identifies atoms only by alphabetic element symbols.
_SKIP_REASON = r"""CASE
    WHEN reason IS NOT NULL THEN reason
    WHEN array_min(sites.occupancy) < 1 THEN 'partial_occupancy'
    WHEN array_join(sites.element, '') NOT RLIKE '\\A[A-Za-z]+\\z' THEN 'bad_element'
END"""


def pack_cif(
    spark: SparkSession,
    files: FileSource,
    output_dir: str,
    frames_per_file: int = FRAMES_PER_FILE,
) -> DataFrame:
    """Write the readable files of each directory, sorted by path, to ``<folder>/frames_<number>.extxyz``.

    The ``index`` table maps each CIF ``path`` to its ``xyz_path`` and ``frame``, and ``skipped`` lists the
    remaining files with their reason. Returns the index with each frame's ``text`` read back from the output.
    """
    structures = sql.with_columns_once(
        parse_cif(as_file_table(spark, files, CIF_GLOB)), reason=_SKIP_REASON
    )
    structures_with_lattice = with_lattice(
        sql.add(with_atoms(structures), cell="if(reason IS NULL, cell, NULL)")
    )
    rendered_frames = structures_with_lattice.selectExpr(
        "path", "reason", f"{_frame_text()} AS text"
    )
    with materialized(rendered_frames) as materialized_frames, atomic_overwrite(
        spark, output_dir
    ) as folder:
        write_csv(
            materialized_frames.filter("reason IS NOT NULL").drop("text"),
            f"{folder}/{SKIPPED_CSV}",
        )
        xyz_files = _group_frames_into_files(
            materialized_frames.filter("reason IS NULL"), frames_per_file
        )
        manifest = write_files(xyz_files, f"{folder}/{XYZ_FOLDER}", "xyz_path")
        write_table(
            manifest.selectExpr("xyz_path", "posexplode(paths) AS (frame, path)"),
            f"{folder}/{INDEX_TABLE}",
        )

    frames_expr = r"zip_with(paths, split(text, '(?<=\n)(?=[0-9])'), (path, text) -> struct(path AS path, text AS text))"
    written_files = read_manifest_files(manifest, f"{folder}/{XYZ_FOLDER}", "xyz_path")
    exploded_frames = written_files.selectExpr(
        "xyz_path", f"posexplode({frames_expr}) AS (frame, content)"
    )
    return exploded_frames.select("content.path", "xyz_path", "frame", "content.text")


def _frame_text() -> str:
    """Build a frame's text expression. Positions use ten decimals; the lattice is unrounded to keep thin cells valid."""
    position_expr = ", ".join(
        f"string(rint({coordinate} * 1e10) / 1e10)"
        for coordinate in cartesian_position_exprs("atom")
    )
    atom_lines_expr = rf"array_join(transform(atoms, atom -> concat_ws(' ', atom.element, {position_expr}) || '\n'), '')"
    return f"format_string({sql.text(_FRAME_HEADER_TEMPLATE)}, size(atoms), a_x, a_z, b_x, b_y, b_z, c_z) || {atom_lines_expr}"


def _group_frames_into_files(frames: DataFrame, frames_per_file: int) -> DataFrame:
    """Return one row per output file. Paths are numbered by range to spread a large directory across tasks."""
    paths = frames.selectExpr(
        "path", f"{extract_folder('path')} AS folder", "1 AS files"
    )
    file_name_expr = (
        f"format_string('frames_%06d.extxyz', before_files DIV {frames_per_file})"
    )
    target_paths = with_running_totals(paths, ["folder"], ["path"], "files").selectExpr(
        "path", f"concat_ws('/', nullif(folder, ''), {file_name_expr}) AS xyz_path"
    )
    sorted_frames_expr = "sort_array(collect_list(struct(path, text)))"
    grouped_frames = sql.aggregate(
        frames.join(target_paths, "path"), ["xyz_path"], frames=sorted_frames_expr
    )
    return grouped_frames.selectExpr(
        "xyz_path", "frames.path AS paths", "array_join(frames.text, '') AS text"
    )
