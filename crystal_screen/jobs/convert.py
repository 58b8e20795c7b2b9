"""Convert XYZ frames, non-normalized CIF files and archived structures to P 1 CIF files."""

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.functions import sql
from crystal_screen.functions.formulas import (
    first_appearance_formula,
    numbered_labels,
    run_length_formula,
)
from crystal_screen.functions.lattice import is_valid_cell
from crystal_screen.operators.composition import with_composition
from crystal_screen.operators.elements import Elements, standard_order
from crystal_screen.operators.symmetry import with_atoms
from crystal_screen.schemas import AXES, CELL_FIELDS
from crystal_screen.sources.cif import CIF_GLOB, parse_cif
from crystal_screen.sources.cif_writer import (
    are_fully_occupied_and_in_cell,
    p1_cif_text_expr,
)
from crystal_screen.sources.commits import atomic_overwrite
from crystal_screen.sources.csv_files import write_csv
from crystal_screen.sources.file_tree import (
    CIF_FOLDER,
    FileSource,
    as_file_table,
    read_manifest_files,
    write_files,
)
from crystal_screen.sources.xyz import IS_FRAME, read_frames

SKIPPED_CSV = "skipped"

_WRITTEN_FIELDS = ("element", "label", *AXES, "occupancy")


def convert_xyz(spark: SparkSession, files: FileSource, output_dir: str) -> DataFrame:
    """Write each valid frame to ``<XYZ path>/cif_split/cand_<frame + 1>.cif``.

    Sites are labelled by element and sequence number. Returns the written files with their text.
    """
    frames = _with_atoms_and_composition(read_frames(spark, files).filter(IS_FRAME))
    site_expr = sql.struct(
        label="label",
        **{name: f"atom.{name}" for name in ("element", *AXES, "occupancy")},
    )
    labelled_frames = sql.with_columns_once(
        sql.with_columns_once(frames, symbols="atoms.element"),
        atoms=f"zip_with(atoms, {numbered_labels('symbols')}, (atom, label) -> {site_expr})",
        runs=f"if(reason IS NULL, {run_length_formula('symbols')}, NULL)",
        counts=first_appearance_formula("symbols"),
        file_name="format_string('cand_%04d.cif', frame + 1)",
    )
    cif_files = labelled_frames.selectExpr(
        "path",
        "frame",
        "file_name",
        "reason",
        "path || '/cif_split/' || file_name AS cif_path",
        f"{p1_cif_text_expr(formula_structural='runs', formula_sum='counts')} AS text",
    )
    return _write_cif_files(cif_files, output_dir, "path", "frame")


def clean_cif(
    spark: SparkSession, files: FileSource, elements: Elements, output_dir: str
) -> DataFrame:
    """Rewrite each readable file at its relative path, with all atoms sorted in the standard order.

    Numbers are rounded to eight decimals. Returns the written files with their text.
    """
    expanded_structures = with_atoms(
        parse_cif(as_file_table(spark, files, CIF_GLOB)), _WRITTEN_FIELDS
    )
    sorted_atoms_expr = (
        f"transform({standard_order('atoms', elements)}, position -> atoms[position])"
    )
    structures = sql.add(
        with_composition(_round_for_export(expanded_structures)),
        atoms=sorted_atoms_expr,
    )
    cif_files = structures.selectExpr(
        "path", "reason", "path AS cif_path", f"{p1_cif_text_expr()} AS text"
    )
    return _write_cif_files(cif_files, output_dir, "path")


def with_p1_text(structures: DataFrame) -> DataFrame:
    """Add a ``text`` column with the structure as a P 1 CIF, or null if ``reason`` is set."""
    return sql.with_columns_once(
        _with_atoms_and_composition(structures), text=p1_cif_text_expr()
    )


def export_structures(structures: DataFrame, output_dir: str) -> DataFrame:
    """Write each valid structure to ``<millions>/<thousands>/<structure_id>.cif``.

    The nested layout keeps directory listings fast. Returns the written files with their text.
    """
    path_expr = "format_string('%d/%03d/%d.cif', structure_id DIV 1000000, structure_id DIV 1000 % 1000, structure_id)"
    cif_files = with_p1_text(structures).selectExpr(
        "structure_id", "reason", f"{path_expr} AS cif_path", "text"
    )
    return _write_cif_files(cif_files, output_dir, "structure_id")


def _with_atoms_and_composition(structures: DataFrame) -> DataFrame:
    return with_composition(with_atoms(structures, _WRITTEN_FIELDS))


def _round_for_export(structures: DataFrame) -> DataFrame:
    """Round the cell and atoms to output precision so that volume and formula match the written values.

    A cell or occupancy keeps full precision if rounding would make it invalid. The atoms array is rebuilt
    only if an atom may change.
    """
    rounded_cell_expr = sql.struct(
        **{field: f"round(cell.{field}, 8)" for field in CELL_FIELDS}
    )
    rounded_atom_expr = sql.struct(
        element="atom.element",
        label="atom.label",
        **{
            axis: f"if(rint(atom.{axis} * 1e8) = 1e8, 0D, atom.{axis})" for axis in AXES
        },
        occupancy="if(atom.occupancy = 1D OR atom.occupancy < 5e-9, atom.occupancy, round(atom.occupancy, 8))",
    )
    return sql.with_columns_once(
        structures,
        cell=sql.let(
            "short", rounded_cell_expr, f"if({is_valid_cell('short')}, short, cell)"
        ),
        atoms=f"if({are_fully_occupied_and_in_cell('atoms')}, atoms, transform(atoms, atom -> {rounded_atom_expr}))",
    )


def _write_cif_files(files: DataFrame, output_dir: str, *key_columns: str) -> DataFrame:
    """Write each ``text`` to its ``cif_path``, and write the skipped rows with their reason to CSV."""
    with atomic_overwrite(files.sparkSession, output_dir) as folder:
        manifest = write_files(files, f"{folder}/{CIF_FOLDER}", "cif_path")
        write_csv(
            manifest.filter("reason IS NOT NULL").select(*key_columns, "reason"),
            f"{folder}/{SKIPPED_CSV}",
        )
    written_files = manifest.filter("reason IS NULL").drop("reason")
    return read_manifest_files(written_files, f"{folder}/{CIF_FOLDER}", "cif_path")
