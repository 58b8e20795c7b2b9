"""Queries that read, convert and rewrite structure files."""

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.functions.lattice import volume
from crystal_screen.functions.paths import normalize_separators
from crystal_screen.jobs import convert, ingest, pack
from crystal_screen.jobs.archive import Archive
from crystal_screen.operators.composition import with_composition
from crystal_screen.operators.elements import with_property_differences
from crystal_screen.operators.provenance import with_provenance
from crystal_screen.operators.reconciliation import reconcile_frames
from crystal_screen.plans.inputs import Inputs
from crystal_screen.schemas import CELL_FIELDS
from crystal_screen.sources.cif import atom_types, parse_cif
from crystal_screen.sources.xyz import IS_FRAME, split_frames
from crystal_screen.storage import new_temp_path

_EXPLODE_SITES = "posexplode(sites) AS (site_no, site)"


def parse_cif_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per CIF file with its parse status and, if valid, its declared properties."""
    column_exprs = {
        "block_name": "block_name",
        **{field: f"cell.{field}" for field in CELL_FIELDS},
        "space_group": "space_group",
        "space_group_no": "space_group_no",
        "formula_structural": "declared.formula_structural",
        "formula_sum": "declared.formula_sum",
        "declared_volume": "declared.volume",
        "declared_z": "declared.z",
        "n_operations": "size(symops)",
        "n_sites": "size(sites)",
    }
    return parse_cif(Inputs(spark, data_dir).cif_files()).selectExpr(
        "path",
        "reason IS NULL AS parsed",
        "has_warning",
        *(
            f"if(reason IS NULL, {expr}, NULL) AS {name}"
            for name, expr in column_exprs.items()
        ),
    )


def parse_cif_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites of each valid CIF file, without coordinate wrapping or symmetry expansion."""
    valid_df = parse_cif(Inputs(spark, data_dir).cif_files()).filter("reason IS NULL")
    sites_df = valid_df.selectExpr("path", _EXPLODE_SITES).select(
        "path", "site_no", "site.*"
    )
    return sites_df.fillna({"occupancy": 1.0})


def parse_atom_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the element properties declared in CIF files and their differences from the element table."""
    inputs = Inputs(spark, data_dir)
    atom_types_df = atom_types(inputs.cif_files().select("path", "text"))
    return with_property_differences(
        atom_types_df, inputs.elements, "electronegativity", "radius"
    )


def merge_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all CIF files and XYZ frames into a copy of the archive, and map each to its archive row."""
    inputs = Inputs(spark, data_dir)
    archive = Archive(spark, new_temp_path(spark, "archive"))
    archive.start_from(inputs.table("structures", spread_by="structure_id"))
    archive.merge(inputs.cif_files(), inputs.xyz_files())
    return archive.links()


def admit_for_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid CIF files as typed structures, quarantine invalid ones, and list both."""
    files_df = Inputs(spark, data_dir).cif_files()
    return ingest.ingest_for_inference(
        spark, files_df, new_temp_path(spark, "admitted")
    )


def file_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source, run, run time and sample numbers from each path in ``cif_files`` or the error log."""
    inputs = Inputs(spark, data_dir)
    file_paths_df, error_paths_df = (
        inputs.table(name).select("path") for name in ("cif_files", "prediction_errors")
    )
    paths_df = (
        file_paths_df.union(error_paths_df)
        .dropna()
        .selectExpr(f"{normalize_separators('path')} AS path")
    )
    return with_provenance(paths_df.distinct())


def split_xyz_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per extended-XYZ frame, with its cell or rejection reason."""
    frames_df = split_frames(Inputs(spark, data_dir).xyz_files()).filter(IS_FRAME)
    return frames_df.selectExpr(
        "path",
        "frame",
        "reason",
        "array_size(sites) AS n_atoms",
        "cell.*",
        f"{volume('cell')} AS volume",
    )


def xyz_fractional_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the atoms of all valid frames in wrapped fractional coordinates."""
    frames_df = split_frames(Inputs(spark, data_dir).xyz_files())
    atoms_df = frames_df.selectExpr("path", "frame", _EXPLODE_SITES)
    return atoms_df.select(
        "path", "frame", "site_no", "site.element", "site.x", "site.y", "site.z"
    )


def convert_xyz_to_cif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one P 1 CIF file per valid frame, then reparse and summarize each file."""
    files_df = Inputs(spark, data_dir).xyz_files()
    converted_df = convert.convert_xyz(
        spark, files_df, new_temp_path(spark, "converted")
    )
    return parse_cif(converted_df).selectExpr(
        "path",
        "frame",
        "file_name",
        "declared.formula_structural",
        "declared.formula_sum",
        "size(sites) AS n_sites",
        "cell.*",
    )


def pack_cifs_to_xyz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each directory's CIF files into extended-XYZ files, then reparse and summarize each frame."""
    packed_df = pack.pack_cif(
        spark, Inputs(spark, data_dir).cif_files(), new_temp_path(spark, "packed")
    )
    frames_df = split_frames(packed_df.selectExpr("struct(*) AS written", "text"))
    return with_composition(frames_df).selectExpr(
        "written.*", "n_atoms", "formula_sum AS formula", f"{volume('cell')} AS volume"
    )


def clean_cif_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each valid CIF file in a normalized format, then reparse and summarize it."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_temp_path(spark, "cleaned")
    cleaned_df = convert.clean_cif(
        spark, inputs.cif_files(), inputs.elements, output_dir
    )
    return parse_cif(cleaned_df).selectExpr(
        "path",
        "size(sites) AS n_sites",
        "array_join(sites.label, ' ') AS labels",
        "declared.volume",
    )


def export_p1_cif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid structure to P 1 CIF text, with the site count, formula and volume parsed from it."""
    serialized_df = convert.with_p1_text(Inputs(spark, data_dir).valid_structures())
    return with_composition(
        parse_cif(serialized_df.select("structure_id", "text"))
    ).selectExpr(
        "structure_id",
        "text",
        "size(sites) AS n_sites",
        "formula_sum AS formula",
        f"{volume('cell')} AS volume",
    )


def reconcile_frames_with_cifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each valid frame has a CIF file with the same structure in the same run."""
    inputs = Inputs(spark, data_dir)
    return reconcile_frames(inputs.xyz_files(), inputs.cif_files())
