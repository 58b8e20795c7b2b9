"""Queries about the geometry, symmetry and composition of the structures in the archive."""

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.functions.lattice import is_valid_cell
from crystal_screen.functions.numbers import snap_to_zero
from crystal_screen.operators import contacts, declared_values, duplicates, geometry
from crystal_screen.operators.composition import with_composition
from crystal_screen.operators.elements import with_ordered_sites
from crystal_screen.operators.features import FEATURES, with_features
from crystal_screen.operators.space_groups import (
    with_space_group_number,
    with_space_group,
)
from crystal_screen.operators.symmetry import with_atoms
from crystal_screen.operators.validation import with_invalid_reason
from crystal_screen.plans.inputs import Inputs
from crystal_screen.schemas import AXES
from crystal_screen.sources.tables import read_table


def _read_structures_with_valid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "structures").filter(is_valid_cell("cell"))


def _read_valid_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).valid_structures()


def _denoise_columns(*names: str) -> list[str]:
    return [f"{snap_to_zero(name)} AS {name}" for name in names]


def validate_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validity flag for each structure and its first failure reason, if any."""
    structures = Inputs(spark, data_dir).structures()
    return structures.selectExpr("structure_id", "reason IS NULL AS valid", "reason")


def expand_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit cell atom of each valid structure, with its source site and symmetry operation."""
    fields = ("site_no", "op_no", "element", *AXES, "occupancy")
    return with_atoms(_read_valid_structures(spark, data_dir), fields).selectExpr(
        "structure_id", "inline(atoms)"
    )


def lattice_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lattice vectors and volume of each valid cell."""
    lattices = geometry.with_lattice(_read_structures_with_valid_cells(spark, data_dir))
    return lattices.selectExpr(
        "structure_id", *_denoise_columns(*geometry.LATTICE_COMPONENTS, "volume")
    )


def cartesian_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the listed sites of each valid structure to Cartesian coordinates."""
    return geometry.explode_cartesian_sites(
        _read_valid_structures(spark, data_dir)
    ).selectExpr(
        "structure_id",
        "site_no",
        "site.element",
        *_denoise_columns("cart_x", "cart_y", "cart_z"),
    )


def reduce_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid cell's three shortest lattice vector lengths, which are independent of cell choice."""
    reduced = geometry.with_reduced_lengths(
        _read_structures_with_valid_cells(spark, data_dir)
    )
    return reduced.select("structure_id", *geometry.REDUCED_LENGTHS, "was_reduced")


def structure_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the formula, formula units and chemical system of each valid structure from its atoms."""
    formula_columns = ("formula_sum", "formula_reduced", "chemical_system")
    compositions = with_composition(_read_valid_structures(spark, data_dir))
    return compositions.select(
        "structure_id", "n_atoms", "n_elements", "z", *formula_columns
    )


def normalize_site_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and renumber the listed sites of each valid structure by electronegativity."""
    inputs = Inputs(spark, data_dir)
    ordered = with_ordered_sites(inputs.valid_structures(), inputs.elements)
    sites = ordered.selectExpr(
        "structure_id", "posexplode(arrays_zip(old_positions, sites)) AS (site_no, s)"
    )
    fields = (f"s.sites.{name}" for name in ("element", "label", *AXES))
    return sites.selectExpr(
        "structure_id", "site_no", "s.old_positions AS old_no", *fields
    )


def structure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model features for each valid structure whose elements are all known."""
    inputs = Inputs(spark, data_dir)
    featurized = with_features(inputs.valid_structures(), inputs.elements).filter(
        "featurized"
    )
    return featurized.selectExpr("structure_id", *_denoise_columns(*FEATURES))


def audit_declared_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the declared volume, formula units, formula and multiplicities against computed values."""
    audited = declared_values.with_audit_flags(_read_valid_structures(spark, data_dir))
    return audited.select("structure_id", *declared_values.AUDIT_FLAGS, "n_problems")


def parse_declared_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each declared structural formula, in bracketed or run-length notation, into element amounts."""
    structures = read_table(spark, data_dir, "structures", spread_by="structure_id")
    return declared_values.parse_declared_amounts(structures).select(
        "structure_id", "element", "amount"
    )


def complete_symmetry_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each valid structure's listed operations form a group, so that no atom is missing."""
    closures = declared_values.with_operation_closure(
        _read_valid_structures(spark, data_dir)
    )
    return closures.select("structure_id", "n_listed", "n_closed", "is_complete")


def _detect_space_groups(valid_structures: DataFrame, data_dir: str) -> DataFrame:
    space_groups = read_table(valid_structures.sparkSession, data_dir, "space_groups")
    return with_space_group_number(
        with_space_group(valid_structures), space_groups
    ).select(
        "structure_id",
        "space_group",
        "space_group_no",
        "point_group",
        "crystal_system",
        "n_operations",
        "n_primitive_atoms",
        "declared_space_group",
        "declared_space_group_no",
        "as_declared",
    )


def detect_space_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each valid structure's space group from its atoms and compare it with the declared one."""
    return _detect_space_groups(_read_valid_structures(spark, data_dir), data_dir)


def relaxed_space_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the space groups of the valid relaxed structures, which are all stored as P 1."""
    relaxed = with_invalid_reason(
        read_table(spark, data_dir, "relaxed_structures", spread_by="structure_id")
    )
    detected = _detect_space_groups(relaxed.filter("reason IS NULL"), data_dir)
    return detected.drop(
        "declared_space_group", "declared_space_group_no", "as_declared"
    )


def overlap_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid structure's minimum interatomic distance and whether it passes the overlap check."""
    screened = contacts.with_overlap_screen(
        with_atoms(_read_valid_structures(spark, data_dir), AXES)
    )
    return screened.select("structure_id", "min_distance", "passes")


def coordination_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each atom's neighbours within 3 angstroms and compute their mean distance."""
    atoms = contacts.compute_coordination(
        with_atoms(_read_valid_structures(spark, data_dir), ("element", *AXES))
    )
    return atoms.select(
        "structure_id",
        "atom_no",
        "element",
        "n_neighbours",
        "n_same_element",
        "mean_distance",
    )


def bonded_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bonded fragments (connected components) and isolated atoms in each valid structure."""
    inputs = Inputs(spark, data_dir)
    structures = with_atoms(inputs.valid_structures(), ("element", *AXES))
    return contacts.with_fragments(structures, inputs.elements).select(
        "structure_id",
        "n_atoms",
        "n_bonds",
        "n_fragments",
        "largest_fragment",
        "n_isolated",
    )


def duplicate_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate structures with the same cell and atoms, ignoring site order and labels."""
    return duplicates.find_duplicate_structures(_read_valid_structures(spark, data_dir))


def near_duplicate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster structures that differ only by small displacements to identify redundancy in a source."""
    return duplicates.find_near_duplicate_families(
        _read_valid_structures(spark, data_dir)
    )
