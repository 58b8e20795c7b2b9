"""Apply symmetry operations to expand a structure's sites into all atoms of its unit cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.functions.lattice import wrap_coordinate, periodic_distance
from crystal_screen.functions.numbers import EPSILON
from crystal_screen.functions.operations import is_identity_only, parse_operations
from crystal_screen.schemas import AXES

ATOM_FIELDS = ("site_no", "op_no", "element", "label", *AXES, "occupancy")

# Files round thirds to 0.3333 and 0.6667, so images of the same point can differ by 0.0001.
MERGE_TOLERANCE = 1e-3


def with_atoms(
    structures_df: DataFrame,
    fields: Sequence[str] = ("element", *AXES, "occupancy"),
    tolerance: float = MERGE_TOLERANCE,
) -> DataFrame:
    """Add ``atoms``, the image of every site under every listed operation, wrapped into the unit cell.

    An image within ``tolerance`` of an earlier image of the same site is dropped; different sites are
    never merged. ``fields`` is a subset of :data:`ATOM_FIELDS`. Rows with a ``reason`` get null ``atoms``.
    """
    identity_expr = f"transform(sites, (site, site_no) -> {_atom_struct_expr(fields, 'site', op_no='0')})"
    expanded_expr = sql.let(
        "symmetry",
        parse_operations("symops"),
        f"flatten(transform(sites, (site, site_no) -> {_orbit_expr(fields, tolerance)}))",
    )
    atoms_expr = f"""CASE WHEN reason IS NOT NULL THEN NULL
                     WHEN {is_identity_only("symops")} THEN {identity_expr}
                     ELSE {expanded_expr} END"""
    return sql.with_columns_once(structures_df, atoms=atoms_expr)


def _atom_struct_expr(fields: Sequence[str], position: str, op_no: str) -> str:
    field_exprs = {
        "site_no": "site_no",
        "op_no": op_no,
        "element": "site.element",
        "label": "coalesce(site.label, site.element)",
        **{axis: wrap_coordinate(f"{position}.{axis}") for axis in AXES},
        "occupancy": "coalesce(site.occupancy, 1D)",
    }
    return sql.struct(**{field: field_exprs[field] for field in fields})


def _orbit_expr(fields: Sequence[str], tolerance: float) -> str:
    """Build a SQL expression for the deduplicated atoms generated by applying ``symmetry`` to ``site``."""
    coordinate_expr = "pmod(s.x * site.x + s.y * site.y + s.z * site.z + s.shift, 1D)"
    image_expr = sql.struct(**{axis: f"coordinates[operation.{axis}]" for axis in AXES})
    images_expr = sql.let(
        "coordinates",
        f"transform(symmetry.sums, s -> {coordinate_expr})",
        f"transform(symmetry.operations, operation -> {image_expr})",
    )
    threshold = sql.double(tolerance - EPSILON / 2)
    is_duplicate = sql.all_of(
        f"{periodic_distance(f'image.{axis}', f'earlier.{axis}')} < {threshold}"
        for axis in AXES
    )
    # Most duplicates are exact. Removing those first leaves few pairs to compare against the tolerance.
    deduplicated_expr = sql.let(
        "points",
        "array_distinct(images)",
        f"filter(points, (image, i) -> NOT exists(slice(points, 1, i), earlier -> {is_duplicate}))",
    )
    atom_expr = _atom_struct_expr(
        fields, "image", op_no="int(array_position(images, image)) - 1"
    )
    return sql.let(
        "images", images_expr, f"transform({deduplicated_expr}, image -> {atom_expr})"
    )
