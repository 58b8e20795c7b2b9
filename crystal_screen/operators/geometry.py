"""Lattice vectors, Cartesian coordinates and reduced cells for rows with a valid ``cell``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from crystal_screen.functions import sql
from crystal_screen.functions.lattice import volume
from crystal_screen.kernels.periodic import lattice_matrices, reduce_lattices
from crystal_screen.kernels.ragged import to_structs

LATTICE_COMPONENTS = ("a_x", "a_z", "b_x", "b_y", "b_z", "c_z")
REDUCED_LENGTHS = ("length_1", "length_2", "length_3")
REDUCED_TOLERANCE = 1e-6


def with_lattice(structures: DataFrame) -> DataFrame:
    """Add ``volume`` and the :data:`LATTICE_COMPONENTS`, with c along z and a in the xz-plane."""
    cos_alpha, cos_beta, cos_gamma = (
        f"cos(radians(cell.{angle}))" for angle in ("alpha", "beta", "gamma")
    )
    sin_beta = "sin(radians(cell.beta))"
    b_unit_x = f"(({cos_gamma} - {cos_alpha} * {cos_beta}) / {sin_beta})"
    return sql.with_columns_once(
        structures,
        a_x=f"cell.a * {sin_beta}",
        a_z=f"cell.a * {cos_beta}",
        b_x=f"cell.b * {b_unit_x}",
        b_y=f"cell.b * sqrt(1D - pow({b_unit_x}, 2) - pow({cos_alpha}, 2))",
        b_z=f"cell.b * {cos_alpha}",
        c_z="cell.c",
        volume=volume("cell"),
    )


def cartesian_position_exprs(site: str) -> tuple[str, str, str]:
    """Return SQL for a site's Cartesian coordinates in angstroms. Requires the :func:`with_lattice` columns."""
    x, y, z = (f"{site}.{axis}" for axis in "xyz")
    return (
        f"({x} * a_x + {y} * b_x)",
        f"({y} * b_y)",
        f"({x} * a_z + {y} * b_z + {z} * c_z)",
    )


def explode_cartesian_sites(structures: DataFrame) -> DataFrame:
    """Explode to one row per listed ``site``, with ``site_no`` and ``cart_x``, ``cart_y``, ``cart_z`` in angstroms."""
    sites = with_lattice(structures).selectExpr(
        "*", "posexplode(sites) AS (site_no, site)"
    )
    return sql.add(
        sites,
        **dict(zip(("cart_x", "cart_y", "cart_z"), cartesian_position_exprs("site"))),
    )


def with_reduced_lengths(structures: DataFrame) -> DataFrame:
    """Add the lengths of the lattice's three shortest independent vectors and a ``was_reduced`` flag."""
    lengths_udf = arrow_udf(
        _compute_reduced_lengths,
        ", ".join(f"{name} double" for name in REDUCED_LENGTHS),
    )
    was_reduced = sql.all_of(
        f"sort_array(array(cell.a, cell.b, cell.c))[{i}] - {name} <= {REDUCED_TOLERANCE}"
        for i, name in enumerate(REDUCED_LENGTHS)
    )
    return sql.add(
        sql.expand_struct_once(structures, lengths_udf("cell")), was_reduced=was_reduced
    )


def _compute_reduced_lengths(cells: pa.Array) -> pa.Array:
    lengths = np.sort(np.linalg.norm(reduce_lattices(lattice_matrices(cells)), axis=2))
    return to_structs(**dict(zip(REDUCED_LENGTHS, lengths.T)))
