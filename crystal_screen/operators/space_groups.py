"""Detect the space group of a structure from its atomic positions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from crystal_screen.functions import space_group_symbols, sql
from crystal_screen.functions.operations import is_identity_only
from crystal_screen.kernels.ragged import map_in_slices, to_lists, to_structs
from crystal_screen.kernels.symmetry_elements import (
    DIRECTIONS,
    PLANES,
    SYSTEMS,
    Symmetry,
)
from crystal_screen.operators.primitive_cells import read_cells, with_primitive_cell
from crystal_screen.operators.skew import join_summary
from crystal_screen.operators.symmetry import MERGE_TOLERANCE, with_atoms

# Maximum distance, in angstroms, between an atom's symmetry image and the matching atom.
SYMMETRY_TOLERANCE = 0.01

_OPERATION_TYPE = "struct<direction string, is_proper boolean, fold bigint, screw bigint, planes array<string>>"
_SYMMETRY_SCHEMA = f"crystal_system string, centring string, axes_meet boolean, operations array<{_OPERATION_TYPE}>"


def with_space_group(
    valid_df: DataFrame, tolerance: float = SYMMETRY_TOLERANCE
) -> DataFrame:
    """Replace ``space_group`` with the detected group's standard short Hermann-Mauguin symbol.

    Also adds ``point_group`` and ``crystal_system``, plus ``n_operations`` and ``n_primitive_atoms``
    per primitive cell. The original value is preserved as ``declared_space_group``.
    """
    # Merging a site's symmetry images can leave the retained atom offset, so widen the tolerance to match.
    merge_error_expr = f"if({is_identity_only('symops')}, 0D, {MERGE_TOLERANCE}D * (cell.a + cell.b + cell.c))"
    prepared_df = sql.add(
        with_atoms(valid_df), _tolerance=f"{sql.double(tolerance)} + {merge_error_expr}"
    )
    primitive_df = with_primitive_cell(prepared_df, "_tolerance").withColumnRenamed(
        "space_group", "declared_space_group"
    )
    symmetry_df = sql.expand_struct_once(
        primitive_df,
        arrow_udf(map_in_slices(_symmetry), _SYMMETRY_SCHEMA)("crystal", "_tolerance"),
    )

    symbols_expr = """CASE WHEN o.is_proper THEN array(concat_ws('_', o.fold, nullif(o.screw, 0)))
                    WHEN o.fold > 2 THEN array('-' || o.fold) ELSE o.planes END"""
    element_exprs = {
        f"along_{direction}": f"flatten(transform(filter(operations, o -> o.direction = '{direction}'), o -> {symbols_expr}))"
        for direction in DIRECTIONS
    }
    symmetry_elements_df = sql.with_columns_once(
        symmetry_df,
        **element_exprs,
        has_inversion="exists(operations, o -> o.fold = 1 AND NOT o.is_proper)",
    )
    return sql.add(
        sql.with_columns_once(
            symmetry_elements_df, space_group=space_group_symbols.symbol()
        ),
        point_group=space_group_symbols.point_group("space_group"),
        n_operations="size(operations)",
        n_primitive_atoms="size(crystal.species)",
    ).drop("crystal", "_tolerance", "operations", "axes_meet", *element_exprs)


def with_space_group_number(
    detected_df: DataFrame, space_groups_df: DataFrame
) -> DataFrame:
    """Replace ``space_group_no`` with the ``number`` of the detected ``symbol``, and add ``as_declared``.

    Numbers are compared because, unlike symbols, they are the same in every setting. The declared
    number is preserved as ``declared_space_group_no``; if it is missing, ``as_declared`` is null.
    """
    lookup_df = space_groups_df.selectExpr(
        "symbol AS space_group", "int(number) AS space_group_no"
    )
    renamed_df = detected_df.withColumnRenamed(
        "space_group_no", "declared_space_group_no"
    )
    joined_df = join_summary(renamed_df, lookup_df, ["space_group"])
    return sql.add(joined_df, as_declared="space_group_no = declared_space_group_no")


def _symmetry(crystals: pa.Array, tolerances: pa.Array) -> pa.Array:
    symmetry = Symmetry(*read_cells(tolerances.to_numpy(), crystals))
    planes = symmetry.planes()
    operations = to_structs(
        direction=symmetry.directions(),
        is_proper=symmetry.is_proper,
        fold=symmetry.orders,
        screw=symmetry.screws(),
        planes=to_lists(
            pa.array(list(PLANES)).take(planes.nonzero()[1]), planes.sum(axis=1)
        ),
    )
    return to_structs(
        crystal_system=pa.array(SYSTEMS).take(symmetry.system),
        centring=symmetry.centrings(),
        axes_meet=symmetry.axes_meet(),
        operations=to_lists(
            operations.take(np.argsort(symmetry.crystal)), np.bincount(symmetry.crystal)
        ),
    )
