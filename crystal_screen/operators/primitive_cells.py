"""Convert structures to their reduced primitive cell, regardless of the input cell."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct

from crystal_screen.functions import sql
from crystal_screen.kernels.isometries import CellBatch, find_primitive_cells
from crystal_screen.kernels.periodic import CrystalBatch
from crystal_screen.kernels.ragged import (
    enumerate_items,
    map_in_slices,
    list_lengths,
    to_lists,
    to_rows,
    to_structs,
)
from crystal_screen.schemas import AXES

# Atoms with the same element and occupancy are treated as the same species.
SPECIES_HASH_EXPR = "xxhash64(atom.element, rint(1000 * atom.occupancy))"

_CRYSTAL_SCHEMA = (
    "lattice array<double>, species array<bigint>, positions array<double>"
)


def with_primitive_cell(structures: DataFrame, tolerance_expr: str) -> DataFrame:
    """Add a ``crystal`` struct with the reduced primitive lattice and its atoms. Requires an ``atoms`` column.

    ``tolerance_expr`` gives the maximum distance, in angstroms, from a translated atom to one of the same species.
    """

    def compute_primitive_cells(
        cells: pa.Array, atoms: pa.Array, tolerances: pa.Array
    ) -> pa.Array:
        batch = CrystalBatch(cells, atoms)
        species_hashes, species = np.unique(
            batch.atoms.field("species").to_numpy(), return_inverse=True
        )
        primitive = find_primitive_cells(
            CellBatch(
                batch.lattices,
                tolerances.to_numpy(),
                batch.owner,
                species,
                batch.positions,
            )
        )
        return to_structs(
            lattice=to_lists(primitive.lattices.ravel(), np.full(len(cells), 9)),
            species=to_lists(species_hashes[primitive.species], primitive.sizes),
            positions=to_lists(primitive.positions.ravel(), 3 * primitive.sizes),
        )

    atom_expr = sql.struct(
        species=SPECIES_HASH_EXPR, **{axis: f"atom.{axis}" for axis in AXES}
    )
    udf_args = map(
        expr, ("cell", f"transform(atoms, atom -> {atom_expr})", tolerance_expr)
    )
    crystal = arrow_udf(map_in_slices(compute_primitive_cells), _CRYSTAL_SCHEMA)(
        *udf_args
    )
    return sql.expand_struct_once(structures, struct(crystal.alias("crystal")))


def read_cells(tolerances: np.ndarray, *columns: pa.StructArray) -> list[CellBatch]:
    """Convert ``crystal`` columns to NumPy batches that share one species encoding."""
    species_hashes = np.unique(
        np.concatenate([column.field("species").flatten() for column in columns])
    )
    return [
        CellBatch(
            to_rows(column.field("lattice"), 9).reshape(-1, 3, 3),
            tolerances,
            enumerate_items(list_lengths(column.field("species")))[0],
            np.searchsorted(species_hashes, column.field("species").flatten()),
            column.field("positions").flatten().to_numpy().reshape(-1, 3),
        )
        for column in columns
    ]
