"""Interatomic distances under periodic boundary conditions: overlaps, neighbours and bonds.

All operators take rows with ``cell`` and ``atoms`` columns and require no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline_outer

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import EPSILON, round_for_ranking
from crystal_screen.kernels.graphs import component_roots
from crystal_screen.kernels.periodic import MINIMUM_IMAGE_RANGE, CrystalBatch
from crystal_screen.kernels.ragged import propagate_nulls, to_lists, to_structs
from crystal_screen.operators.elements import Elements

# A structure is invalid if any two atoms are closer than this, in angstroms (Xie et al., ICLR 2022).
MIN_SEPARATION = 0.5
NEIGHBOUR_CUTOFF = 3.0
# Two atoms are bonded if their distance is at most this multiple of the sum of their radii.
BOND_FACTOR = 1.15

# Close packing gives an upper bound on the minimum interatomic distance, as a multiple of the spacing.
_CLOSE_PACKING = 2 ** (1 / 6) + EPSILON


def with_overlap_screen(
    structures: DataFrame, min_separation: float = MIN_SEPARATION, measure: bool = True
) -> DataFrame:
    """Add the ``min_distance`` between any two atoms and a ``passes`` flag; both are null without atoms.

    If ``measure`` is False, the search radius is capped at ``min_separation`` and only ``passes`` is added.
    """
    max_radius = np.inf if measure else min_separation

    def compute_min_distance(cells: pa.Array, atoms: pa.Array) -> pa.Array:
        crystals = CrystalBatch(cells, atoms)
        self_image_distance = np.linalg.norm(crystals.lattices, axis=2).min(axis=1)
        min_distance = np.minimum(
            self_image_distance, _CLOSE_PACKING * crystals.spacing()
        ).clip(max=max_radius)
        for atom, _, distance in crystals.neighbours(min_distance[crystals.owner]):
            np.minimum.at(min_distance, crystals.owner[atom], distance)
        return to_structs(
            min_distance=np.where(min_distance < EPSILON, 0.0, min_distance)
        )

    distance = arrow_udf(propagate_nulls(compute_min_distance), "min_distance double")(
        "cell", "atoms"
    )
    passes = f"{round_for_ranking('min_distance')} >= {sql.double(min_separation)}"
    screened = sql.add(sql.expand_struct_once(structures, distance), passes=passes)
    return screened if measure else screened.drop("min_distance")


def compute_coordination(
    structures: DataFrame, cutoff: float = NEIGHBOUR_CUTOFF
) -> DataFrame:
    """Return one row per atom with its neighbour count, same-element count and mean distance within ``cutoff``."""

    def compute_neighbour_stats(cells: pa.Array, atoms: pa.Array) -> pa.Array:
        crystals = CrystalBatch(cells, atoms)
        elements = crystals.atoms.field("element")
        species = elements.dictionary_encode().indices.to_numpy()
        n_neighbours, n_same_element = np.zeros((2, len(species)), np.int32)
        total_distance = np.zeros(len(species))
        for atom, neighbour, distance in crystals.neighbours(
            np.full(len(species), cutoff + EPSILON / 2)
        ):
            np.add.at(n_neighbours, atom, np.int32(1))
            np.add.at(
                n_same_element, atom[species[atom] == species[neighbour]], np.int32(1)
            )
            np.add.at(total_distance, atom, distance)
        mean = total_distance / np.maximum(n_neighbours, 1)
        per_atom = to_structs(
            atom_no=(np.arange(len(species)) - crystals.offsets[crystals.owner]).astype(
                np.int32
            ),
            element=elements,
            n_neighbours=n_neighbours,
            n_same_element=n_same_element,
            mean_distance=pa.array(
                np.where(mean < EPSILON, 0.0, mean), mask=n_neighbours == 0
            ),
        )
        return to_lists(per_atom, crystals.n_atoms)

    fields = "atom_no:int, element:string, n_neighbours:int, n_same_element:int, mean_distance:double"
    stats_udf = arrow_udf(
        propagate_nulls(compute_neighbour_stats), f"array<struct<{fields}>>"
    )
    return structures.select("*", inline_outer(stats_udf("cell", "atoms"))).filter(
        "atom_no >= 0"
    )


def with_fragments(
    structures: DataFrame, elements: Elements, bond_factor: float = BOND_FACTOR
) -> DataFrame:
    """Add bond and fragment (connected component) counts, dropping structures with an unknown element radius."""

    def count_fragments(cells: pa.Array, atoms: pa.Array, radii: pa.Array) -> pa.Array:
        crystals = CrystalBatch(cells, atoms)
        src, dst = _find_bonds(crystals, bond_factor * radii.flatten().to_numpy())
        roots = component_roots(len(crystals.owner), src, dst)
        sizes = np.bincount(roots, minlength=len(roots))
        starts = crystals.offsets[:-1]
        counts = {
            "n_atoms": crystals.n_atoms,
            "n_bonds": np.bincount(crystals.owner[src], minlength=len(starts)),
            "n_fragments": np.add.reduceat(sizes > 0, starts),
            "largest_fragment": np.maximum.reduceat(sizes, starts),
            "n_isolated": np.add.reduceat(sizes == 1, starts),
        }
        return to_structs(
            **{name: values.astype(np.int32) for name, values in counts.items()}
        )

    radius = f"{elements.lookup('atom.element', 'radius')}.radius"
    with_radii = sql.with_columns_once(
        structures, _radii=f"transform(atoms, atom -> {radius})"
    )
    with_known_radii = with_radii.filter("forall(_radii, radius -> radius IS NOT NULL)")
    fields = "n_atoms int, n_bonds int, n_fragments int, largest_fragment int, n_isolated int"
    counts = arrow_udf(propagate_nulls(count_fragments), fields)(
        "cell", "atoms", "_radii"
    )
    return sql.expand_struct_once(with_known_radii, counts).drop("_radii")


def _find_bonds(
    crystals: CrystalBatch, bond_radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique atom pairs whose distance is at most the sum of their bond radii."""
    max_radius = np.fmax.reduceat(bond_radii, crystals.offsets[:-1])[crystals.owner]
    pair_keys = [np.empty(0, np.int64)]
    for atom, neighbour, distance in crystals.neighbours(
        np.fmax(bond_radii + max_radius, 0), MINIMUM_IMAGE_RANGE
    ):
        is_bonded = (atom < neighbour) & (
            distance <= bond_radii[atom] + bond_radii[neighbour]
        )
        pair_keys.append(atom[is_bonded] * len(bond_radii) + neighbour[is_bonded])
    sorted_keys = np.sort(np.concatenate(pair_keys))
    return np.divmod(sorted_keys[np.diff(sorted_keys, prepend=-1) > 0], len(bond_radii))
