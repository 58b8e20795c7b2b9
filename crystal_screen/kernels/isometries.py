"""Vectorised search for isometries that map crystals onto other crystals or onto themselves.

Coordinates are fractional row vectors, and an isometry is ``position @ matrix + shift``. The candidates
for all crystals are the rows of one array, which is pruned by testing progressively more atoms.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np

from crystal_screen.kernels.periodic import reduce_lattices
from crystal_screen.kernels.ragged import (
    enumerate_in_chunks,
    enumerate_items,
    lengths_to_offsets,
)

# Any reduced basis of a lattice can be expressed in any other using these coefficients.
_SHORT_VECTORS = np.array([v for v in product((-1, 0, 1), repeat=3) if any(v)])
_CORNERS = np.array(list(product((-1, 1), repeat=3)))


@dataclass
class CellBatch:
    """Crystals in reduced cells, each with a tolerance in Å. Atoms are sorted by crystal index (``owners``).

    Atoms can only match if they have the same ``species``, a small integer code.
    """

    lattices: np.ndarray
    tolerances: np.ndarray
    owners: np.ndarray
    species: np.ndarray
    positions: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=len(self.lattices))

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)

    @cached_property
    def n_alike(self) -> np.ndarray:
        """For each atom, the number of atoms of the same species in its crystal."""
        _, group_idx, counts = np.unique(
            self.owners << 32 | self.species, return_inverse=True, return_counts=True
        )
        return counts[group_idx]

    def distances(self, crystal: np.ndarray, deltas: np.ndarray) -> np.ndarray:
        """Return the Cartesian lengths of fractional vectors after removing whole-cell translations."""
        return lengths(apply_matrices(deltas - np.rint(deltas), self.lattices[crystal]))

    def atoms_at(
        self, crystal: np.ndarray, species: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        """Return the highest index of an atom of the given species within tolerance of each point, or -1."""
        keys, members = self._bins
        query_keys = self._bin_of(crystal, points) << 32 | species
        starts = np.searchsorted(keys, query_keys)
        matches = np.full(len(points), -1)
        for point, offset in enumerate_in_chunks(
            np.searchsorted(keys, query_keys, "right") - starts
        ):
            atom = members[starts[point] + offset]
            owner = crystal[point]
            is_near = (
                self.distances(owner, points[point] - self.positions[atom])
                <= self.tolerances[owner]
            )
            np.maximum.at(matches, point[is_near], atom[is_near])
        return matches

    @cached_property
    def _reach(self) -> np.ndarray:
        return self.tolerances[:, None] * np.linalg.norm(
            np.linalg.inv(self.lattices), axis=1
        )

    @cached_property
    def _bins(self) -> tuple[np.ndarray, np.ndarray]:
        """Spatial index of sorted (bin, species) keys and the atoms whose tolerance box overlaps each bin."""
        corners = self.positions + _CORNERS[:, None] * self._reach[self.owners]
        corner_bins = np.sort(self._bin_of(self.owners, corners), axis=0)
        corner, atom = np.nonzero(np.diff(corner_bins, axis=0, prepend=-1))
        keys = corner_bins[corner, atom] << 32 | self.species[atom]
        return np.sort(keys), atom[np.argsort(keys)]

    def _bin_of(self, crystal: np.ndarray, points: np.ndarray) -> np.ndarray:
        grids = (
            np.minimum(0.5 / self._reach, np.cbrt(self.sizes)[:, None] + 1)
            .clip(1)
            .astype(int)
        )
        x, y, z = np.moveaxis(
            np.floor(points * grids[crystal]).astype(int) % grids[crystal], -1, 0
        )
        return (
            lengths_to_offsets(grids.prod(axis=1))[crystal]
            + (x * grids[crystal, 1] + y) * grids[crystal, 2]
            + z
        )


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...k,...k->...", vectors, vectors))


def apply_matrices(vectors: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    return np.einsum("...j,...jk->...k", vectors, matrices)


def find_lattice_mappings(
    sources: np.ndarray, targets: np.ndarray, tolerances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pair indices and the integer matrices that make each target basis congruent to its source."""
    vectors = _SHORT_VECTORS @ targets
    pair = np.arange(len(sources))
    selected = np.empty((len(sources), 0), int)
    for axis in range(3):
        row, vector_idx = np.nonzero(
            (np.abs(lengths(vectors).T - lengths(sources[:, axis])) <= tolerances).T[
                pair
            ]
        )
        pair = pair[row]
        selected = np.column_stack([selected[row], vector_idx])
        basis = vectors[pair[:, None], selected]
        source_basis = sources[pair, : axis + 1]
        error = lengths(basis - basis[:, -1:]) - lengths(
            source_basis - source_basis[:, -1:]
        )
        within_tolerance = np.abs(error).max(axis=1) <= tolerances[pair]
        pair = pair[within_tolerance]
        selected = selected[within_tolerance]
    is_basis = np.rint(np.abs(np.linalg.det(_SHORT_VECTORS[selected]))) == 1
    return pair[is_basis], _SHORT_VECTORS[selected[is_basis]]


def find_matching_shifts(
    source: CellBatch,
    target: CellBatch,
    pair: np.ndarray,
    matrices: np.ndarray,
    folding: bool = False,
) -> np.ndarray:
    """For each matrix, find a shift that maps every source atom to a target atom of the same species, or NaN.

    An anchor atom of the rarest species must map to an atom of that species, which determines the candidate shifts.
    With ``folding``, only shifts along which the cell can be folded into a smaller one are accepted.
    """
    anchors = np.lexsort((source.n_alike, source.owners))[source.offsets[pair]]
    key_order = np.argsort(
        target_keys := target.owners << 32 | target.species, kind="stable"
    )
    anchor_keys = pair << 32 | source.species[anchors]
    cursor, end = (
        np.searchsorted(target_keys, anchor_keys, side, key_order)
        for side in ("left", "right")
    )
    result = np.full((len(pair), 3), np.nan)
    window_size = 1
    while (
        counts := (end - cursor).clip(0, window_size) * np.isnan(result[:, 0])
    ).any():
        for row, offset in enumerate_in_chunks(counts):
            images = apply_matrices(source.positions[anchors[row]], matrices[row])
            shifts = target.positions[key_order[cursor[row] + offset]] - images
            is_valid = (
                _find_fold_order_and_axis(source, pair[row], shifts)[0] > 0
                if folding
                else np.ones(len(row), bool)
            )
            is_valid[is_valid] = _maps_all_atoms(
                source,
                target,
                pair[row[is_valid]],
                matrices[row[is_valid]],
                shifts[is_valid],
            )
            matched_rows, first_match = np.unique(row[is_valid], return_index=True)
            result[matched_rows] = shifts[is_valid][first_match]
        cursor = cursor + window_size
        window_size = 4 * window_size
    return result


def _maps_all_atoms(
    source: CellBatch,
    target: CellBatch,
    pair: np.ndarray,
    matrices: np.ndarray,
    shifts: np.ndarray,
) -> np.ndarray:
    """Check whether each isometry maps all atoms. A few atoms are tested first to reject bad candidates early."""
    is_valid, n_tested = np.ones(len(pair), bool), 0
    while (
        counts := (source.sizes[pair] - n_tested).clip(0, n_tested + 2) * is_valid
    ).any():
        for isometry, offset in enumerate_in_chunks(counts):
            atom = source.offsets[pair[isometry]] + n_tested + offset
            images = (
                apply_matrices(source.positions[atom], matrices[isometry])
                + shifts[isometry]
            )
            is_valid[
                isometry[
                    target.atoms_at(pair[isometry], source.species[atom], images) < 0
                ]
            ] = False
        n_tested += n_tested + 2
    return is_valid


def matches_under_isometry(
    source: CellBatch, target: CellBatch, cell_tolerance: float
) -> np.ndarray:
    """Check whether an isometry, including reflections, maps each source onto the target at the same index."""
    pair, matrices = find_lattice_mappings(
        source.lattices, target.lattices, np.full(len(source.lattices), cell_tolerance)
    )
    matched_pairs = pair[
        ~np.isnan(find_matching_shifts(source, target, pair, matrices)[:, 0])
    ]
    return np.bincount(matched_pairs, minlength=len(source.lattices)) > 0


def find_primitive_cells(cells: CellBatch) -> CellBatch:
    """Reduce each crystal to its primitive cell by folding along one translation at a time."""
    active = np.arange(len(cells.lattices))
    while len(active):
        shifts = find_matching_shifts(
            cells, cells, active, np.tile(np.eye(3), (len(active), 1, 1)), folding=True
        )
        is_supercell = ~np.isnan(shifts[:, 0])
        cells, active = _fold_cells(cells, active[is_supercell], shifts[is_supercell])
    return cells


def _find_fold_order_and_axis(
    cells: CellBatch, crystal: np.ndarray, shifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an order n and an axis where n * shift is a lattice vector one cell long on that axis, else order 0."""
    formula_units = np.gcd.reduceat(cells.n_alike, cells.offsets[:-1])[crystal]
    orders = np.rint(1 / np.maximum(shifts % 1, 1e-9)).astype(int).T
    error = cells.distances(
        crystal, shifts - np.rint(orders[..., None] * shifts) / orders[..., None]
    )
    orders = orders * (
        (orders > 1)
        & (formula_units % orders == 0)
        & (error <= cells.tolerances[crystal])
    )
    return orders.max(axis=0), orders.argmax(axis=0)


def _fold_cells(
    cells: CellBatch, crystal: np.ndarray, shifts: np.ndarray
) -> tuple[CellBatch, np.ndarray]:
    """Make each shift a lattice vector and merge coincident atoms. Return the batch and the crystals that merged evenly."""
    order, axis = _find_fold_order_and_axis(cells, crystal, shifts)
    lattices = cells.lattices.copy()
    orders = np.ones(len(cells.lattices), int)
    lattices[crystal, axis] = apply_matrices(
        np.rint(order[:, None] * (shifts % 1)) / order[:, None], lattices[crystal]
    )
    lattices[crystal], orders[crystal] = reduce_lattices(lattices[crystal]), order

    needs_folding = orders[cells.owners] > 1
    owners = cells.owners[needs_folding]
    species = cells.species[needs_folding]
    positions = (
        apply_matrices(
            cells.positions[needs_folding],
            np.rint(cells.lattices @ np.linalg.inv(lattices))[owners],
        )
        % 1
    )
    root = CellBatch(
        lattices, 2 * cells.tolerances, owners, species, positions
    ).atoms_at(owners, species, positions)
    cluster_sizes = np.bincount(root, minlength=len(root))
    deltas = positions - positions[root]
    np.add.at(positions, root, (deltas - np.rint(deltas)) / cluster_sizes[root, None])

    crystal = np.setdiff1d(
        crystal, owners[(root[root] != root) | (cluster_sizes % orders[owners] > 0)]
    )
    is_folded = np.isin(np.arange(len(lattices)), crystal)
    is_unchanged = ~is_folded[cells.owners]
    merged_idx = enumerate_items(cluster_sizes // orders[owners] * is_folded[owners])[0]
    column_pairs = zip(
        (cells.owners, cells.species, cells.positions), (owners, species, positions)
    )
    atom_columns = [
        np.concatenate([old[is_unchanged], new[merged_idx]])
        for old, new in column_pairs
    ]
    sort_order = np.argsort(atom_columns[0], kind="stable")
    lattices[~is_folded] = cells.lattices[~is_folded]
    return (
        CellBatch(
            lattices, cells.tolerances, *(column[sort_order] for column in atom_columns)
        ),
        crystal,
    )
