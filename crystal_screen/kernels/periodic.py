"""Vectorised lattice reduction and neighbour search for batches of crystals."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from crystal_screen.kernels.ragged import (
    enumerate_in_chunks,
    enumerate_items,
    list_lengths,
    lengths_to_offsets,
    to_matrix,
)
from crystal_screen.schemas import ANGLES, AXES, LENGTHS

# In a reduced cell, an atom's nearest periodic image is within this many cell lengths along each axis.
MINIMUM_IMAGE_RANGE = 1.5


def lattice_matrices(cells: pa.StructArray) -> np.ndarray:
    """Return one matrix per cell, with the three lattice vectors as its rows."""
    cos_a, cos_b, cos_g = np.cos(np.radians(to_matrix(cells, ANGLES))).T
    sin_b = np.sqrt(1 - cos_b**2)
    gram_det = 1 - cos_a**2 - cos_b**2 - cos_g**2 + 2 * cos_a * cos_b * cos_g
    zero = np.zeros(len(cells))
    directions = [
        [sin_b, zero, cos_b],
        [(cos_g - cos_a * cos_b) / sin_b, np.sqrt(gram_det) / sin_b, cos_a],
        [zero, zero, zero + 1],
    ]
    return np.moveaxis(directions, -1, 0) * to_matrix(cells, LENGTHS)[:, :, None]


def reduce_lattices(lattices: np.ndarray) -> np.ndarray:
    """Return the Minkowski-reduced basis of each lattice, shortest vector first.

    Uses the greedy algorithm, which is exact in three dimensions: Nguyen and Stehlé,
    ACM Transactions on Algorithms 5, 46 (2009).
    """
    reduced = lattices.copy()
    active = np.arange(len(reduced))
    while len(active):
        prev_sq_norms = _dot(reduced[active], reduced[active])
        a, b, c = np.moveaxis(
            reduced[active[:, None], prev_sq_norms.argsort(axis=1)], 1, 0
        )
        b = _reduce_vector(b, a)
        b_perp = b - a * (_dot(a, b) / _dot(a, a))[:, None]
        b_coeff = np.rint(_dot(c, b_perp) / _dot(b_perp, b_perp))
        candidates = _reduce_vector(
            c - b * (b_coeff + np.array([[0], [-1], [1]]))[:, :, None], a
        )
        c = candidates[
            _dot(candidates, candidates).argmin(axis=0), np.arange(len(active))
        ]
        reduced[active] = basis = np.stack([a, b, c], axis=1)
        is_shorter = _dot(basis, basis) < np.sort(prev_sq_norms, axis=1) * (1 - 1e-12)
        active = active[is_shorter.any(axis=1)]
    return reduced


class CrystalBatch:
    """A batch of crystals, each in its reduced cell. Atom indices are global to the batch."""

    def __init__(self, cells: pa.StructArray, atoms: pa.ListArray):
        input_lattices = lattice_matrices(cells)
        self.lattices = reduce_lattices(input_lattices)
        self.n_atoms = list_lengths(atoms)
        self.offsets = lengths_to_offsets(self.n_atoms)
        self.owner, _ = enumerate_items(self.n_atoms)
        self.atoms = atoms.flatten()

        inverse = np.linalg.inv(self.lattices)
        self._heights = 1 / np.linalg.norm(inverse, axis=1)
        to_reduced = np.rint(input_lattices @ inverse)[self.owner]
        self.positions = (
            np.einsum("ij,ijk->ik", to_matrix(self.atoms, AXES), to_reduced) % 1
        )

    def spacing(self) -> np.ndarray:
        """Return the cube root of each crystal's volume per atom."""
        return np.cbrt(np.abs(np.linalg.det(self.lattices)) / self.n_atoms)

    def neighbours(
        self, cutoffs: np.ndarray, max_cells: float = np.inf
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield atom, neighbour and distance for every periodic image within each atom's cutoff.

        Cells are divided into bins of a few atoms, and only bins within an atom's cutoff are
        searched. Run time grows with the number of neighbours, but memory usage does not.
        """
        max_bins = 2 * np.ceil(np.cbrt(self.n_atoms))[:, None]
        grid = (
            (self._heights / self.spacing()[:, None]).clip(1, max_bins).astype(np.int64)
        )
        grid_offsets = lengths_to_offsets(grid.prod(axis=1))
        grid, first_bin = grid[self.owner], grid_offsets[self.owner]

        def get_bin_index(atom: np.ndarray, bins: np.ndarray) -> np.ndarray:
            x, y, z = bins.T
            return first_bin[atom] + (x * grid[atom, 1] + y) * grid[atom, 2] + z

        atom_bins = (self.positions * grid).astype(np.int64).clip(0, grid - 1)
        atom_bins = get_bin_index(np.arange(len(atom_bins)), atom_bins)
        atoms_by_bin = atom_bins.argsort()
        bin_sizes = np.bincount(atom_bins, minlength=grid_offsets[-1])
        bin_starts = lengths_to_offsets(bin_sizes)

        frac_cutoffs = (
            np.minimum(cutoffs[:, None] / self._heights[self.owner], max_cells) + 1e-9
        )
        lower_bounds = np.floor((self.positions - frac_cutoffs) * grid).astype(np.int64)
        extent = (
            np.floor((self.positions + frac_cutoffs) * grid).astype(np.int64)
            - lower_bounds
            + 1
        )
        cartesian = self._to_cartesian(self.positions, self.owner)

        for atom, flat_idx in enumerate_in_chunks(extent.prod(axis=1)):
            xy_idx, z = np.divmod(flat_idx, extent[atom, 2])
            steps = np.column_stack([*np.divmod(xy_idx, extent[atom, 1]), z])
            cell_shift, bins = np.divmod(lower_bounds[atom] + steps, grid[atom])
            bins = get_bin_index(atom, bins)
            origin = cartesian[atom] - self._to_cartesian(cell_shift, self.owner[atom])
            in_other_cell = cell_shift.any(axis=1)
            for query, member_idx in enumerate_in_chunks(bin_sizes[bins]):
                centre = atom[query]
                neighbour = atoms_by_bin[bin_starts[bins[query]] + member_idx]
                delta = cartesian[neighbour] - origin[query]
                distance = np.sqrt(_dot(delta, delta))
                is_neighbour = (distance <= cutoffs[centre]) & (
                    (centre != neighbour) | in_other_cell[query]
                )
                yield centre[is_neighbour], neighbour[is_neighbour], distance[
                    is_neighbour
                ]

    def _to_cartesian(self, fractional: np.ndarray, crystal: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ijk->ik", fractional.astype(float), self.lattices[crystal])


def _dot(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return np.einsum("...k,...k->...", u, v)


def _reduce_vector(vector: np.ndarray, basis_vector: np.ndarray) -> np.ndarray:
    """Subtract the integer multiple of ``basis_vector`` that minimises the length of ``vector``."""
    return (
        vector
        - basis_vector
        * np.rint(_dot(vector, basis_vector) / _dot(basis_vector, basis_vector))[
            ..., None
        ]
    )
