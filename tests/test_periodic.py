"""Tests for lattice reduction and neighbour search on cells far more distorted than those in the sample tables."""

import numpy as np
import pyarrow as pa
import pytest

from crystal_screen.kernels.periodic import (
    MINIMUM_IMAGE_RANGE,
    CrystalBatch,
    reduce_lattices,
)
from tests.brute_force.crystals import Structure, shape_factor
from tests.builders import make_structure

FACE_CENTRED = [[0, 1, 1], [1, 0, 1], [1, 1, 0]]
BODY_CENTRED = [[-1, 1, 1], [1, -1, 1], [1, 1, -1]]


@pytest.fixture(scope="module")
def awkward():
    """Generate structures with elongated, flat or highly oblique cells and up to thirty atoms."""
    rng, structures = np.random.default_rng(2), []
    while len(structures) < 60:
        cell = (*np.exp(rng.uniform(-0.5, 3, 3)), *rng.uniform(15, 165, 3))
        sites = [("Fe", *position) for position in rng.random((rng.integers(1, 30), 3))]
        if shape_factor((row := make_structure(0, sites, cell))["cell"]) > 0.01:
            structures.append(Structure(row))
    return structures


def search(structures, cutoff, max_cells=np.inf):
    crystals = CrystalBatch(
        pa.array([s.cell for s in structures]), pa.array([s.sites for s in structures])
    )
    neighbour_batches = crystals.neighbours(
        np.full(len(crystals.owner), cutoff), max_cells
    )
    return map(np.concatenate, zip(*neighbour_batches))


def test_equivalent_lattice_bases_reduce_to_same_lengths():
    rng = np.random.default_rng(1)
    lattices = np.concatenate(
        [rng.normal(size=(500, 3, 3)), [np.eye(3), FACE_CENTRED, BODY_CENTRED]]
    )
    sheared = lattices.copy()
    for step in range(9):
        sheared[:, step % 3] += (
            rng.integers(-4, 5, (len(sheared), 1)) * sheared[:, (step + 1) % 3]
        )
    reduced = reduce_lattices(lattices)
    reduced_sheared = reduce_lattices(sheared)
    assert np.linalg.norm(reduced, axis=2) == pytest.approx(
        np.linalg.norm(reduced_sheared, axis=2)
    )
    assert np.abs(np.linalg.det(reduced_sheared)) == pytest.approx(
        np.abs(np.linalg.det(lattices))
    )


def test_search_finds_each_neighbour_exactly_once(awkward):
    atom_idx, _, distances = search(awkward, cutoff=2.5)
    expected = [
        lengths[lengths <= 2.5] for s in awkward for lengths in s.distances(2.5)
    ]
    assert np.bincount(atom_idx, minlength=len(expected)).tolist() == list(
        map(len, expected)
    )
    assert np.bincount(atom_idx, distances, len(expected)) == pytest.approx(
        list(map(sum, expected))
    )


def test_limited_cell_range_finds_minimum_image_of_each_atom(awkward):
    for s in awkward:
        atom_idx, neighbour_idx, distances = search(
            [s], cutoff=2.5, max_cells=MINIMUM_IMAGE_RANGE
        )
        min_distances = np.full((len(s.atoms), len(s.atoms)), 2.5)
        np.minimum.at(min_distances, (atom_idx, neighbour_idx), distances)
        expected = np.array([lengths.min(axis=1) for lengths in s.distances(2.5)])
        assert min_distances == pytest.approx(expected.clip(max=2.5))
