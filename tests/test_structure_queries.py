"""Tests that compare archive geometry, symmetry and composition queries with brute-force results."""

import math
import re
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np

from crystal_screen.plans import structures
from tests.brute_force.crystals import is_good_cell
from tests.brute_force.formats import parse_structural_formula
from tests.brute_force.graphs import components, near_duplicate_clusters
from tests.brute_force.tables import group_by
from tests.support import assert_rows_equal


def test_validate_structures(run, data):
    expected = [(s.structure_id, s.valid, s.reason) for s in data.structures]
    assert_rows_equal(run(structures.validate_structures), expected)


def test_expand_symmetry(run, data):
    expected = [(s.structure_id, *atom[:-1]) for s in data.valid for atom in s.atoms]
    assert_rows_equal(run(structures.expand_symmetry), expected)


def test_lattice_geometry(run, data):
    assert_rows_equal(
        run(structures.lattice_geometry),
        [
            (
                s.structure_id,
                *s.lattice.ravel()[[0, 2, 3, 4, 5, 8]],
                np.linalg.det(s.lattice),
            )
            for s in data.structures
            if is_good_cell(s.cell)
        ],
    )


def test_cartesian_sites(run, data):
    assert_rows_equal(
        run(structures.cartesian_sites),
        [
            (
                s.structure_id,
                site_no,
                site["element"],
                *([site[axis] for axis in "xyz"] @ s.lattice),
            )
            for s in data.valid
            for site_no, site in enumerate(s.sites)
        ],
    )


def test_reduce_cells(run, data):
    def reduce_cell(s):
        vectors = s.translations(max(s.cell_values[:3]))
        vectors = vectors[np.linalg.norm(vectors, axis=1).argsort()][1:]
        second = next(
            v for v in vectors if np.linalg.norm(np.cross(vectors[0], v)) > 1e-6
        )
        normal = np.cross(vectors[0], second)
        third = next(v for v in vectors if abs(normal @ v) > 1e-6)
        lengths = np.linalg.norm([vectors[0], second, third], axis=1)
        return (
            s.structure_id,
            *lengths,
            (np.sort(s.cell_values[:3]) - lengths <= 1e-6).all(),
        )

    expected = [reduce_cell(s) for s in data.structures if is_good_cell(s.cell)]
    assert_rows_equal(run(structures.reduce_cells), expected)


def test_structure_composition(run, data):
    def get_composition(s):
        return (
            len(s.atoms),
            len(s.amounts),
            s.z,
            s.formula_sum,
            s.formula_reduced,
            s.system,
        )

    expected = [(s.structure_id, *get_composition(s)) for s in data.valid]
    assert_rows_equal(run(structures.structure_composition), expected)


def test_normalize_site_order(run, data):
    def sort_sites(s):
        return sorted(
            enumerate(s.sites), key=lambda pair: data.standard_order(pair[1]["element"])
        )

    assert_rows_equal(
        run(structures.normalize_site_order),
        [
            (
                s.structure_id,
                site_no,
                original_site_no,
                *(site[name] for name in ("element", "label", *"xyz")),
            )
            for s in data.valid
            for site_no, (original_site_no, site) in enumerate(sort_sites(s))
        ],
    )


def test_structure_features(run, data):
    expected = [
        (s.structure_id, *s.features.values()) for s in data.structures if s.features
    ]
    assert_rows_equal(run(structures.structure_features), expected)


def test_audit_declared_values(run, data):
    def matches_formula(s, formula):
        terms = [
            re.fullmatch(r"([A-Za-z]+)(\d+\.?\d*|\.\d+)?", term)
            for term in formula.split()
        ]
        if not all(terms):
            return False
        terms_by_element = group_by(terms, lambda term: term[1])
        return terms_by_element.keys() == s.amounts.keys() and all(
            round(
                abs(
                    sum(float(term[2] or 1) for term in terms_by_element[element])
                    - amount
                ),
                9,
            )
            <= 1e-6
            for element, amount in s.amounts.items()
        )

    def audit(s):
        volume, z, formula = map((s.declared or {}).get, ("volume", "z", "formula_sum"))
        atoms_by_site = group_by(s.atoms, lambda atom: atom.site_no)
        multiplicities = [
            (site["multiplicity"], len(atoms_by_site[i]))
            for i, site in enumerate(s.sites)
        ]
        multiplicity_matches = [
            declared == actual
            for declared, actual in multiplicities
            if declared is not None
        ]
        flags = [
            None if volume is None else abs(volume - s.volume) <= 0.01 * s.volume,
            None if z is None else z == s.z,
            None if formula is None else matches_formula(s, formula),
            all(multiplicity_matches) if multiplicity_matches else None,
        ]
        return (s.structure_id, *flags, flags.count(False))

    assert_rows_equal(run(structures.audit_declared_values), map(audit, data.valid))


def test_parse_declared_formulas(run, data):
    def parse_amounts(s):
        return parse_structural_formula(
            (s.declared or {}).get("formula_structural")
        ) or {"": None}

    expected = [
        (s.structure_id, *item)
        for s in data.structures
        for item in parse_amounts(s).items()
    ]
    assert_rows_equal(run(structures.parse_declared_formulas), expected)


def test_complete_symmetry_operations(run, data):
    def snap_to_grid(operation):
        return tuple(
            (*row[:3], math.floor(24 * row[3] + Fraction(1, 2)) % 24)
            for row in operation
        )

    @cache
    def compute_closure_size(operations):
        closure, frontier = set(operations), operations
        generators = np.array([[*rows, (0, 0, 0, 1)] for rows in operations], object)
        while frontier and len(closure) <= 192:
            products = (np.array(list(frontier), object)[:, None] @ generators).reshape(
                -1, 3, 4
            )
            products[:, :, 3] %= 24
            frontier = {tuple(map(tuple, rows)) for rows in products.tolist()} - closure
            closure |= frontier
        return len(closure) if len(closure) <= 192 else None

    def summarize_closure(s):
        operations = frozenset(map(snap_to_grid, s.operations))
        return (
            s.structure_id,
            len(operations),
            compute_closure_size(operations),
            compute_closure_size(operations) == len(operations),
        )

    assert_rows_equal(
        run(structures.complete_symmetry_operations), map(summarize_closure, data.valid)
    )


def test_overlap_screen(run, data):
    expected = [(s.structure_id, s.min_distance, s.plausible) for s in data.valid]
    assert_rows_equal(run(structures.overlap_screen), expected)


def test_coordination_numbers(run, data):
    expected = []
    for s in data.valid:
        symbols = np.array([atom.element for atom in s.atoms])
        for atom_no, distances in enumerate(s.distances(3.001)):
            neighbor_mask = distances.round(9) <= 3
            symbol = s.atoms[atom_no].element
            mean_distance = (
                distances[neighbor_mask].mean() if neighbor_mask.any() else None
            )
            counts = neighbor_mask.sum(), neighbor_mask[symbols == symbol].sum()
            expected.append((s.structure_id, atom_no, symbol, *counts, mean_distance))
    assert_rows_equal(run(structures.coordination_numbers), expected)


def test_bonded_fragments(run, data):
    expected = []
    for s in data.valid:
        radii = [data.elements.get(atom.element, {}).get("radius") for atom in s.atoms]
        if None not in radii:
            min_distances = [
                distances.min(axis=1) for distances in s.distances(2.3 * max(radii))
            ]
            pairs = combinations(range(len(radii)), 2)
            bonds = [
                (i, j)
                for i, j in pairs
                if min_distances[i][j] <= 1.15 * (radii[i] + radii[j])
            ]
            sizes = [
                len(component) for component in components(range(len(radii)), bonds)
            ]
            counts = len(radii), len(bonds), len(sizes), max(sizes), sizes.count(1)
            expected.append((s.structure_id, *counts))
    assert_rows_equal(run(structures.bonded_fragments), expected)


def test_duplicate_structures(run, data):
    groups = group_by(data.valid, lambda s: s.content).values()
    expected = [
        (s.structure_id, group[0].structure_id, len(group))
        for group in groups
        for s in group
    ]
    assert_rows_equal(run(structures.duplicate_structures), expected)


def test_near_duplicate_families(run, data):
    assert_rows_equal(
        run(structures.near_duplicate_families), near_duplicate_clusters(data.valid)
    )
