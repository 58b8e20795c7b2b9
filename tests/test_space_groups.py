"""Tests for space group detection and equivalent structure matching."""

from itertools import product

import numpy as np
import pytest

from crystal_screen.operators.equivalence import match_equivalent
from crystal_screen.operators.space_groups import (
    with_space_group_number,
    with_space_group,
)
from crystal_screen.operators.validation import with_invalid_reason
from crystal_screen.plans import generation, structures
from tests.brute_force.crystals import Structure, read_operation
from tests.brute_force.formats import read_cif
from tests.builders import make_structure
from tests.support import assert_rows_equal, collect_records, table

TRICLINIC = (5.1, 6.3, 7.7, 81, 97, 103)
MONOCLINIC = (5.1, 6.3, 7.7, 90, 104, 90)
ORTHORHOMBIC = (6.1, 7.3, 8.7, 90, 90, 90)
TETRAGONAL = (7.1, 7.1, 8.7, 90, 90, 90)
HEXAGONAL = (7.1, 7.1, 9.7, 90, 90, 120)
CUBIC = (12, 12, 12, 90, 90, 90)
CENTERING_TRANSLATIONS = {
    "P": "",
    "A": "x,y+1/2,z+1/2",
    "C": "x+1/2,y+1/2,z",
    "I": "x+1/2,y+1/2,z+1/2",
    "F": "x,y+1/2,z+1/2 x+1/2,y+1/2,z",
    "R": "x+2/3,y+1/3,z+1/3",
}
# Symbol, point group, cell and generators, as in the International Tables.
SPACE_GROUP_CASES = [
    ("P1", "1", TRICLINIC, "x,y,z"),
    ("P-1", "-1", TRICLINIC, "-x,-y,-z"),
    ("P2_1", "2", MONOCLINIC, "-x,y+1/2,-z"),
    ("Cc", "m", MONOCLINIC, "x,-y,z+1/2"),
    ("C2/m", "2/m", MONOCLINIC, "-x,y,-z -x,-y,-z"),
    ("P2_1/c", "2/m", MONOCLINIC, "-x,y+1/2,-z+1/2 -x,-y,-z"),
    ("I222", "222", ORTHORHOMBIC, "-x,-y,z -x,y,-z"),
    ("I2_12_12_1", "222", ORTHORHOMBIC, "-x+1/2,-y,z+1/2 -x,y+1/2,-z+1/2"),
    ("Aem2", "mm2", ORTHORHOMBIC, "-x,-y,z x,-y+1/2,z"),
    ("Fdd2", "mm2", ORTHORHOMBIC, "-x,-y,z x+1/4,-y+1/4,z+1/4"),
    ("Pnma", "mmm", ORTHORHOMBIC, "-x+1/2,-y,z+1/2 -x,y+1/2,-z -x,-y,-z"),
    ("Cmcm", "mmm", ORTHORHOMBIC, "-x,-y,z+1/2 -x,y,-z+1/2 -x,-y,-z"),
    ("P4_1", "4", TETRAGONAL, "-y,x,z+1/4"),
    ("P4_32_12", "422", TETRAGONAL, "-y+1/2,x+1/2,z+3/4 y,x,-z"),
    ("I-42d", "-42m", TETRAGONAL, "y,-x,-z -x+1/2,y,-z+3/4"),
    ("P-4m2", "-42m", TETRAGONAL, "y,-x,-z x,-y,z"),
    ("P4_2/mnm", "4/mmm", TETRAGONAL, "-y+1/2,x+1/2,z+1/2 y,x,-z -x,-y,-z"),
    ("I4/mcm", "4/mmm", TETRAGONAL, "-y,x,z -x,y,-z+1/2 -x,-y,-z"),
    ("I4_1/amd", "4/mmm", TETRAGONAL, "-y+1/4,x+3/4,z+1/4 x,-y,-z -x,-y,-z"),
    ("P3_121", "32", HEXAGONAL, "-y,x-y,z+1/3 y,x,-z"),
    ("P-31c", "-3m", HEXAGONAL, "-y,x-y,z -y,-x,-z+1/2 -x,-y,-z"),
    ("R-3c", "-3m", HEXAGONAL, "-y,x-y,z y,x,-z+1/2 -x,-y,-z"),
    ("P6_5", "6", HEXAGONAL, "x-y,x,z+5/6"),
    ("P-62m", "-6m2", HEXAGONAL, "-y,x-y,z x,y,-z y,x,-z"),
    ("P6_3/mmc", "6/mmm", HEXAGONAL, "x-y,x,z+1/2 y,x,-z -x,-y,-z"),
    ("I2_13", "23", CUBIC, "z,x,y -x+1/2,-y,z+1/2"),
    ("Pa-3", "m-3", CUBIC, "z,x,y -x+1/2,-y,z+1/2 -x,-y,-z"),
    ("P4_332", "432", CUBIC, "z,x,y y+1/4,x+3/4,-z+3/4"),
    ("F-43m", "-43m", CUBIC, "z,x,y -x,-y,z y,x,z"),
    ("Pm-3n", "m-3m", CUBIC, "z,x,y y+1/2,x+1/2,-z+1/2 -x,-y,-z"),
    ("Fd-3m", "m-3m", CUBIC, "z,x,y y+3/4,x+1/4,-z+1/2 -x,-y,-z"),
    ("Ia-3d", "m-3m", CUBIC, "z,x,y y+3/4,x+1/4,-z+1/4 -x,-y,-z"),
]


def crystal(structure_id, symbol, cell, generators):
    """Build a structure from the symmetry orbits of three elements in general positions."""
    operation_strings = f"{generators} {CENTERING_TRANSLATIONS[symbol[0]]}".split()
    matrices = np.array([read_operation(text) for text in operation_strings], float)
    seeds = {
        "Fe": (0.031, 0.113, 0.217),
        "O": (0.347, 0.163, 0.071),
        "Co": (0.193, 0.431, 0.359),
    }
    sites = []
    for element, seed in seeds.items():
        orbit, pending = {}, [np.array(seed)]
        while pending:
            point = pending.pop()
            if orbit.setdefault(tuple((point % 1).round(5) % 1), point) is point:
                pending += list(matrices @ [*point, 1] % 1)
        sites += [(element, *point) for point in orbit.values()]
    return make_structure(structure_id, sites, cell)


def make_equivalent_supercell(row, seed, repeats=(1, 1, 1), noise=0.0):
    """Build a sheared supercell of the same crystal with a random origin and site order."""
    rng = np.random.default_rng(seed)
    original = Structure(row)
    shear = np.eye(3) + np.triu(rng.integers(-1, 2, (3, 3)), 1)
    transform = np.roll(shear, 1, axis=0) @ np.diag(repeats)
    vectors = transform @ original.lattice
    origin = rng.random(3)
    sites = [
        (
            atom.element,
            *(position + shift + origin + noise * rng.uniform(-1, 1, 3))
            @ np.linalg.inv(transform),
        )
        for atom, position in zip(original.atoms, original.positions)
        for shift in product(*map(range, repeats))
    ]
    lengths = np.linalg.norm(vectors, axis=1)
    cosines = [
        vectors[i] @ vectors[j] / lengths[i] / lengths[j]
        for i, j in ((1, 2), (0, 2), (0, 1))
    ]
    shuffled = [sites[i] for i in rng.permutation(len(sites))]
    return make_structure(
        row["structure_id"], shuffled, (*lengths, *np.degrees(np.arccos(cosines)))
    )


@pytest.fixture(scope="module")
def crystals():
    return [
        crystal(i, symbol, cell, generators)
        for i, (symbol, _, cell, generators) in enumerate(SPACE_GROUP_CASES)
    ]


def archive(spark, rows):
    return with_invalid_reason(table(spark, "structures", rows))


@pytest.mark.parametrize("repeats", [(1, 1, 1), (2, 1, 1)])
def test_detects_space_groups_regardless_of_cell_choice(spark, crystals, repeats):
    rows = [
        make_equivalent_supercell(row, seed, repeats, noise=1e-5)
        for seed, row in enumerate(crystals)
    ]
    result_df = with_space_group(archive(spark, rows)).select(
        "structure_id", "space_group", "point_group"
    )
    assert_rows_equal(
        result_df, [(i, *case[:2]) for i, case in enumerate(SPACE_GROUP_CASES)]
    )


def test_large_supercell_reduces_to_primitive_cell_unless_it_has_vacancies(spark):
    supercell = make_equivalent_supercell(make_structure(0), 1, repeats=(6, 5, 7))
    with_vacancies = {**supercell, "structure_id": 1, "sites": supercell["sites"][2:]}
    results = (
        with_space_group(archive(spark, [supercell, with_vacancies]))
        .orderBy("structure_id")
        .collect()
    )
    assert [row.n_primitive_atoms for row in results] == [2, 418]
    assert results[0].space_group == "Pm-3m" and results[1].n_operations <= 8


def test_symmetry_depends_on_elements_occupancies_and_tolerance(spark, inputs):
    variants = {
        "Im-3m": [("Fe", 0, 0, 0), ("Fe", 0.5, 0.5, 0.5001)],
        "Pm-3m": [
            ("Fe", 0, 0, 0),
            ("Fe", 0.5, 0.5, 0.5, 0.5),
            ("Co", 0.5, 0.5, 0.5, 0.5),
        ],
        "P4mm": [("Fe", 0, 0, 0), ("O", 0.5, 0.5, 0.52)],
        "P4/mmm": [
            ("Fe", 0, 0, 0),
            ("Fe", 0, 0, 0),
            ("Fe", 0, 0, 0.5),
            ("Fe", 0, 0, 0.5),
        ],
    }
    rows = [
        make_structure(i, sites, space_group_no=221)
        for i, sites in enumerate(variants.values())
    ]
    result_df = with_space_group_number(
        with_space_group(archive(spark, rows)), inputs.table("space_groups")
    )
    expected = [(i, symbol, symbol == "Pm-3m") for i, symbol in enumerate(variants)]
    assert_rows_equal(
        result_df.select("structure_id", "space_group", "as_declared"), expected
    )


def test_declared_space_group_matches_in_any_setting(spark, inputs, crystals):
    declarations = [("P 1 21/c 1", 14), ("P2_1/n", 14), ("P2/c", 13), (None, None)]
    rows = [
        {**crystals[5], "space_group": name, "space_group_no": number}
        for name, number in declarations
    ]
    result_df = with_space_group_number(
        with_space_group(archive(spark, rows)), inputs.table("space_groups")
    )
    expected = [(name, 14, number and number == 14) for name, number in declarations]
    assert_rows_equal(
        result_df.select("declared_space_group", "space_group_no", "as_declared"),
        expected,
    )


def test_relaxed_space_groups_are_in_lookup_table_and_invariant_to_cell_choice(
    spark, run, data
):
    rows = collect_records(run(structures.relaxed_space_groups))
    lookup_rows = data.rows("space_groups")
    valid = [row for row in data.rows("relaxed_structures") if Structure(row).valid]
    assert len(rows) == len(valid) and {row[1:5] for row in rows} <= {
        tuple(row.values()) for row in lookup_rows
    }
    assert sum(row.space_group_no > 1 for row in rows) > len(rows) / 2
    supercell_rows = collect_records(
        with_space_group(
            archive(
                spark, [make_equivalent_supercell(row, 3, (1, 1, 2)) for row in valid]
            )
        )
    )
    # Noise close to the tolerance may count as symmetry in one cell and not in another.
    assert len(
        {(row.structure_id, row.space_group) for row in supercell_rows}
        & {row[:2] for row in rows}
    ) > 0.95 * len(rows)


def test_archive_structures_have_at_least_their_declared_symmetry(run, data):
    rows = sorted(collect_records(run(structures.detect_space_group)))
    assert [row.structure_id for row in rows] == [s.structure_id for s in data.valid]
    complete_ids = {
        r.structure_id
        for r in collect_records(run(structures.complete_symmetry_operations))
        if r[-1]
    }
    n_checked = 0
    for row, s in zip(rows, data.valid):
        rotations = np.unique(np.array(s.operations, float)[:, :, :3], axis=0)
        metric = s.lattice @ s.lattice.T
        if row.structure_id in complete_ids and np.allclose(
            rotations.mT @ metric @ rotations, metric
        ):
            assert row.n_operations % len(rotations) == 0
            n_checked += len(rotations) > 1
    assert n_checked


@pytest.mark.parametrize("chunk_size", [500, 2])
def test_matches_equivalent_supercells_to_archived_structures(
    spark, crystals, chunk_size
):
    small_crystals = [row for row in crystals if len(row["sites"]) <= 36]
    same_cell = [
        make_structure(100 + i, [("Fe", 0, 0, 0), ("O", 0.1 * i, 0.2, 0.3)], TRICLINIC)
        for i in range(7)
    ]
    duplicates = [{**same_cell[5], "structure_id": 200 + i} for i in range(5)]
    candidates = [
        make_equivalent_supercell(row, 7, (1, 3, 1), noise=0.001)
        for row in small_crystals + same_cell
    ]
    excluded_ids = {small_crystals[3]["structure_id"], 106}
    archived = [
        row
        for row in small_crystals + same_cell + duplicates
        if row["structure_id"] not in excluded_ids
    ]

    matches_df = match_equivalent(
        archive(spark, candidates), archive(spark, archived), chunk_size
    )
    id_by_path = {row["path"]: row["structure_id"] for row in candidates}
    expected = [
        (path, None if i in excluded_ids else i) for path, i in id_by_path.items()
    ]
    assert_rows_equal(matches_df.select("path", "structure_id"), expected)


def test_matches_supercell_with_partial_occupancy(spark):
    disordered = make_structure(
        1, [("Co", 0, 0, 0, 0.5), ("Fe", 0, 0, 0, 0.5), ("O", 0.5, 0.5, 0.5)]
    )

    def make_doubled_cell(structure_id, cobalt_occupancy):
        sites = [
            ("Co", 0, 0, 0, cobalt_occupancy),
            ("Fe", 0, 0, 0, 1 - cobalt_occupancy),
            ("O", 0.25, 0.5, 0.5),
        ]
        sites += [(element, x + 0.5, *rest) for element, x, *rest in sites]
        return make_structure(structure_id, sites, (8, 4, 4, 90, 90, 90))

    matches_df = match_equivalent(
        archive(spark, [make_doubled_cell(2, 0.5), make_doubled_cell(3, 0.25)]),
        archive(spark, [disordered]),
    )
    assert_rows_equal(
        matches_df.drop("formula"), [("lab/2.cif", 1), ("lab/3.cif", None)]
    )


def test_resubmitted_files_match_structures_with_similar_composition_and_volume(
    run, data
):
    files_by_path = {
        s.path: s for s in map(read_cif, data.rows("resubmitted_files")) if s.valid
    }
    rows = collect_records(run(generation.match_resubmitted_files))
    structures_by_id = {s.structure_id: s for s in data.valid}
    matched = [
        (files_by_path[row.path], structures_by_id[row.structure_id])
        for row in rows
        if row.is_known
    ]
    assert sorted(row.path for row in rows) == sorted(files_by_path) and len(
        rows
    ) / 4 < len(matched) < len(rows)
    for candidate, archived in matched:
        scale = len(candidate.atoms) / len(archived.atoms)
        assert candidate.amounts == pytest.approx(
            {element: n * scale for element, n in archived.amounts.items()}, rel=1e-3
        )
        assert candidate.volume == pytest.approx(archived.volume * scale, rel=0.1)


def test_matched_structures_have_same_formula_and_similar_volume_per_formula_unit(
    run, data
):
    rows = collect_records(run(generation.match_equivalent_structures))
    files_by_path = {s.path: s for s in data.cif_files if s.valid}
    structures_by_id = {s.structure_id: s for s in data.valid}
    assert_rows_equal(
        [row[:2] for row in rows],
        [(path, s.formula_reduced) for path, s in files_by_path.items()],
    )
    matched = [
        (files_by_path[row.path], structures_by_id[row.structure_id])
        for row in rows
        if row.is_known
    ]
    assert matched
    for candidate, archived in matched:
        assert candidate.formula_reduced == archived.formula_reduced
        assert candidate.volume / candidate.z == pytest.approx(
            archived.volume / archived.z, rel=0.1
        )
