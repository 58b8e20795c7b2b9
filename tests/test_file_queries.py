"""Test file parsing, conversion and export queries against plain Python reference parsers."""

import re
from collections import Counter
from datetime import datetime
from itertools import groupby

import pytest

from crystal_screen.plans import files
from crystal_screen.sources import cif
from tests.brute_force.crystals import gap, is_good_cell, shape_factor
from tests.brute_force.formats import parse_cif_content, number, read_cif
from tests.brute_force.tables import group_by, match_path_suffix
from tests.support import assert_rows_equal, collect_records


def test_parse_cif_structures(run, data):
    def get_declared_fields(s):
        symmetry = (s.space_group, s.space_group_no)
        counts = (len(s.symops), len(s.sites))
        return (s.block_name, *s.cell_values, *symmetry, *s.declared.values(), *counts)

    assert_rows_equal(
        run(files.parse_cif_structures),
        [
            (
                s.path,
                s.valid,
                s.has_warning,
                *(get_declared_fields(s) if s.valid else [None] * 15),
            )
            for s in data.cif_files
        ],
    )


def test_parse_cif_sites(run, data):
    assert_rows_equal(
        run(files.parse_cif_sites),
        [
            (s.path, site_no, *{**site, "occupancy": site["occupancy"] or 1.0}.values())
            for s in data.cif_files
            if s.valid
            for site_no, site in enumerate(s.sites)
        ],
    )


def test_admit_for_inference(run, data):
    assert_rows_equal(
        run(files.admit_for_inference),
        [
            (
                s.path,
                s.source,
                s.valid,
                s.reason,
                len(s.sites) if s.valid else None,
                s.has_warning,
            )
            for s in data.cif_files
        ],
    )


def test_parse_atom_types(run, data):
    def diff_from_reference(element, name, value):
        reference = data.elements.get(element, {}).get(name)
        return None if None in (value, reference) else value - reference

    expected = []
    for s in data.cif_files:
        for type_no, row in enumerate(
            parse_cif_content(s.text or "")[2]("_atom_type_symbol")
        ):
            element, names = row["_atom_type_symbol"], (
                "electronegativity",
                "radius",
                "ionic_radius",
            )
            values = {name: number(row.get(f"_atom_type_{name}")) for name in names}
            diffs = (
                diff_from_reference(element, name, values[name]) for name in names[:2]
            )
            expected.append(
                (s.path, type_no, s.valid, element, *values.values(), *diffs)
            )
    assert_rows_equal(run(files.parse_atom_types), expected)


def test_parses_each_distinct_text_once_per_batch(spark, data, monkeypatch):
    n_parsed = spark.sparkContext.accumulator(0)
    read_fields = cif.read_fields

    def read_fields_spy(texts):
        n_parsed.add(len(texts))
        return read_fields(texts)

    monkeypatch.setattr(cif, "read_fields", read_fields_spy)
    sample = data.cif_files[-300:]
    texts = spark.createDataFrame(
        [(s.path, s.text) for s in sample] * 6, "path string, text string"
    ).coalesce(1)
    parsed = cif.parse_cif(texts).selectExpr(
        "path", "if(reason IS NULL, cell.a, NULL) AS a"
    )
    assert_rows_equal(
        parsed, [(s.path, s.cell["a"] if s.valid else None) for s in sample] * 6
    )
    assert n_parsed.value == len(
        {s.text.removeprefix("\ufeff") for s in sample if s.text}
    )


def test_file_provenance(run, data):
    def parse_run_timestamp(name):
        match = re.search(r"(?<!\d)(\d{8})(?!\d)(?:_(\d{6})(?!\d))?", name, re.ASCII)
        try:
            return match and datetime.fromisoformat(
                f"{match[1]}T{match[2] or '000000'}"
            )
        except ValueError:
            return None

    def parse_provenance(path):
        segments = path.split("/")
        folders = segments[2:-1] if segments[1:2] == ["outputs"] else segments[1:-1]
        while folders and re.fullmatch("cif_.*|generated_crystals_cif", folders[-1]):
            folders.pop()
        stem = segments[-1].rsplit(".", 1)[0]
        condition_matches = re.findall(r"FM([0-9]+)_(?:([0-9]+)_)?[0-9]+\Z", stem) or [
            ("", "")
        ]
        digits = (stem[len(stem.rstrip("0123456789")) :], *condition_matches[0])
        numbers = [int(text) if text and int(text) < 2**31 else None for text in digits]
        run_name = "/".join(folders)
        return (
            path,
            segments[0],
            run_name if folders else None,
            parse_run_timestamp(run_name),
            *numbers,
        )

    input_rows = data.rows("cif_files") + data.rows("prediction_errors")
    paths = {
        row["path"].replace("\\", "/") for row in input_rows if row["path"] is not None
    }
    assert_rows_equal(run(files.file_provenance), map(parse_provenance, paths))


def test_split_xyz_frames(run, data):
    def get_geometry(s):
        return (len(s.sites), *s.cell_values, s.volume) if s.valid else [None] * 8

    expected = [(s.path, s.frame, s.reason, *get_geometry(s)) for s in data.frames]
    assert_rows_equal(run(files.split_xyz_frames), expected)


def test_xyz_fractional_sites(run, data):
    assert_rows_equal(
        run(files.xyz_fractional_sites),
        [
            (s.path, s.frame, site_no, site["element"], site["x"], site["y"], site["z"])
            for s in data.frames
            for site_no, site in enumerate(s.sites or [])
        ],
    )


def test_convert_xyz_to_cif(run, data):
    def build_expected_row(s):
        symbols = [site["element"] for site in s.sites]
        run_lengths = [(symbol, len(list(group))) for symbol, group in groupby(symbols)]
        formula_structural = "".join(
            symbol + (str(n) if n > 1 else "") for symbol, n in run_lengths
        )
        formula_sum = " ".join(f"{symbol}{n}" for symbol, n in Counter(symbols).items())
        file_name = f"cand_{s.frame + 1:04d}.cif"
        return (
            s.path,
            s.frame,
            file_name,
            formula_structural,
            formula_sum,
            len(symbols),
            *s.cell_values,
        )

    assert_rows_equal(
        run(files.convert_xyz_to_cif),
        [build_expected_row(s) for s in data.frames if s.valid],
    )


def test_clean_cif_folder(run, data):
    def build_expected_row(s):
        sorted_atoms = sorted(
            s.atoms, key=lambda atom: data.standard_order(atom.element)
        )
        cell = {name: round(value, 8) for name, value in s.cell.items()}
        volume = (
            cell["a"] * cell["b"] * cell["c"] * shape_factor(cell) ** 0.5
            if is_good_cell(cell)
            else s.volume
        )
        return (
            s.path,
            len(sorted_atoms),
            " ".join(atom.label for atom in sorted_atoms),
            round(volume, 8),
        )

    assert_rows_equal(
        run(files.clean_cif_folder),
        [build_expected_row(s) for s in data.cif_files if s.valid],
    )


def test_pack_cifs_to_xyz(run, data):
    def can_be_packed(s):
        return s.valid and all(
            a.occupancy == 1 and a.element.isascii() and a.element.isalpha()
            for a in s.atoms
        )

    rows = sorted(collect_records(run(files.pack_cifs_to_xyz)))
    sources = {s.path: s for s in data.cif_files if can_be_packed(s)}
    expected = [
        (s.path, len(s.atoms), s.formula_sum, s.volume) for s in sources.values()
    ]
    assert_rows_equal([(row.path, *row[4:]) for row in rows], expected)
    for frames in group_by(rows, lambda row: row.xyz_path).values():
        assert [row.frame for row in frames] == list(range(len(frames)))
        assert len({row.path.rpartition("/")[0] for row in frames}) == 1
    for frames in group_by(rows, lambda row: row.path.rpartition("/")[0]).values():
        assert len({row.xyz_path for row in frames}) == -(-len(frames) // 1000)
    for row in rows:
        source, lines = sources[row.path], [
            line.split() for line in row.text.splitlines()[2:]
        ]
        assert [line[0] for line in lines] == [atom.element for atom in source.atoms]
        coordinates = [float(value) for line in lines for value in line[1:]]
        assert coordinates == pytest.approx(
            (source.positions @ source.lattice).ravel(), abs=1e-8
        )


def test_export_p1_cif_round_trip_preserves_atoms(run, data):
    exported = collect_records(run(files.export_p1_cif))
    assert_rows_equal(
        [(row.structure_id, row.n_sites, row.formula, row.volume) for row in exported],
        [(s.structure_id, len(s.atoms), s.formula_sum, s.volume) for s in data.valid],
    )
    for row, original in zip(sorted(exported), data.valid):
        reparsed = read_cif({"path": "", "text": row.text})
        assert (reparsed.space_group, reparsed.space_group_no, reparsed.symops) == (
            "P 1",
            1,
            ["x, y, z"],
        )
        assert (reparsed.cell, reparsed.declared["z"]) == (original.cell, original.z)
        for site, atom in zip(reparsed.sites, original.atoms, strict=True):
            expected = (
                atom.element,
                atom.label,
                1,
                atom.x,
                atom.y,
                atom.z,
                atom.occupancy,
            )
            assert tuple(site.values()) == pytest.approx(expected, abs=1e-8)


def test_reconcile_frames_with_cifs(run, data):
    def is_same_structure(frame, cif):
        return (
            cif.valid
            and [site["element"] for site in cif.sites]
            == [site["element"] for site in frame.sites]
            and all(
                abs(a - b) <= 1e-4 for a, b in zip(cif.cell_values, frame.cell_values)
            )
            and all(
                gap(p[k], q[k]) <= 1e-4
                for p, q in zip(cif.sites, frame.sites)
                for k in "xyz"
            )
        )

    numbered_cifs = match_path_suffix(
        data.cif_files, r"(?:^|/)(cand|gen|generated_crystals)_(\d+)\.cif"
    )
    by_frame = group_by(
        numbered_cifs,
        lambda pair: (pair[0].run_id, int(pair[1][2]) - (pair[1][1] == "cand")),
    )

    def reconcile_frame(frame):
        candidates = [
            cif
            for cif, _ in by_frame[frame.run_id, frame.frame]
            if cif.run_id is not None
        ]
        if matches := [cif.path for cif in candidates if is_same_structure(frame, cif)]:
            return "match", min(matches)
        return (
            ("differs", min(cif.path for cif in candidates))
            if candidates
            else ("missing", None)
        )

    expected = [(s.path, s.frame, *reconcile_frame(s)) for s in data.frames if s.valid]
    assert_rows_equal(run(files.reconcile_frames_with_cifs), expected)
