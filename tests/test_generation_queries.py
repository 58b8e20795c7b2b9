"""Test per-source and per-run generation metrics against brute-force reference results."""

from statistics import fmean, median

import pytest

from crystal_screen.plans import generation
from tests.brute_force.formats import parse_structural_formula
from tests.brute_force.tables import group_by, match_path_suffix, compute_yield_stats
from tests.support import assert_rows_equal, collect_records


def test_run_yield(run, data):
    runs = [
        (*key, min(s.modified_at for s in files), *compute_yield_stats(files))
        for key, files in group_by(
            data.cif_files, lambda s: (s.source, s.run_id)
        ).items()
    ]
    runs.sort(key=lambda row: (row[2], row[1] is not None, row[1]))
    expected = []
    for rows in group_by(runs, lambda row: row[0]).values():
        expected += [
            (*row, prev_rate)
            for row, prev_rate in zip(rows, [None, *(row[-1] for row in rows)])
        ]
    assert_rows_equal(run(generation.run_yield), expected)


def test_requested_formula_fidelity(run, data):
    pattern = r"(?:^|/)(?:([^/]*)_)?((?:[A-Z][a-z]?(?:0*[1-9]\d*)?)+)__\d{1,9}\.cif"
    files_by_prompt = group_by(
        match_path_suffix(data.cif_files, pattern), lambda pair: pair[1].groups("")
    )
    expected = []
    for (family, formula), files in files_by_prompt.items():
        amounts = parse_structural_formula(formula)
        requested_fractions = {
            element: amount / sum(amounts.values())
            for element, amount in amounts.items()
        }
        parsed = [s for s, _ in files if s.valid]
        same_system = [
            s for s in parsed if s.fractions.keys() == requested_fractions.keys()
        ]
        hits = sum(
            s.fractions == pytest.approx(requested_fractions, abs=1e-6)
            for s in same_system
        )
        expected.append(
            (
                family,
                formula,
                len(files),
                len(parsed),
                len(same_system),
                hits,
                hits / len(files),
            )
        )
    assert_rows_equal(run(generation.requested_formula_fidelity), expected)


def test_condition_response(run, data):
    def summarize(values):
        return (
            fmean(values),
            median(values),
            max(values),
            fmean(value > 1 for value in values),
        )

    final_samples = match_path_suffix(data.cif_files, r"FM(\d{1,9})_\d{1,9}\.cif")
    expected = []
    for key, files in group_by(
        final_samples, lambda pair: (pair[0].source, int(pair[1][1]))
    ).items():
        predictions = [s.prediction for s, _ in files if not s.stage]
        expected.append(
            (
                *key,
                len(files),
                len(predictions),
                *(summarize(predictions) if predictions else [None] * 4),
            )
        )
    assert_rows_equal(run(generation.condition_response), expected)


def test_source_scorecard(run, data):
    plausible = group_by(
        [s for s in data.cif_files if s.valid and s.plausible], lambda s: s.source
    )
    known_formulas = {s.formula_reduced for s in data.valid}
    expected = []
    for source, files in group_by(data.cif_files, lambda s: s.source).items():
        formulas = {s.formula_reduced for s in plausible[source]}
        other_formulas = {
            s.formula_reduced
            for name in plausible
            if name != source
            for s in plausible[name]
        }
        file_counts = len(files), sum(s.valid for s in files), len(plausible[source])
        formula_counts = (
            len(formulas),
            len(formulas - known_formulas),
            len(formulas - other_formulas),
        )
        expected.append(
            (
                source,
                *file_counts,
                *formula_counts,
                len(formulas - known_formulas) / len(files),
            )
        )
    assert_rows_equal(run(generation.source_scorecard), expected)


def test_element_prevalence(run, data):
    expected = []
    for source, structures in group_by(data.valid, lambda s: s.source).items():
        elements = {element for s in structures for element in s.amounts}
        by_element = {
            element: [s for s in structures if element in s.amounts]
            for element in elements
        }
        for rank, element in enumerate(
            sorted(by_element, key=lambda e: (-len(by_element[e]), e)), start=1
        ):
            matches = by_element[element]
            amounts = sum(s.amounts[element] for s in matches), fmean(
                s.fractions[element] for s in matches
            )
            expected.append(
                (
                    source,
                    element,
                    len(matches),
                    len(matches) / len(structures),
                    *amounts,
                    rank,
                )
            )
    assert_rows_equal(run(generation.element_prevalence), expected)


def test_approx_distinct_formulas(run, data):
    scopes = {("all", ""): data.valid} | group_by(
        data.valid, lambda s: ("source", s.source)
    )
    rows = collect_records(run(generation.approx_distinct_formulas))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(structures)) for key, structures in scopes.items()],
    )
    for row in rows:
        structures = scopes[row.scope, row.source]
        exact_counts = len({s.formula_reduced for s in structures}), len(
            {s.system for s in structures}
        )
        assert (row.n_formulas, row.n_systems) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
