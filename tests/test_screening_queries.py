"""Tests that compare scoring and shortlist queries with brute-force reference implementations."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from crystal_screen.models.trees import TreeEnsemble
from crystal_screen.operators import shortlists
from crystal_screen.operators.scoring import with_prediction
from crystal_screen.plans import screening
from crystal_screen.sources.cif import parse_cif
from tests.brute_force.tables import group_by
from tests.support import assert_rows_equal, collect_records

ERRORS = {
    "scan": "Invalid CIF file with no structures!",
    "parse": "Invalid CIF file with no structures!",
    "featurize": "unknown element",
    "predict": "missing feature",
}


def test_predict_cif_folder(run, data):
    def get_expected_outcome(s):
        if s.stage:
            return None, None, None, None, s.stage, ERRORS[s.stage]
        return s.formula_sum, len(s.atoms), s.has_warning, s.prediction, None, None

    expected = [(s.path, s.source, *get_expected_outcome(s)) for s in data.cif_files]
    assert_rows_equal(run(screening.predict_cif_folder), expected)


def test_predict_xyz_frames(run, data):
    def get_expected_outcome(s):
        return [None] * 3 if s.stage else (s.formula_sum, len(s.atoms), s.prediction)

    expected = [
        (s.path, s.frame, s.stage, *get_expected_outcome(s)) for s in data.frames
    ]
    paths_with_frames = {s.path for s in data.frames}
    for file in data.rows("xyz_files"):
        if file["path"] not in paths_with_frames:
            expected.append(
                (file["path"], 0, "parse" if file["text"] else "scan", None, None, None)
            )
    assert_rows_equal(run(screening.predict_xyz_frames), expected)


def test_screen_and_diagnose(run, data):
    def classify_outcome(s):
        if s.stage in (None, "scan"):
            return "empty_file" if s.stage else "predicted"
        if s.has_warning:
            return "crystallm_postprocess_failed"
        return "other" if s.valid else "no_structures_parsed"

    def compute_failure_pct(files):
        pct = Decimal(100 * len(files)) / sum(
            s.stage is not None for s in data.cif_files
        )
        return (
            float(pct.quantize(Decimal("0.01"), ROUND_HALF_UP))
            if files[0].stage
            else None
        )

    groups = group_by(data.cif_files, lambda s: (s.source, classify_outcome(s)))
    assert_rows_equal(
        run(screening.screen_and_diagnose),
        [
            (*key, len(files), compute_failure_pct(files), min(s.path for s in files))
            for key, files in groups.items()
        ],
    )


def test_rescoring_replaces_existing_columns(inputs):
    def score_files(files_df):
        return with_prediction(parse_cif(files_df), inputs.elements, inputs.model())

    scored_df = score_files(inputs.cif_files())
    rescored_df = score_files(scored_df)
    assert sorted(rescored_df.columns) == sorted(scored_df.columns)
    assert_rows_equal(
        rescored_df.select("path", "prediction"),
        collect_records(scored_df.select("path", "prediction")),
    )


def test_score_linear_model(run, data):
    predictions = [
        (s, model, data.predict(s, model))
        for s in data.structures
        for model in data.models
    ]
    expected = [
        (s.structure_id, model, data.stage(s, value), value)
        for s, model, value in predictions
    ]
    assert_rows_equal(run(screening.score_linear_model), expected)


def test_score_tree_model_in_single_or_multiple_passes(run, data, inputs):
    nodes = {(row["tree_no"], row["node_no"]): row for row in data.rows("model_nodes")}
    roots = [node for node in nodes.values() if node["node_no"] == 0]

    def predict_tree(node, features):
        while node["feature"] != "leaf":
            if (value := features.get(node["feature"])) is None:
                return None
            node = nodes[
                node["tree_no"],
                node["left_no" if value <= node["threshold"] else "right_no"],
            ]
        return node["estimate"]

    expected = []
    for s in data.structures:
        estimates = [predict_tree(root, s.features or {}) for root in roots]
        mean, stddev = (
            (None, None) if None in estimates else (fmean(estimates), pstdev(estimates))
        )
        expected.append((s.structure_id, data.stage(s, mean), mean, stddev))
    assert_rows_equal(run(screening.score_tree_model), expected)

    chunked_ensemble = TreeEnsemble(
        inputs.table("model_nodes"), max_nodes=len(nodes) // 2
    )
    scored_df = with_prediction(inputs.structures(), inputs.elements, chunked_ensemble)
    assert_rows_equal(
        scored_df.select("structure_id", "stage", "prediction", "spread"), expected
    )


def test_top_candidates(run, data):
    candidates = [
        s for s in data.cif_files if not s.stage and not s.has_warning and s.plausible
    ]
    candidates.sort(key=lambda s: (-round(s.prediction, 9), s.path))
    expected = []
    for source, files in group_by(candidates, lambda s: s.source).items():
        formula_groups = list(group_by(files, lambda s: s.formula_reduced).items())[:20]
        for rank, (formula, group) in enumerate(formula_groups, start=1):
            expected.append(
                (source, rank, group[0].path, formula, group[0].prediction, len(group))
            )
    assert_rows_equal(run(screening.top_candidates), expected)


def test_pareto_candidates_in_single_or_multiple_chunks(run, data, inputs):
    def get_costs(s):
        values = -s.prediction, s.features["frac_lanthanide"], s.features["density"]
        return tuple(round(value, 9) for value in values)

    def dominates(a, b):
        return a != b and all(p <= q for p, q in zip(a, b))

    expected = []
    for n_elements, candidates in group_by(
        data.scored, lambda s: len(s.amounts)
    ).items():
        points = sorted(map(get_costs, candidates))
        for s, point in zip(candidates, map(get_costs, candidates)):
            if not any(dominates(other, point) for other in points):
                values = (
                    s.prediction,
                    s.features["frac_lanthanide"],
                    s.features["density"],
                )
                expected.append(
                    (s.structure_id, n_elements, s.formula_reduced, *values)
                )
    assert_rows_equal(run(screening.pareto_candidates), expected)
    assert_rows_equal(
        shortlists.compute_pareto_front(inputs.scored_structures(), chunk_size=7),
        expected,
    )


def test_pareto_front_spanning_multiple_chunks_is_complete(spark):
    # Each even id is a trade-off between moment and density, and dominates only the next odd id.
    objectives = (
        "double(id DIV 2) AS prediction",
        "0D AS frac_lanthanide",
        "double(id) AS density",
    )
    scored_df = spark.range(120, numPartitions=1).selectExpr(
        "id AS structure_id", "2 AS n_elements", *objectives
    )
    permuted_df = scored_df.selectExpr(
        "*", "'FeO' AS formula_reduced"
    ).sortWithinPartitions(F.hash("structure_id"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        front_df = shortlists.compute_pareto_front(permuted_df, chunk_size=10).select(
            "structure_id"
        )
        assert_rows_equal(
            front_df, [(structure_id,) for structure_id in range(0, 120, 2)]
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_diverse_shortlist_with_large_or_small_pool(run, data, inputs):
    def distance(a, b):
        elements = a.fractions | b.fractions
        return math.dist(
            *([s.fractions.get(element, 0) for element in elements] for s in (a, b))
        )

    min_distances = {s: math.inf for s in data.scored if s.prediction >= 1}
    expected = []
    while len(expected) < 25 and round(max(min_distances.values()), 9) > 0:
        selected = max(
            min_distances,
            key=lambda s: (round(min_distances[s], 9), round(s.prediction, 9)),
        )
        fields = selected.structure_id, selected.formula_reduced, selected.prediction
        expected.append(
            (len(expected) + 1, *fields, min_distances[selected] if expected else None)
        )
        min_distances = {
            s: min(current_min, distance(s, selected))
            for s, current_min in min_distances.items()
        }
    assert_rows_equal(run(screening.diverse_shortlist), expected)
    assert_rows_equal(
        shortlists.select_diverse_shortlist(inputs.scored_structures(), pool_size=10),
        expected,
    )


def test_element_pair_moments(run, data):
    element_counts = Counter(element for s in data.scored for element in s.amounts)
    pairs = [
        (pair, s.prediction) for s in data.scored for pair in combinations(s.amounts, 2)
    ]
    n_scored, expected = len(data.scored), []
    for (a, b), group in group_by(pairs, lambda entry: entry[0]).items():
        values = [value for _, value in group]
        lift = len(values) * n_scored / (element_counts[a] * element_counts[b])
        expected.append((a, b, len(values), lift, fmean(values), max(values)))
    assert_rows_equal(run(screening.element_pair_moments), expected)


def test_chemical_system_catalog(run, data):
    def build_entry(system, members):
        best = max(members, key=lambda s: round(s.prediction, 9))
        distinct_counts = len({s.formula_reduced for s in members}), len(
            {s.source for s in members}
        )
        counts = (
            len(members),
            *distinct_counts,
            sum(s.label is not None for s in members),
        )
        return system, *counts, best.structure_id, best.formula_reduced, best.prediction

    systems = group_by(data.scored, lambda s: s.system)
    assert_rows_equal(
        run(screening.chemical_system_catalog),
        map(build_entry, systems, systems.values()),
    )


def test_approx_prediction_quantiles(run, data):
    sources = group_by(data.scored, lambda s: s.source)
    rows = collect_records(run(screening.approx_prediction_quantiles))
    assert_rows_equal(
        [row[:3] for row in rows],
        [
            (name, pct, len(sources[name]))
            for name in sources
            for pct in (5, 25, 50, 75, 95, 99)
        ],
    )
    for source, pct, n, estimate in rows:
        values = sorted(s.prediction for s in sources[source])
        positions = range(
            bisect_left(values, estimate - 1e-12),
            bisect_right(values, estimate + 1e-12),
        )
        assert any(
            i + 1 == pytest.approx(n * pct / 100, abs=0.002 * n + 1) for i in positions
        )
