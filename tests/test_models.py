"""Tests for malformed, degenerate and user-supplied models."""

import os
import pickle

import numpy as np
import pytest
from pyspark import cloudpickle

from crystal_screen.jobs.train import train_magnetic_classifier, train_moment_model
from crystal_screen.models.feature_space import (
    cluster_kmeans,
    with_principal_components,
)
from crystal_screen.models.linear import MultiLinearModel, LinearModel
from crystal_screen.models.loading import load_model
from crystal_screen.models.neighbours import find_labelled_neighbours
from crystal_screen.models.ridge import cross_validate, fit_ridge
from crystal_screen.models.supplied import SuppliedModel
from crystal_screen.models.trees import TreeEnsemble
from crystal_screen.operators.features import FEATURES
from crystal_screen.operators.scoring import outcomes, with_prediction
from crystal_screen.operators.validation import with_invalid_reason
from tests.builders import make_structure
from tests.support import assert_rows_equal, collect_records, table

EXPECTED_FAILURES = [(5, "featurize", None), (6, "parse", None)]


@pytest.fixture
def score(spark, inputs):
    """Outcomes for cells of one to three iron atoms, helium, an unknown element and no atoms."""
    rows = [
        make_structure(n, [("Fe", i / 4, 0, 0) for i in range(n)]) for n in (1, 2, 3)
    ]
    rows += [
        make_structure(4, [("He", 0, 0, 0)]),
        make_structure(5, [("Qq", 0, 0, 0)]),
        make_structure(6, []),
    ]
    structures_df = with_invalid_reason(table(spark, "structures", rows).coalesce(1))
    return lambda model, score_fn=outcomes, *keep_cols: score_fn(
        structures_df, inputs.elements, model, *keep_cols
    )


def select_predictions(score, model):
    return score(model, with_prediction).select("structure_id", "stage", "prediction")


def examples(spark, n_rows, density_expr, label_expr="0D", fold="0"):
    """Build training examples in which every feature except density is constant."""
    features = (
        f"{density_expr if name == 'density' else '0.1D'} AS {name}"
        for name in FEATURES
    )
    return spark.range(n_rows).selectExpr(
        "id AS structure_id",
        *features,
        f"{label_expr} AS label",
        f"int({fold}) AS fold",
    )


def test_linear_models_require_only_referenced_features(score):
    models = {
        "count": LinearModel({"n_atoms": 2.0}),
        "needs_en": LinearModel({"intercept": 1.0, "en_dev": 0.0}),
        "typo": LinearModel({"intercept": 1.0, "N_atoms": 1.0}),
    }
    values = {
        "count": [2.0, 4.0, 6.0, 2.0],
        "needs_en": [1.0, 1.0, 1.0, None],
        "typo": [None] * 4,
    }
    multi_df = score(MultiLinearModel(models), with_prediction)
    for name, model in models.items():
        expected = [
            (i, None if v else "predict", v) for i, v in enumerate(values[name], 1)
        ] + EXPECTED_FAILURES
        assert_rows_equal(single_df := select_predictions(score, model), expected)
        assert_rows_equal(
            multi_df.filter(multi_df.model == name).select(single_df.columns), expected
        )


@pytest.mark.parametrize(
    "right_branch",
    [[], [(0, 2, "typo", 0.0, 1, 1, 0.0)], [(0, 2, "n_atoms", 0.0, 1, 0, 0.0)]],
    ids=["missing node", "unknown feature", "cycle"],
)
def test_invalid_branch_fails_only_rows_that_reach_it(spark, score, right_branch):
    nodes = [
        (0, 0, "n_atoms", 2.0, 1, 2, 9.0),
        (0, 1, "leaf", 0.0, -1, -1, 1.0),
        *right_branch,
    ]
    nodes += [(7, 0, "en_min", 0.0, 1, 1, 9.0), (7, 1, "leaf", 0.0, -1, -1, 2.0)]
    assert_rows_equal(
        select_predictions(score, TreeEnsemble(table(spark, "model_nodes", nodes))),
        [
            (1, None, 1.5),
            (2, None, 1.5),
            (3, "predict", None),
            (4, "predict", None),
            *EXPECTED_FAILURES,
        ],
    )


def test_empty_ensemble_returns_null_predictions(spark, score):
    expected = [(i, "predict", None) for i in (1, 2, 3, 4)] + EXPECTED_FAILURES
    assert_rows_equal(
        select_predictions(score, TreeEnsemble(table(spark, "model_nodes", []))),
        expected,
    )


def test_supplied_model_exception_is_isolated_to_failing_row(score):
    def picky(batch):
        if (batch.n_atoms == 2).any():
            raise KeyError("no pairs")
        return batch.n_atoms * 10

    scored_df = score(
        SuppliedModel.of(picky, ["n_atoms", "en_mean"]), outcomes, "structure_id"
    )
    first, second, third, helium, *_ = sorted(collect_records(scored_df))
    assert (first.prediction, third.prediction, first.traceback) == (10, 30, None)
    assert (second.stage, second.error) == ("predict", "KeyError: 'no pairs'")
    assert "in picky" in second.traceback
    assert (helium.stage, helium.error) == ("predict", "missing feature")


def test_pickled_estimator_receives_its_training_features(spark, score, tmp_path):
    class Estimator:
        feature_names_in_ = np.array(["n_atoms", "n_elements"])

        def predict(self, batch):
            return np.where(batch.n_atoms < 3, batch.to_numpy() @ [10, 1], np.nan)

    (tmp_path / "model.pkl").write_bytes(cloudpickle.dumps(Estimator()))
    assert_rows_equal(
        select_predictions(score, load_model(spark, str(tmp_path / "model.pkl"))),
        [
            (1, None, 11.0),
            (2, None, 21.0),
            (3, "predict", None),
            (4, None, 11.0),
            *EXPECTED_FAILURES,
        ],
    )


def test_scores_with_onnx_model(spark, score, tmp_path):
    pytest.importorskip("onnxruntime")

    def encode_field(field_number, *parts):
        payload = b"".join(parts)
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # Minimal ONNX graph, hand-encoded as protobuf: y = -x on float tensors.
    float_type = encode_field(2, encode_field(1, b"\x08\x01"))
    node = encode_field(
        1, encode_field(1, b"x"), encode_field(2, b"y"), encode_field(4, b"Neg")
    )
    graph_io = encode_field(11, encode_field(1, b"x"), float_type), encode_field(
        12, encode_field(1, b"y"), float_type
    )
    graph = encode_field(7, node, encode_field(2, b"negate"), *graph_io)
    (tmp_path / "model.onnx").write_bytes(
        b"\x08\x08" + graph + encode_field(8, b"\x10\x0d")
    )

    model = SuppliedModel.from_file(spark, str(tmp_path / "model.onnx"), ["n_atoms"])
    expected = [
        (1, None, -1.0),
        (2, None, -2.0),
        (3, None, -3.0),
        (4, None, -1.0),
        *EXPECTED_FAILURES,
    ]
    assert_rows_equal(select_predictions(score, model), expected)


def test_load_model_raises_on_corrupt_or_unknown_model(spark, data, tmp_path):
    (tmp_path / "cut.pkl").write_bytes(pickle.dumps(list(range(99)))[:20])
    with pytest.raises(pickle.UnpicklingError):
        load_model(spark, str(tmp_path / "cut.pkl"))
    with pytest.raises(ValueError, match="linear_v1, linear_v2"):
        load_model(spark, f"{data.folder}/model_weights.parquet", "linear_v3")


def test_constant_features_have_zero_weight(spark):
    weights = {
        row.feature: row.weight
        for row in fit_ridge(examples(spark, 99, "id", "2D * id")).collect()
    }
    assert weights.pop("density") == pytest.approx(2 / 1.01)
    assert weights.pop("intercept") == pytest.approx(98 - 49 * 2 / 1.01)
    assert set(weights.values()) == {0}


def test_cross_validation_breaks_ties_by_largest_penalty_and_is_empty_for_single_fold(
    spark,
):
    cv_df = cross_validate(examples(spark, 30, "id", "0.3D", fold="id % 2"))
    assert_rows_equal(
        cv_df.filter("is_best").select("penalty", "fold", "rmse"),
        [(1.0, 0, 0.0), (1.0, 1, 0.0)],
    )
    assert cross_validate(examples(spark, 30, "id")).isEmpty()


def test_zero_variance_component_projects_to_zero(spark):
    projected_df = with_principal_components(examples(spark, 2, "5 * id"))
    assert_rows_equal(
        projected_df.select("structure_id", "pc1", "pc2"),
        [(0, -1.0, 0.0), (1, 1.0, 0.0)],
    )


@pytest.mark.parametrize("n_points", [1, 3, 8, 9])
def test_kmeans_handles_few_distinct_points_with_many_duplicates(spark, n_points):
    rows = collect_records(
        cluster_kmeans(examples(spark, 500, f"pow(30, least(id, {n_points - 1}) / 2)"))
    )
    assert len({row.cluster_id for row in rows}) == min(n_points, 8)
    assert (
        len({row.cluster_id for row in rows if row.structure_id >= n_points - 1}) == 1
    )


@pytest.mark.parametrize("n_examples", [2, 300])
def test_neighbour_search_handles_few_examples_or_many_duplicates(spark, n_examples):
    df = examples(spark, n_examples + 40, "1D", f"if(id < {n_examples}, 1D, NULL)")
    neighbours_df = find_labelled_neighbours(df, region_size=2).select(
        "structure_id", "rank", "neighbour_id"
    )
    ranks = range(min(n_examples, 5))
    assert_rows_equal(
        neighbours_df, [(n_examples + i, k + 1, k) for i in range(40) for k in ranks]
    )


def test_forest_is_independent_of_held_out_labels_and_partitioning(spark, tmp_path):
    def train_and_predict(held_out_label, n_partitions):
        df = examples(
            spark, 300, "id", f"if(id % 5 = 0, {held_out_label}, sin(id))", "id % 5"
        )
        return train_moment_model(df.repartition(n_partitions), str(tmp_path)).drop(
            "label"
        )

    assert_rows_equal(
        train_and_predict("0D", 2), collect_records(train_and_predict("9D", 5))
    )


@pytest.mark.parametrize(("fold", "probability"), [("0", 0.5), ("id % 2", 0.0)])
def test_classifier_handles_empty_or_single_class_training_set(
    spark, tmp_path, fold, probability
):
    predictions_df = train_magnetic_classifier(
        examples(spark, 4, "1D", fold=fold), str(tmp_path)
    )
    assert {row.probability for row in predictions_df.collect()} == {probability}


def test_each_model_is_loaded_once_per_worker(spark, tmp_path):
    log_path = tmp_path / "loads"

    def make_constant_model(value):
        def load():
            with log_path.open("a") as log_file:
                log_file.write(f"{value} {os.getpid()}\n")
            return lambda batch: np.full(len(batch), value)

        return SuppliedModel(load, ["density"])

    df = examples(spark, 96, "1D").selectExpr("*", "true AS featurized").repartition(96)
    for value in (1.0, 2.0):
        assert {
            row.prediction for row in make_constant_model(value).predict(df).collect()
        } == {value}
    loads = log_path.read_text().splitlines()
    assert len(loads) == len(set(loads)) < 2 * 96
