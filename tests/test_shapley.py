"""Tests that compare tree Shapley values with exact values computed by enumerating all feature coalitions."""

import math

import numpy as np
import pytest

from crystal_screen.cli import main
from crystal_screen.models import shapley
from crystal_screen.models.shapley import explain_trees
from crystal_screen.models.trees import TreeEnsemble
from crystal_screen.operators.features import FEATURES
from crystal_screen.plans import screening
from crystal_screen.sources.commits import OutputFolder
from tests.brute_force.tables import group_by
from tests.builders import make_cif_text
from tests.support import assert_rows_equal, collect_records, table, write_tree

COALITIONS = np.arange(2 ** len(FEATURES))


def compute_coalition_values(node_rows, values, baseline):
    nodes = {(row["tree_no"], row["node_no"]): row for row in node_rows}
    roots = [row for row in node_rows if row["node_no"] == 0]
    total = np.zeros(len(COALITIONS))

    def traverse(node, masks):
        if (name := node["feature"]) == "leaf":
            total[masks] += node["estimate"]
        elif len(masks):
            goes_left = (
                np.where(
                    masks >> FEATURES.index(name) & 1, values[name], baseline[name]
                )
                <= node["threshold"]
            )
            traverse(nodes[node["tree_no"], node["left_no"]], masks[goes_left])
            traverse(nodes[node["tree_no"], node["right_no"]], masks[~goes_left])

    for root in roots:
        traverse(root, COALITIONS)
    return total / len(roots)


def exact_shapley_value(coalition_values, feature):
    bit = 1 << FEATURES.index(feature)
    subsets = COALITIONS[COALITIONS & bit == 0]
    weights = np.array(
        [
            1 / (len(FEATURES) * math.comb(len(FEATURES) - 1, size))
            for size in range(len(FEATURES))
        ]
    )
    return float(
        weights[np.bitwise_count(subsets)]
        @ (coalition_values[subsets | bit] - coalition_values[subsets])
    )


def test_explain_tree_predictions(run, data):
    explanations = group_by(
        collect_records(run(screening.explain_tree_predictions)),
        lambda row: row.structure_id,
    )
    assert explanations.keys() == {s.structure_id for s in data.complete}
    predictions = {
        row.structure_id: row.prediction
        for row in collect_records(run(screening.score_tree_model))
    }
    for structure_id, rows in explanations.items():
        assert sorted(row.feature for row in rows) == sorted(FEATURES)
        reconstructed = rows[0].baseline_prediction + sum(
            row.contribution for row in rows
        )
        assert [reconstructed, rows[0].prediction] == pytest.approx(
            [predictions[structure_id]] * 2, abs=1e-7
        )

    baseline = {
        name: np.mean([s.features[name] for s in data.complete]) for name in FEATURES
    }
    for s in data.complete[:: len(data.complete) // 3]:
        values = compute_coalition_values(
            data.rows("model_nodes"), s.features, baseline
        )
        assert_rows_equal(
            explanations[s.structure_id],
            [
                (
                    s.structure_id,
                    f,
                    s.features[f],
                    exact_shapley_value(values, f),
                    values[0],
                    values[-1],
                )
                for f in FEATURES
            ],
        )


def make_features_df(spark, *rows):
    """Build a feature DataFrame from (id, n_atoms, density) rows, with all other features set to 0.1."""
    df = spark.createDataFrame(rows, "id int, n_atoms double, density double")
    return df.selectExpr(
        "id", *(name if name in df.columns else f"0.1D AS {name}" for name in FEATURES)
    )


@pytest.mark.parametrize(
    "broken",
    [[], [(0, 4, "typo", 0.0, 1, 1, 0.0)], [(0, 4, "density", 0.0, 0, 0, 0.0)]],
    ids=["missing node", "unknown feature", "cycle"],
)
def test_row_is_dropped_if_any_coalition_reaches_invalid_branch(
    spark, monkeypatch, broken
):
    monkeypatch.setattr(shapley, "WALKS_AT_ONCE", 1)
    leaves = [
        (tree, node, "leaf", 0.0, -1, -1, value)
        for tree, node, value in ((0, 1, 2.0), (0, 3, 8.0), (1, 0, 4.0))
    ]
    nodes = [
        (0, 0, "n_atoms", 5.0, 1, 2, 0.0),
        (0, 2, "density", 5.0, 4, 3, 0.0),
        *leaves,
        *broken,
    ]
    ensemble = TreeEnsemble(
        table(spark, "model_nodes", nodes), max_nodes=len(nodes) - 1
    )
    df = make_features_df(spark, (1, 9.0, 9.0), (2, 1.0, 9.0))
    explanations_df = explain_trees(df, ensemble, ["id"], [1.0] * len(FEATURES)).drop(
        "value"
    )
    assert_rows_equal(explanations_df, [(2, name, 0.0, 3.0, 3.0) for name in FEATURES])


def test_constant_feature_at_split_threshold_has_zero_contribution(spark):
    nodes = [
        (0, 0, "en_min", 0.1, 1, 2, 0.0),
        (0, 1, "leaf", 0.0, -1, -1, 1.0),
        (0, 2, "leaf", 0.0, -1, -1, 2.0),
    ]
    df = make_features_df(spark, *[(1, 1.0, 1.0)] * 3).coalesce(1)
    nodes_df = table(spark, "model_nodes", nodes)
    assert {
        row.contribution
        for row in explain_trees(df, TreeEnsemble(nodes_df), ["id"]).collect()
    } == {0}
    assert explain_trees(df, TreeEnsemble(nodes_df.limit(0)), ["id"]).collect() == []


def test_explain_command_writes_contributions_per_file(spark, data, tmp_path):
    root = write_tree(
        tmp_path / "cif",
        {
            "a.cif": make_cif_text(),
            "b.cif": make_cif_text([("Gd", 0, 0, 0)]),
            "empty.cif": "",
        },
    )
    model_file = f"{data.folder}/model_nodes.parquet"
    main(
        [
            "explain",
            "--dir",
            root,
            "--model-file",
            model_file,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    counts_df = (
        OutputFolder(spark, f"{tmp_path}/out")
        .read("contributions", "path string")
        .groupBy("path")
        .count()
    )
    assert_rows_equal(
        counts_df.collect(), [("a.cif", len(FEATURES)), ("b.cif", len(FEATURES))]
    )
