"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from crystal_screen.jobs.incremental import PredictionTable, ResumableScoring
from crystal_screen.operators.diagnosis import diagnose
from crystal_screen.operators.error_report import build_report_entries
from crystal_screen.operators.scoring import outcomes, split_outcomes
from crystal_screen.plans import failures, files, generation, screening, structures
from crystal_screen.sources.cif import parse_cif
from crystal_screen.sources.commits import KeyedTable
from crystal_screen.storage import materialize


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def columns_read(df):
    return [
        set(re.findall(r"(\w+)#", names))
        for names in re.findall(r"FileScan \w+ \[(.*?)\]", plan_of(df))
    ]


def columns_shuffled(df):
    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        columns = (
            set(node.schema().fieldNames()) if "Exchange" in node.nodeName() else set()
        )
        return columns.union(
            *(visit(node.children().apply(i)) for i in range(node.children().size()))
        )

    return visit(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def no_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scoring_avoids_shuffle_and_evaluates_expensive_steps_once(inputs):
    scored_df = outcomes(
        parse_cif(inputs.table("cif_files")), inputs.elements, inputs.model()
    )
    for plan in map(plan_of, split_outcomes(scored_df)):
        assert "Exchange" not in plan and "from_json" not in plan
        for step in (
            "ArrowEvalPython",
            "THEN bad_operation",
            "named_struct(atoms",
            "named_struct(z_mean",
        ):
            assert plan.count(step) == 1


def test_parse_atom_types_uses_one_python_worker_per_task(run):
    assert plan_of(run(files.parse_atom_types)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (structures.lattice_geometry, {"structure_id", "cell"}),
        (structures.structure_features, {"structure_id", "cell", "symops", "sites"}),
        (structures.parse_declared_formulas, {"structure_id", "declared"}),
        (failures.errors_by_source, {"path"}),
        (screening.top_candidates, {"path", "text"}),
        (generation.requested_formula_fidelity, {"path", "text"}),
    ],
)
def test_query_prunes_columns_and_scans_once(run, query, columns):
    assert columns_read(run(query)) == [columns]


def test_diagnosis_prunes_traceback_column(run):
    assert not any(
        "traceback" in columns
        for columns in columns_read(run(failures.errors_by_category))
    )


@pytest.mark.parametrize(
    "query", [screening.top_candidates, failures.sample_failures_for_review]
)
def test_rankings_apply_window_group_limit_before_shuffle(run, query):
    assert re.search("WindowGroupLimit .* Partial", plan_of(run(query)))


@pytest.mark.parametrize(
    "query",
    [failures.retry_candidates, failures.reprocess_results, failures.top_messages],
)
def test_file_text_is_not_shuffled(run, no_automatic_broadcasts, query):
    shuffled_cols = columns_shuffled(run(query))
    assert "path" in shuffled_cols and "text" not in shuffled_cols


def test_files_without_logged_errors_are_filtered_before_shuffle(
    inputs, no_automatic_broadcasts
):
    def get_shuffle_row_counts(node):
        children = (
            [node.executedPlan()] if node.nodeName() == "AdaptiveSparkPlan" else []
        )
        children += [node.plan()] if node.nodeName().endswith("QueryStage") else []
        children += [node.children().apply(i) for i in range(node.children().size())]
        counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        return counts + [
            count for child in children for count in get_shuffle_row_counts(child)
        ]

    diagnosis_df = diagnose(
        materialize(inputs.table("prediction_errors").limit(10)),
        inputs.table("cif_files"),
    )
    assert len(diagnosis_df.collect()) == 10
    assert (
        0
        < max(get_shuffle_row_counts(diagnosis_df._jdf.queryExecution().executedPlan()))
        <= 10
    )


def test_merge_does_not_shuffle_file_text(
    spark, inputs, no_automatic_broadcasts, monkeypatch, tmp_path
):
    shuffled_cols = set()
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda _, df: shuffled_cols.update(columns_shuffled(df))
    )
    PredictionTable(spark, str(tmp_path), inputs.elements, inputs.model()).merge(
        inputs.table("file_events")
    )
    assert "path" in shuffled_cols and "text" not in shuffled_cols


def test_resumable_job_prunes_partitions_for_each_batch(spark, inputs, tmp_path):
    job = ResumableScoring(spark, str(tmp_path), inputs.elements, inputs.model())
    plans = []
    job.write_portion = lambda files_df, *_: plans.append(plan_of(files_df))
    job.run(
        inputs.table("cif_files"),
        attempt=1,
        files_per_commit=inputs.table("cif_files").count() // 20,
    )
    assert len(plans) > 16
    assert all(
        re.search(r"PartitionFilters: \[[^\]]*portion#\w+ = ", plan)
        and "Join" not in plan
        for plan in plans
    )


def test_report_scans_diagnosis_only_twice(inputs):
    df = build_report_entries(
        materialize(
            diagnose(inputs.table("prediction_errors"), inputs.table("cif_files"))
        )
    )
    df.collect()
    assert plan_of(df).partition("Initial Plan")[0].count("FileScan") == 2
