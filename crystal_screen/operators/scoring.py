"""Score structures with a model and record each failure as a row."""

from typing import Protocol

from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.functions.paths import extract_source
from crystal_screen.functions.text import UNREADABLE
from crystal_screen.operators.elements import Elements
from crystal_screen.operators.features import FEATURES, with_features
from crystal_screen.operators.validation import FAULTS_EXPR
from crystal_screen.schemas import (
    DEBUG_FAILURES_SCHEMA,
    OUTCOMES_SCHEMA,
    PREDICTIONS_SCHEMA,
    parse_column_types,
)

# Scoring stages in execution order, mapped to the error message logged when each fails.
STAGE_ERRORS = {
    "scan": "Invalid CIF file with no structures!",
    "parse": "Invalid CIF file with no structures!",
    "featurize": "unknown element",
    "predict": "missing feature",
}
UNREADABLE_ERROR = "file could not be opened"
MAX_REPORTED_FAULTS = 6
FAILED_STAGE_EXPR = """CASE
    WHEN reason IN ('empty_file', 'unreadable_file') THEN 'scan'
    WHEN reason IS NOT NULL THEN 'parse'
    WHEN NOT featurized THEN 'featurize'
    WHEN prediction IS NULL THEN 'predict'
END"""


class Model(Protocol):
    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null if the row is not ``featurized`` or the model cannot score it.

        A model that can raise exceptions also adds ``model_error`` and ``model_traceback``.
        """


def with_prediction(
    structures: DataFrame, elements: Elements, model: Model
) -> DataFrame:
    """Add the feature columns, ``source``, ``prediction`` and ``stage`` (the first failed stage, or null)."""
    predictions = model.predict(with_features(structures, elements))
    return sql.add(predictions, source=extract_source("path"), stage=FAILED_STAGE_EXPR)


def select_scored(structures: DataFrame, elements: Elements, model: Model) -> DataFrame:
    return with_prediction(structures, elements, model).filter("prediction IS NOT NULL")


def outcomes(
    structures: DataFrame, elements: Elements, model: Model, *keep: str
) -> DataFrame:
    """Return one row per structure with prediction and failure columns, plus the passthrough columns in ``keep``."""
    scored = with_prediction(structures, elements, model)
    if "model_error" not in scored.columns:
        scored = sql.add(
            scored, model_error="string(NULL)", model_traceback="string(NULL)"
        )
    missing_features = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in FEATURES
    )
    read_error = sql.map_lookup("reason", {UNREADABLE: UNREADABLE_ERROR})
    annotated = sql.add(
        scored,
        formula="if(stage IS NULL, formula_sum, NULL)",
        error=f"coalesce(model_error, {read_error}, {sql.map_lookup('stage', STAGE_ERRORS)})",
        detail=f"""CASE stage WHEN 'featurize' THEN array_join(unknown_elements, ' ')
                              WHEN 'predict' THEN nullif(concat_ws(' ', {missing_features}), '')
                              WHEN 'parse' THEN {_parse_error_detail_expr()}
                              ELSE reason END""",
    )
    traceback = f"coalesce(model_traceback, {_stage_traceback_expr()})"
    return sql.add(annotated, traceback=traceback).select(
        *keep, *parse_column_types(OUTCOMES_SCHEMA)
    )


def split_outcomes(outcomes_df: DataFrame, *keep: str) -> tuple[DataFrame, DataFrame]:
    """Split outcomes into predictions and failures. Each row appears in exactly one output."""
    return (
        outcomes_df.filter("stage IS NULL").select(
            *keep, *parse_column_types(PREDICTIONS_SCHEMA)
        ),
        outcomes_df.filter("stage IS NOT NULL").select(
            *keep, *parse_column_types(DEBUG_FAILURES_SCHEMA)
        ),
    )


def _parse_error_detail_expr() -> str:
    """Return SQL for the reason and first invalid values (e.g. ``bad_cell: a, b``), plus a count of any omitted."""
    label = "concat_ws(' ', 'row ' || nullif(f.row_no, 0), nullif(f.field, ''))"
    reported = f"array_join(transform(slice(faults, 1, {MAX_REPORTED_FAULTS}), f -> {label}), ', ')"
    suffix = f"if(size(faults) > {MAX_REPORTED_FAULTS}, ' and ' || (size(faults) - {MAX_REPORTED_FAULTS}) || ' more', '')"
    details = sql.let(
        "faults",
        f"filter({FAULTS_EXPR}, f -> f.reason = reason)",
        f"{reported} || {suffix}",
    )
    return f"trim(TRAILING ': ' FROM reason || ': ' || {details})"


def _stage_traceback_expr() -> str:
    """Return SQL for a synthetic traceback listing the stages run, for failures that raised no exception.

    It follows Python's format, with the stage as the function name, so both kinds can be grouped by signature.
    """
    stages = list(STAGE_ERRORS)
    passed_lines = {
        stage: "".join(f"    {prior_stage}: passed\n" for prior_stage in stages[:i])
        for i, stage in enumerate(stages)
    }
    return rf"""concat(
        'Traceback (most recent call last):\n  File "<scoring>", line 1, in ', stage, '\n',
        '    ', path, ', frame ', frame, '\n', {sql.map_lookup("stage", passed_lines)},
        '    ', stage, ': failed', coalesce(' (' || detail || ')', ''), '\n',
        coalesce(reason, replace(error, ' ', '_')), ': ', error)"""
