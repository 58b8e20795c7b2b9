"""Schemas of the input tables and of the files exchanged between jobs."""

LENGTHS = ("a", "b", "c")
ANGLES = ("alpha", "beta", "gamma")
CELL_FIELDS = LENGTHS + ANGLES
AXES = ("x", "y", "z")

CELL_TYPE = (
    "struct<a:double, b:double, c:double, alpha:double, beta:double, gamma:double>"
)
SITE_TYPE = (
    "struct<element:string, label:string, multiplicity:int,"
    " x:double, y:double, z:double, occupancy:double>"
)
DECLARED_TYPE = (
    "struct<formula_structural:string, formula_sum:string, volume:double, z:int>"
)

FILES_SCHEMA = (
    "path string, run_id bigint, size_bytes bigint, modified_at timestamp, text string"
)
FILE_EVENTS_SCHEMA = (
    "event_id bigint, path string, run_id bigint, op string,"
    " event_ts timestamp, queued_at timestamp, text string"
)
STRUCTURES_SCHEMA = (
    "structure_id bigint, path string, frame int, block_name string, has_warning boolean,"
    f" cell {CELL_TYPE}, space_group string, space_group_no int, symops array<string>,"
    f" sites array<{SITE_TYPE}>, declared {DECLARED_TYPE}"
)
ERROR_LOG_SCHEMA = (
    "batch_id bigint, path string, frame int, stage string, error string, detail string,"
    " traceback string, logged_at timestamp"
)
MODEL_WEIGHTS_SCHEMA = "model string, feature string, weight double"

TABLE_SCHEMAS = {
    "cif_files": FILES_SCHEMA,
    "xyz_files": FILES_SCHEMA,
    "file_events": FILE_EVENTS_SCHEMA,
    "structures": STRUCTURES_SCHEMA,
    "resubmitted_files": FILES_SCHEMA,
    "relaxed_structures": STRUCTURES_SCHEMA,
    "space_groups": "symbol string, number bigint, point_group string, crystal_system string",
    "moment_labels": "structure_id bigint, moment double, computed_at timestamp",
    "prediction_errors": ERROR_LOG_SCHEMA,
    "error_csv_files": "file_name string, text string",
    "prediction_batches": "batch_id bigint, started_at timestamp",
    "element_properties": (
        "element string, atomic_number int, mass double, electronegativity double, radius double"
    ),
    "model_weights": MODEL_WEIGHTS_SCHEMA,
    "model_nodes": (
        "tree_no bigint, node_no bigint, feature string, threshold double,"
        " left_no bigint, right_no bigint, estimate double"
    ),
}

PREDICTIONS_SCHEMA = (
    "path string, frame int, source string, formula string, n_atoms int,"
    " has_warning boolean, prediction double"
)
FAILURES_SCHEMA = "path string, frame int, stage string, error string, detail string"
DEBUG_FAILURES_SCHEMA = f"{FAILURES_SCHEMA}, traceback string"
OUTCOMES_SCHEMA = (
    f"{PREDICTIONS_SCHEMA}, stage string, error string, detail string, traceback string"
)
DIAGNOSIS_SCHEMA = (
    "path string, source string, error string, size_bytes bigint, has_warning boolean,"
    " category string, hint string"
)


def parse_column_types(flat_schema: str) -> dict[str, str]:
    """Map each column name to its type, for a schema without nested types."""
    return dict(column.split() for column in flat_schema.split(","))
