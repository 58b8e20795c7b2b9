"""Validate the cell, sites and symmetry operations of each structure."""

from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.functions.lattice import is_valid_cell, is_in_range
from crystal_screen.functions.numbers import is_finite
from crystal_screen.functions.operations import are_parseable
from crystal_screen.schemas import AXES, CELL_FIELDS

# Whole-array functions support codegen, whereas lambdas are interpreted. These checks rely on
# array_contains returning null for a null element with no match, and array_max treating NaN as largest.
_HAS_VALID_SITES = sql.all_of(
    [
        "NOT array_contains(sites.element, '')",
        *(f"NOT array_contains(sites.{axis}, double('-inf'))" for axis in AXES),
        *(is_finite(f"array_max(sites.{axis})") for axis in AXES),
        "coalesce(array_min(sites.occupancy) > 0D AND array_max(sites.occupancy) <= 1D, true)",
    ]
)

# The first validation failure in a row's cell, sites and symops, or null if the structure is valid.
INVALID_REASON_EXPR = f"""CASE
    WHEN NOT {is_valid_cell("cell")} THEN 'bad_cell'
    WHEN sites IS NULL OR size(sites) = 0 THEN 'no_sites'
    WHEN {_HAS_VALID_SITES} IS NOT TRUE THEN 'bad_site'
    WHEN NOT {are_parseable("symops")} THEN 'bad_operation'
END"""


def fault_struct_expr(reason: str, row_no: str = "0", field: str = "") -> str:
    return sql.struct(reason=reason, row_no=row_no, field=sql.text(field))


def _faults_expr() -> str:
    def failed_checks_expr(
        checks: dict[str, str], reason: str, row_no: str = "0"
    ) -> str:
        fault_exprs = (
            f"if({check}, NULL, {fault_struct_expr(sql.text(reason), row_no, field)})"
            for field, check in checks.items()
        )
        return f"array_compact({sql.array(fault_exprs)})"

    def item_faults_expr(items: str, checks: dict[str, str], reason: str) -> str:
        return f"coalesce(flatten(transform({items}, (item, i) -> {failed_checks_expr(checks, reason, 'i + 1')})), array())"

    cell_checks = {field: is_in_range("cell", field) for field in CELL_FIELDS}
    cell_checks["angles"] = (
        f"{sql.all_of(cell_checks.values())} IS NOT TRUE OR {is_valid_cell('cell')}"
    )
    site_checks = {
        "element": "item.element != ''",
        **{axis: is_finite(f"item.{axis}") for axis in AXES},
        "occupancy": "item.occupancy IS NULL OR item.occupancy > 0D AND item.occupancy <= 1D",
    }
    fault_arrays = [
        failed_checks_expr(cell_checks, "bad_cell"),
        failed_checks_expr({"": "size(sites) > 0"}, "no_sites"),
        item_faults_expr("sites", site_checks, "bad_site"),
        item_faults_expr("symops", {"": are_parseable("array(item)")}, "bad_operation"),
    ]
    return f"concat({', '.join(fault_arrays)})"


# All validation failures for a row, as an array of (reason, site or operation number, field) structs.
FAULTS_EXPR = _faults_expr()


def with_invalid_reason(structures_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first validation failure, or null for valid structures."""
    return sql.with_columns_once(structures_df, reason=INVALID_REASON_EXPR)
