"""Locate the tokens that make a CIF file invalid, so that it can be fixed."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct

from crystal_screen.functions import sql
from crystal_screen.functions.text import TEXT_WITHOUT_BOM
from crystal_screen.kernels.cif_syntax import CifBatch
from crystal_screen.kernels.ragged import (
    in_byte_slices,
    propagate_nulls,
    to_lists,
    to_structs,
)
from crystal_screen.operators.validation import FAULTS_EXPR, fault_struct_expr
from crystal_screen.sources.cif import CELL_TAGS, OPERATION_TAG, SITE_TAGS, parse_cif

_TOKEN_TYPE = "struct<value string, line_no int>"


def locate_faults(files: DataFrame) -> DataFrame:
    """Return one row per fault in each file that fails to parse, without a shuffle.

    ``reason`` is the validation failure reason. ``field`` names the cell or site field, and ``row_no`` is
    the 1-based site or operation index. ``value`` is the raw token and ``line_no`` its 1-based starting
    line; both are null if the fault cannot be attributed to a single token.
    """
    cell_ddl, site_ddl = (
        ", ".join(f"{name} {_TOKEN_TYPE}" for name in tags)
        for tags in (CELL_TAGS, SITE_TAGS)
    )
    schema = f"cell struct<{cell_ddl}>, sites array<struct<{site_ddl}>>, symops array<{_TOKEN_TYPE}>"
    raw_tokens = arrow_udf(propagate_nulls(_written_tokens), schema)(
        expr(f"nullif({TEXT_WITHOUT_BOM}, '')")
    )
    failed = sql.expand_struct_once(
        parse_cif(files).filter("reason IS NOT NULL"),
        struct(raw_tokens.alias("written")),
    )

    faults_expr = f"if(text != '', {FAULTS_EXPR}, array({fault_struct_expr('reason')}))"
    token_expr = " ".join(
        [
            "CASE WHEN reason = 'bad_operation' THEN written.symops[row_no - 1]",
            *(f"WHEN field = '{name}' THEN written.cell.{name}" for name in CELL_TAGS),
            *(
                f"WHEN field = '{name}' THEN written.sites[row_no - 1].{name}"
                for name in SITE_TAGS
            ),
            "END",
        ]
    )
    faults = sql.add(
        failed.selectExpr("path", "written", f"inline({faults_expr})"), token=token_expr
    )
    return faults.select("path", "reason", "row_no", "field", "token.*")


@in_byte_slices
def _written_tokens(texts: pa.Array) -> pa.Array:
    batch = CifBatch(texts, located=True)
    n_operations, (operations,) = batch.loop(OPERATION_TAG, OPERATION_TAG)
    n_sites, columns = batch.loop(SITE_TAGS["x"], *SITE_TAGS.values())
    return to_structs(
        cell=to_structs(**{name: batch.item(tag) for name, tag in CELL_TAGS.items()}),
        sites=to_lists(to_structs(**dict(zip(SITE_TAGS, columns))), n_sites),
        symops=to_lists(operations, n_operations),
    )
