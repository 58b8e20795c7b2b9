"""Parse CIF text of any dialect into typed structure columns.

Fields are looked up by tag, so case, quoting and column order do not matter. Malformed input never
raises an error: unparseable values become null, and validation then reports what is missing.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import NUMBER_PATTERN
from crystal_screen.functions.text import TEXT_WITHOUT_BOM, missing_text_reason
from crystal_screen.kernels.cif_syntax import CifBatch
from crystal_screen.kernels.ragged import (
    in_byte_slices,
    map_distinct_values,
    to_lists,
    to_structs,
)
from crystal_screen.operators.validation import INVALID_REASON_EXPR
from crystal_screen.schemas import (
    ANGLES,
    AXES,
    CELL_TYPE,
    DECLARED_TYPE,
    LENGTHS,
    SITE_TYPE,
)

CIF_GLOB = "*.cif"

CELL_TAGS = {
    **{edge: f"_cell_length_{edge}" for edge in LENGTHS},
    **{angle: f"_cell_angle_{angle}" for angle in ANGLES},
}
SITE_TAGS = {
    "element": "_atom_site_type_symbol",
    "label": "_atom_site_label",
    "multiplicity": "_atom_site_symmetry_multiplicity",
    **{axis: f"_atom_site_fract_{axis}" for axis in AXES},
    "occupancy": "_atom_site_occupancy",
}
TYPE_SYMBOL_TAG = "_atom_type_symbol"
TYPE_PROPERTIES = ("electronegativity", "radius", "ionic_radius")
# Tag aliases used by different CIF dialects.
SPACE_GROUP_TAG = "_symmetry_space_group_name_h-m|_space_group_name_h-m_alt"
SPACE_GROUP_NO_TAG = "_symmetry_int_tables_number|_space_group_it_number"
OPERATION_TAG = "_symmetry_equiv_pos_as_xyz|_space_group_symop_operation_xyz"

# Warning comment that a generator writes to a file when post-processing fails.
_WARNING_PHRASE = "could not post-process"
_WARNING_LINE_PATTERN = rf"(?:\A\x{{FEFF}}?|[\r\n])# WARNING[^\r\n]*?{_WARNING_PHRASE}"
HAS_WARNING = f"""coalesce(
    contains(text, '{_WARNING_PHRASE}') AND text RLIKE {sql.text(_WARNING_LINE_PATTERN)}, false)"""

_PARSED_CIF_SCHEMA = (
    f"block_name string, cell {CELL_TYPE}, space_group string, space_group_no int,"
    f" symops array<string>, sites array<{SITE_TYPE}>, declared {DECLARED_TYPE}"
)


def parse_cif(files: DataFrame) -> DataFrame:
    """Parse ``text`` into structure columns, with a ``reason`` if the structure is missing or invalid.

    The new columns match the structure archive: ``block_name``, ``has_warning``, ``cell``,
    ``space_group``, ``space_group_no``, ``symops``, ``sites``, ``declared``, and ``frame`` (0 unless
    already present). Empty files, which can make up entire runs, skip the parser. Duplicate texts, which
    are common among a run's snapshots, are parsed only once per batch; this requires no shuffle.
    """
    return _parse(files, read_fields, _PARSED_CIF_SCHEMA)


def atom_types(files: DataFrame) -> DataFrame:
    """Replace ``text`` with one row per ``_atom_type_`` loop entry, using the last loop if there are several.

    The new columns are ``type_no`` (0-based), ``parsed`` (whether the file is also a valid structure), the raw
    ``element``, and the ``TYPE_PROPERTIES`` (null if missing or non-numeric). Files without the loop's key tag
    are filtered out before parsing. The rest are parsed in a single pass for both structure and atom types.
    """
    properties_ddl = ", ".join(f"{name} double" for name in TYPE_PROPERTIES)
    fields = (
        f"{_PARSED_CIF_SCHEMA}, _types array<struct<element string, {properties_ddl}>>"
    )
    candidate_files = files.filter(col("text").rlike(f"(?i){TYPE_SYMBOL_TAG}"))
    parsed = _parse(candidate_files, _read_fields_and_types, fields)
    passthrough_columns = [f"`{name}`" for name in files.columns if name != "text"]
    exploded = parsed.selectExpr(
        *passthrough_columns,
        "posexplode(_types) AS (type_no, _type)",
        "reason IS NULL AS parsed",
    )
    return exploded.selectExpr(*passthrough_columns, "type_no", "parsed", "_type.*")


@in_byte_slices
def read_fields(texts: pa.Array) -> pa.Array:
    """Parse each text in an Arrow batch into a struct of structure fields."""
    return _extract_fields(CifBatch(texts))


@in_byte_slices
def _read_fields_and_types(texts: pa.Array) -> pa.Array:
    batch = CifBatch(texts)
    return _extract_fields(batch, _types=_extract_atom_types(batch))


def _parse(
    files: DataFrame, parser: Callable[[pa.Array], pa.Array], fields: str
) -> DataFrame:
    frame = "frame" if "frame" in files.columns else "0"
    flagged = sql.with_columns_once(
        files,
        frame=frame,
        has_warning=HAS_WARNING,
        _lack=missing_text_reason(files.columns),
    )
    text = expr(f"if(_lack IS NULL, {TEXT_WITHOUT_BOM}, NULL)")
    parsed = sql.expand_struct_once(
        flagged, arrow_udf(map_distinct_values(parser), fields)(text)
    )
    return sql.with_columns_once(
        parsed, reason=f"coalesce(_lack, {INVALID_REASON_EXPR})"
    ).drop("_lack")


def _extract_fields(batch: CifBatch, **extra_fields: pa.Array) -> pa.Array:
    n_operations, (operations,) = batch.loop(OPERATION_TAG, OPERATION_TAG)
    return to_structs(
        block_name=batch.block_name(),
        cell=to_structs(
            **{name: _parse_floats(batch.item(tag)) for name, tag in CELL_TAGS.items()}
        ),
        space_group=batch.item(SPACE_GROUP_TAG),
        space_group_no=_parse_integers(batch.item(SPACE_GROUP_NO_TAG)),
        symops=to_lists(operations, n_operations),
        sites=_extract_sites(batch),
        declared=to_structs(
            formula_structural=_normalize_whitespace(
                batch.item("_chemical_formula_structural")
            ),
            formula_sum=_normalize_whitespace(batch.item("_chemical_formula_sum")),
            volume=_parse_floats(batch.item("_cell_volume")),
            z=_parse_integers(batch.item("_cell_formula_units_z")),
        ),
        **extra_fields,
    )


def _extract_sites(batch: CifBatch) -> pa.Array:
    n_sites, (element, label, multiplicity, *position, occupancy) = batch.loop(
        SITE_TAGS["x"], *SITE_TAGS.values()
    )
    sites = to_structs(
        element=element,
        label=label,
        multiplicity=_parse_integers(multiplicity),
        **dict(zip(AXES, map(_parse_floats, position))),
        occupancy=_parse_floats(occupancy),
    )
    return to_lists(sites, n_sites)


def _extract_atom_types(batch: CifBatch) -> pa.Array:
    tags = (f"_atom_type_{name}" for name in TYPE_PROPERTIES)
    n_types, (element, *values) = batch.loop(TYPE_SYMBOL_TAG, TYPE_SYMBOL_TAG, *tags)
    return to_lists(
        to_structs(
            element=element, **dict(zip(TYPE_PROPERTIES, map(_parse_floats, values)))
        ),
        n_types,
    )


def _parse_floats(values: pa.Array) -> pa.Array:
    numbers = pc.if_else(
        pc.match_substring_regex(values, f"^{NUMBER_PATTERN}$"), values, None
    )
    has_uncertainty = pc.ends_with(numbers, ")").fill_null(False)
    stripped = pc.replace_substring_regex(numbers.filter(has_uncertainty), r"\(.*", "")
    return pc.replace_with_mask(numbers, has_uncertainty, stripped).cast(pa.float64())


def _parse_integers(values: pa.Array) -> pa.Array:
    numbers = _parse_floats(values).to_numpy(zero_copy_only=False)
    is_int = (numbers == np.rint(numbers)) & (numbers >= -(2**31)) & (numbers < 2**31)
    return pa.array(np.where(is_int, numbers, 0).astype(np.int32), mask=~is_int)


def _normalize_whitespace(values: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.replace_substring_regex(values, r"[ \t\r\n]+", " "), " ")
