"""Validate and parse symmetry operations written as coordinate triplets, e.g. ``-x+y, 1/2-X, z+.5``."""

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import DECIMAL_PATTERN
from crystal_screen.schemas import AXES

IDENTITY = "x, y, z"

_CONSTANT = rf"(?:[0-9]++/0*+[1-9][0-9]*+|{DECIMAL_PATTERN})"
_TERM = rf"(?:[xyzXYZ]|{_CONSTANT})"
_SUM = rf"[+-]?+{_TERM}(?:[+-]{_TERM})*+"
_OPERATION_LIST = rf"\A(?:;{_SUM},{_SUM},{_SUM})++\z"


def is_identity_only(operations: str) -> str:
    """Check whether the operations array is null, empty or contains only the canonical ``IDENTITY`` string."""
    return f"coalesce(array_size(array_remove({operations}, '{IDENTITY}')) = 0, true)"


def are_parseable(operations: str) -> str:
    """Check that every operation consists of three sums of axes, decimals and fractions."""
    joined = f"replace(';' || array_join({operations}, ';', '?'), ' ', '')"
    return f"""({is_identity_only(operations)}
                OR {joined} RLIKE {sql.text(_OPERATION_LIST)}
                AND NOT contains(array_join({operations}, ''), ';'))"""


def parse_operations(operations: str) -> str:
    """Parse an array of well-formed operations into a dictionary-encoded struct of ``sums`` and ``operations``.

    ``sums`` holds the distinct component expressions, each as coefficients ``x``, ``y``, ``z`` and a
    ``shift``. Each operation holds the indices ``x``, ``y``, ``z`` of its components in ``sums``. Even 192
    operations share only about a dozen components, so only those need to be parsed and then evaluated per site.
    """

    def axis_coefficient(axis: str) -> str:
        # Removing "-x" shortens the string by 2 per negative term; removing "x" shortens it by 1 per term.
        length_without_negatives = f"octet_length(replace(terms, '-{axis}', ''))"
        return f"double({length_without_negatives} - octet_length(replace(terms, '{axis}', '')))"

    constants = f"regexp_extract_all(terms, {sql.text(f'-?{_CONSTANT}')}, 0)"
    constant_value = """if(contains(term, '/'),
        double(substring_index(term, '/', 1)) / double(substring_index(term, '/', -1)),
        double(term))"""
    coefficients = sql.struct(
        **{axis: axis_coefficient(axis) for axis in AXES},
        shift=sql.total(constants, "term", constant_value),
    )
    indices = {
        axis: f"int(array_position(texts, listed[3 * op_no + {i}])) - 1"
        for i, axis in enumerate(AXES)
    }
    normalized = "transform(texts, spelling -> translate(spelling, 'XYZ ', 'xyz'))"
    parsed = sql.struct(
        sums=f"transform({normalized}, terms -> {coefficients})",
        operations=f"transform({operations}, (operation, op_no) -> {sql.struct(**indices)})",
    )
    components = f"split(array_join({operations}, ', '), ',')"
    return sql.let(
        "listed", components, sql.let("texts", "array_distinct(listed)", parsed)
    )
