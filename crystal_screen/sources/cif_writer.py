"""Serialize structures as P 1 CIF text, listing every atom and only the identity symmetry operation."""

from crystal_screen.functions import sql
from crystal_screen.functions.lattice import volume
from crystal_screen.schemas import AXES, CELL_FIELDS

_HEADER_TEMPLATE = """\
data_%s
_symmetry_space_group_name_H-M   'P 1'
_symmetry_Int_Tables_number   1
_cell_length_a   %s
_cell_length_b   %s
_cell_length_c   %s
_cell_angle_alpha   %s
_cell_angle_beta   %s
_cell_angle_gamma   %s
_cell_volume   %.8f
_cell_formula_units_Z   %d
_chemical_formula_structural   %s
_chemical_formula_sum   %s
loop_
 _symmetry_equiv_pos_site_id
 _symmetry_equiv_pos_as_xyz
  1  'x, y, z'
loop_
 _atom_site_type_symbol
 _atom_site_label
 _atom_site_symmetry_multiplicity
 _atom_site_fract_x
 _atom_site_fract_y
 _atom_site_fract_z
 _atom_site_occupancy
"""
_UNQUOTED_VALUE_PATTERN = (
    r"\A(?!(?i:data|loop|save|stop|global)_)[A-Za-z0-9][^ \t\r\n]*\z"
)


def p1_cif_text_expr(
    atoms: str = "atoms",
    formula_structural: str = "formula_reduced",
    formula_sum: str = "formula_sum",
) -> str:
    """Build a SQL expression that renders a row's ``cell``, composition and labelled atoms as CIF text."""
    header_args = [
        r"regexp_replace(formula_reduced, '\\s', '')",
        *(_format_lossless(f"cell.{field}") for field in CELL_FIELDS),
        volume("cell"),
        "z",
        _quote_value(formula_structural),
        _quote_value(formula_sum),
    ]
    fast_path, fallback = (
        f"transform({atoms}, atom -> {line})"
        for line in (_fast_site_line_expr(), _site_line_expr())
    )
    site_lines = f"if({_can_use_fast_format(atoms)}, {fast_path}, {fallback})"
    return f"format_string({sql.text(_HEADER_TEMPLATE)}, {', '.join(header_args)}) || array_join({site_lines}, '')"


def are_fully_occupied_and_in_cell(atoms: str) -> str:
    """Build a predicate checking that all occupancies are 1 and no coordinate could round to 1 at eight decimals."""
    bounds_checks = (f"array_max({atoms}.{axis}) < 1D - 1e-8" for axis in AXES)
    return sql.all_of([f"array_min({atoms}.occupancy) = 1D", *bounds_checks])


def _can_use_fast_format(atoms: str) -> str:
    """Build a predicate checking that no atom needs quoting or special number formatting.

    Array-level checks are much faster than per-atom checks.
    """
    names = f"concat({atoms}.element, {atoms}.label)"
    is_alphanumeric = f"array_join({names}, '') NOT RLIKE '[^A-Za-z0-9]' AND NOT array_contains({names}, '')"
    return f"{are_fully_occupied_and_in_cell(atoms)} AND {is_alphanumeric}"


def _fast_site_line_expr() -> str:
    """Build a faster equivalent of :func:`_site_line_expr` for atoms that pass :func:`_can_use_fast_format`."""
    position = ", ".join(
        f"'  0.', lpad(bigint(rint(atom.{axis} * 1e8)), 8, '0')" for axis in AXES
    )
    return rf"concat('  ', atom.element, '  ', atom.label, '  1', {position}, '  1.00000000\n')"


def _site_line_expr() -> str:
    site_fields = [
        _quote_value("atom.element"),
        _quote_value("atom.label"),
        "'1'",
        *(_format_coordinate(f"atom.{axis}") for axis in AXES),
        f"if(atom.occupancy = 1D, '1.00000000', {_format_lossless('atom.occupancy')})",
    ]
    return rf"concat_ws('  ', '', {', '.join(site_fields)}) || '\n'"


def _format_coordinate(value: str) -> str:
    """Format a number in [0, 1] with eight decimals, using integer formatting because it is much faster."""
    return (
        f"overlay(lpad(bigint(rint({value} * 1e8)), 9, '0') PLACING '.' FROM 2 FOR 0)"
    )


def _format_lossless(value: str) -> str:
    """Format a number with eight decimals, or at full precision if rounding would change it."""
    return f"if(round({value}, 8) = {value}, format_string('%.8f', {value}), string({value}))"


def _quote_value(value: str) -> str:
    """Apply the minimal CIF quoting needed for the value to round-trip."""
    return rf"""CASE
        WHEN {value} RLIKE {sql.text(_UNQUOTED_VALUE_PATTERN)} THEN {value}
        WHEN {value} NOT RLIKE '[\r\n]|\'[ \t]' THEN '\'' || {value} || '\''
        WHEN {value} NOT RLIKE '[\r\n]|"[ \t]' THEN '"' || {value} || '"'
        ELSE '\n;' || {value} || '\n;\n'
    END"""
