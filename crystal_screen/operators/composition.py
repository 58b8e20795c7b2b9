"""Chemical composition, computed from a structure's atoms rather than its declared formula."""

from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import format_decimal
from crystal_screen.operators.symmetry import with_atoms


def with_composition(structures: DataFrame) -> DataFrame:
    """Add ``composition`` (element, amount and fraction, sorted by element) and derived columns.

    The derived columns are ``n_atoms``, ``n_elements``, the number of formula units ``z``,
    ``formula_sum`` (``Fe4 O6``), ``formula_reduced`` (``Fe2O3``) and ``chemical_system`` (``Fe-O``).
    Atoms are expanded if there is no ``atoms`` column. Rows with a rejection ``reason`` get nulls.
    """
    if "atoms" not in structures.columns:
        structures = with_atoms(structures, ("element", "occupancy"))
    compositions = sql.with_columns_once(
        structures, composition=_composition_expr(), n_atoms="array_size(atoms)"
    )

    sum_term = f"part.element || {format_decimal('part.amount')}"
    amount_per_unit = format_decimal("(part.amount / units)")
    reduced_term = f"part.element || if(part.amount = units, '', {amount_per_unit})"
    reduced_formula = f"array_join(transform(composition, part -> {reduced_term}), '')"
    return sql.add(
        compositions,
        n_elements="array_size(composition)",
        z=_formula_units_expr(),
        formula_sum=f"array_join(transform(composition, part -> {sum_term}), ' ')",
        formula_reduced=sql.let("units", _formula_units_expr(), reduced_formula),
        chemical_system="array_join(composition.element, '-')",
    )


def _composition_expr() -> str:
    def build_amounts_expr(amount_expr: str) -> str:
        entry = sql.struct(element="symbol", amount=amount_expr)
        return f"transform(sort_array(array_distinct(symbols)), symbol -> {entry})"

    count = f"double({sql.count_occurrences('symbols', 'symbol')})"
    occupancy = sql.total(
        "atoms", "atom", "if(atom.element = symbol, atom.occupancy, 0D)"
    )
    amounts = f"""if(array_min(atoms.occupancy) = 1D,
                     {build_amounts_expr(count)}, {build_amounts_expr(f"round({occupancy}, 6)")})"""

    entry = sql.struct(
        element="part.element",
        amount="part.amount",
        fraction="try_divide(part.amount, whole)",
    )
    with_fractions = sql.let(
        "whole",
        sql.total("parts", "part", "part.amount"),
        f"transform(parts, part -> {entry})",
    )
    return sql.let(
        "parts", sql.let("symbols", "atoms.element", amounts), with_fractions
    )


def _formula_units_expr() -> str:
    """Build SQL for the greatest common divisor of the amounts, or 1 if any amount is not an integer."""
    divisors = """filter(
        sequence(1, greatest(int(array_max(composition.amount)), 1)),
        divisor -> forall(composition, part -> part.amount % divisor = 0))"""
    return f"if(composition IS NULL, NULL, coalesce(array_max({divisors}), 1))"
