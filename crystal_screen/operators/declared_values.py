"""Validate a file's declared values against those computed from its cell, sites and operations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, arrow_udf, size, struct

from crystal_screen.functions import sql
from crystal_screen.functions.formulas import (
    parse_structural_formula,
    parse_sum_formula,
)
from crystal_screen.functions.lattice import volume
from crystal_screen.functions.numbers import EPSILON, round_for_ranking
from crystal_screen.functions.operations import IDENTITY, parse_operations
from crystal_screen.kernels.operation_groups import SHIFT_STEPS, closure_sizes
from crystal_screen.operators.composition import with_composition
from crystal_screen.operators.symmetry import with_atoms
from crystal_screen.schemas import AXES

VOLUME_TOLERANCE = 0.01
AMOUNT_TOLERANCE = 1e-6
AUDIT_FLAGS = ("volume_ok", "z_ok", "formula_ok", "multiplicity_ok")


def with_audit_flags(structures: DataFrame) -> DataFrame:
    """Add the :data:`AUDIT_FLAGS` and ``n_problems``. A flag is null if its value is not declared."""
    composition_df = with_composition(
        with_atoms(structures, ("site_no", "element", "occupancy"))
    )

    max_amount_diff = (
        "array_max(zip_with(stated, composition, (s, c) -> abs(s.amount - c.amount)))"
    )
    formula_matches = sql.let(
        "stated",
        parse_sum_formula("declared.formula_sum"),
        f"stated.element = composition.element AND {round_for_ranking(max_amount_diff)} <= {AMOUNT_TOLERANCE}",
    )
    multiplicity = (
        f"if(n_atoms = size(sites), 1, {sql.count_occurrences('atoms.site_no', 'i')})"
    )
    audited = sql.with_columns_once(
        composition_df,
        volume_ok=f"abs(declared.volume - {volume('cell')}) <= {VOLUME_TOLERANCE} * {volume('cell')}",
        z_ok="declared.z = z",
        formula_ok=f"if(declared.formula_sum IS NULL, NULL, coalesce({formula_matches}, false))",
        multiplicity_ok=f"array_min(transform(sites, (site, i) -> site.multiplicity = {multiplicity}))",
    )
    return sql.add(
        audited, n_problems=" + ".join(f"int({flag} IS FALSE)" for flag in AUDIT_FLAGS)
    )


def parse_declared_amounts(structures: DataFrame) -> DataFrame:
    """Explode the declared structural formula into one row per ``element``, with its ``amount``.

    A missing or malformed formula produces one row with an empty element and a null amount.
    """
    composition = parse_structural_formula("declared.formula_structural")
    return structures.selectExpr("*", f"inline_outer({composition})").fillna(
        {"element": ""}
    )


def with_operation_closure(structures: DataFrame) -> DataFrame:
    """Add ``n_listed`` (distinct operations), ``n_closed`` (size of their closure) and ``is_complete``.

    ``n_closed`` is null if the closure under composition is larger than any crystal's symmetry group.
    """
    quantized_shift = (
        f"int(pmod(s.shift, 1D) * {SHIFT_STEPS} + 0.5 + {EPSILON}) % {SHIFT_STEPS}"
    )
    rows = f"transform(symmetry.sums, s -> concat_ws(' ', int(s.x), int(s.y), int(s.z), {quantized_shift}))"
    matrix = " || ' ' || ".join(f"rows[operation.{axis}]" for axis in AXES)
    matrices = sql.let(
        "rows", rows, f"transform(symmetry.operations, operation -> {matrix})"
    )
    symmetry = parse_operations(
        f"if(array_size(symops) > 0, symops, array('{IDENTITY}'))"
    )
    operations_df = sql.with_columns_once(
        structures,
        _listed=f"sort_array(array_distinct({sql.let('symmetry', symmetry, matrices)}))",
    )
    n_closed = arrow_udf(closure_sizes, "int")(array_join("_listed", " "))
    counts = struct(size("_listed").alias("n_listed"), n_closed.alias("n_closed"))
    return sql.add(
        sql.expand_struct_once(operations_df, counts),
        is_complete="n_listed <=> n_closed",
    ).drop("_listed")
