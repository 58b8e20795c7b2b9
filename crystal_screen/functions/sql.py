"""Generic helpers for building SQL expressions and applying them to DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline


def text(value: str) -> str:
    """Build a string literal. Dollar signs are also escaped to prevent Spark's ``${...}`` variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def double(value: float) -> str:
    """Build a double literal without losing precision."""
    return f"double('{float(value)!r}')"


def constant(value: dict | list, data_type: str) -> str:
    """Build a complex-type literal from JSON, which Spark constant-folds during planning."""
    return f"from_json({text(json.dumps(value))}, {text(data_type)})"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    pairs = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def all_of(conditions: Iterable[str]) -> str:
    return f"({' AND '.join(conditions)})"


def map_lookup(key: str, mapping: Mapping[str, str]) -> str:
    """Build a CASE expression that looks up ``key`` in ``mapping``. Unmatched keys yield null."""
    branches = " ".join(
        f"WHEN {text(value)} THEN {text(result)}" for value, result in mapping.items()
    )
    return f"CASE {key} {branches} END"


def count_occurrences(items: str, value: str) -> str:
    return f"(size({items}) - size(array_remove({items}, {value})))"


def total(items: str, item_name: str, term: str) -> str:
    """Sum the expression ``term`` over an array, binding each element to ``item_name``."""
    return f"aggregate({items}, 0D, (subtotal, {item_name}) -> subtotal + {term})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def add(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns with a plain projection, which Spark can prune if they are unused."""
    passthrough_columns = [f"`{name}`" for name in df.columns if name not in columns]
    return df.selectExpr(
        *passthrough_columns, *(f"{value} AS {name}" for name, value in columns.items())
    )


def aggregate(df: DataFrame, keys: Sequence[str], **columns: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(
        *(expr(f"{value} AS {name}") for name, value in columns.items())
    )


def with_columns_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Catalyst inlines a projected column's expression into each downstream filter on it, and even
    into lambda bodies, where it runs once per array element. It never inlines generator output,
    so the columns are produced by a single-row generator that acts as an optimization barrier.
    """
    passthrough_columns = [f"`{name}`" for name in df.columns if name not in columns]
    return df.selectExpr(*passthrough_columns, f"inline(array({struct(**columns)}))")


def expand_struct_once(df: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct, such as a UDF result, into columns, evaluating it once as in :func:`with_columns_once`."""
    expanded_df = df.select("*", inline(F.array(fields)))
    replaced_columns = [
        df[name]
        for name in expanded_df.columns[len(df.columns) :]
        if name in df.columns
    ]
    return expanded_df.drop(*replaced_columns) if replaced_columns else expanded_df
