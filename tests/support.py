"""Test helpers for creating inputs and comparing results with expected rows."""

import csv
import math
from collections import namedtuple
from numbers import Real

from crystal_screen.schemas import TABLE_SCHEMAS


def table(spark, name, rows):
    """Create a DataFrame from dicts using the schema of the named input table."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def write_tree(root, contents):
    """Write text or bytes to paths relative to `root`, and return `root` as a string."""
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def read_csv_rows(path):
    """Read a CSV file or a directory of CSV files with Python's csv module and return the sorted rows."""
    rows = []
    for part_path in path.glob("*.csv") if path.is_dir() else [path]:
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return sorted(rows, key=lambda row: list(row.values()))


def collect_records(result):
    """Collect a DataFrame or Arrow table as named tuples, with timestamps in UTC."""
    arrow_table = result.toArrow() if hasattr(result, "toArrow") else result
    record_type = namedtuple("Record", arrow_table.column_names)
    return [record_type(**row) for row in arrow_table.to_pylist()]


def assert_rows_equal(result, expected, tolerance=1e-9):
    """Assert that rows match in any order, comparing doubles within a relative or absolute tolerance."""
    actual = sorted(
        result if isinstance(result, list) else collect_records(result), key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert expected, "an empty expectation proves nothing"
    for row, expected_row in zip(actual, expected):
        match = len(row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert match, f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_duckdb(df, relation):
    """Assert that a DataFrame has exactly the same columns, types and rows as a DuckDB relation."""
    actual = df.toArrow()
    expected = relation.to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [column.type.id for column in actual] == [
        column.type.id for column in expected
    ]
    assert_rows_equal(actual, collect_records(expected), tolerance=0)


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, Real):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
