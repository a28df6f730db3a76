"""Helpers for comparing Spark results with DuckDB reference queries and expected rows."""

import math
from pathlib import Path

import duckdb


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in `data_dir` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two collections contain the same rows, ignoring order and comparing floats within `tolerance`."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        is_match = all(
            _is_close(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert is_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, data_dir, query, tolerance=1e-9):
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected), tolerance)


def _row_sort_key(row):
    """Return a sort key with non-float values first, so rounding differences can't change how rows are paired."""
    exact_key = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    floats = [value for value in row if isinstance(value, float)]
    return exact_key, [float(f"{value:.7g}") for value in floats], floats


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
