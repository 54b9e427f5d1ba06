"""Compare Spark results with DuckDB or plain Python results, ignoring row order."""

import math
from pathlib import Path

import duckdb


def run_sql(data_dir, query):
    """Run a DuckDB query on the Parquet tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            # Parquet statistics exclude NaN, so DuckDB needs can_have_nan to prune correctly.
            scan = f"read_parquet('{path}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan}")
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_values(df, *columns):
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)
    return rows if len(columns) > 1 else [row[0] for row in rows]


def _sort_key(row):
    def value_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.6e}"))
        return (0, 0) if value is None else (1, value)

    return [value_key(value) for value in row]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, ignoring=()):
    """Assert that two lists of dicts match in any order, excluding `ignoring` columns from `actual`."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not expected:
        return
    columns = [name for name in actual[0] if name not in ignoring]
    assert columns == list(
        expected[0]
    ), f"columns {columns}, expected {list(expected[0])}"
    sorted_actual, sorted_expected = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(sorted_actual, sorted_expected):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, left, right)
            if not _values_equal(*pair)
        }
        assert not mismatches, f"{mismatches} in {left}"
