"""Helpers for comparing a job's output with its reference SQL query in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from txnsieve.schemas import TABLE_SCHEMAS
from txnsieve.sql import load_sql


def run_sql(
    query: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    """Run a query in an in-process DuckDB, with each of `tables` in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(query).to_arrow_table()


def to_arrow(df: DataFrame) -> pa.Table:
    """Collect `df` as an Arrow table with naive UTC timestamps, matching the output of the SQL queries."""
    table = df.toArrow()
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as sorted tuples."""
    table = to_arrow(data) if isinstance(data, DataFrame) else data
    return _sort_rows(
        zip(*[table[name].to_pylist() for name in columns or table.column_names])
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    # Sort by floats last so that rounding differences cannot misalign the rows being compared.
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual_table = to_arrow(actual)
    expected_table = to_arrow(expected) if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names, (
        actual_table.column_names,
        expected_table.column_names,
    )
    assert actual_table.schema.types == expected_table.schema.types, (
        actual_table.schema,
        expected_table.schema,
    )
    assert actual_table.num_rows == expected_table.num_rows, (
        actual_table.num_rows,
        expected_table.num_rows,
    )
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual_table), to_sorted_tuples(expected_table)
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def assert_matches_sql(actual: DataFrame, query_name: str, data_dir: str) -> None:
    assert_tables_equal(actual, run_sql(load_sql(query_name), data_dir))
