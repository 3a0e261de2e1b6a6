"""Helpers for collecting results and comparing them regardless of row order."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), mode)


def run_duckdb(export_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against an export's Parquet tables."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(export_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same rows in any order, with a small float tolerance."""
    assert (
        actual.column_names == expected.column_names
    ), f"columns {actual.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{row} instead of {expected_row}"


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-11, abs=1e-11)
        if isinstance(value, float)
        else value
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    return value is not None, round(value, 6) if isinstance(value, float) else value
