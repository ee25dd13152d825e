"""Compare a DataFrame with the result of a SQL specification."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from sparkmart.specifications import get_specification_sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(statement).to_arrow_table()


def run_specification(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, get_specification_sql(name)).to_pylist()


def assert_matches_specification(actual: DataFrame, data_dir: str, name: str) -> None:
    assert_tables_equal(actual, run_sql(data_dir, get_specification_sql(name)))


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and within floating-point tolerance."""
    expected_dtypes = [
        (field.name, from_arrow_type(field.type, True).simpleString())
        for field in expected.schema
    ]
    assert actual.dtypes == expected_dtypes
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} should be {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def floats_last_sort_key(row: tuple) -> tuple[str, str]:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(zip(*table.to_pydict().values()), key=floats_last_sort_key)


def _values_equal(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return (
            math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(value)
            and math.isnan(other)
        )
    return value == other
