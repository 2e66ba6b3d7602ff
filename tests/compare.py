"""Compare Spark results with expected rows and with DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(warehouse_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the warehouse registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(warehouse_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to plain tuples. Timestamps are timezone-aware."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(value) if isinstance(value, str) else str(value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_floats, [
        float(f"{value:.7g}")
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, warehouse_dir: str | Path, sql: str
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query result."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(warehouse_dir, sql)
    assert (
        actual.schema.names == expected.schema.names
    ), f"found {actual.schema}, expected {expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"found {actual.schema}, expected {expected.schema}"
    assert_same_rows(actual, expected)


def read_text_output(output_dir: str | Path) -> str:
    """Concatenate the Spark part files in a directory, sorted by name."""
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(output_dir).glob("part-*"))
    )
