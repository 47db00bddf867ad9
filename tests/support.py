"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridledger.sources.tables import SCHEMAS


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2018."""
    return date(2018, 1, 1) + timedelta(days=offset)


def moment(minutes: int = 0) -> datetime:
    """Return an arrival or load timestamp, offset by ``minutes`` from the start of 2019."""
    return datetime(2019, 1, 1) + timedelta(minutes=minutes)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls first."""
    arrow_table = (
        _collect_as_arrow(result).select(columns)
        if columns
        else _collect_as_arrow(result)
    )
    return sort_rows(zip(*[column.to_pylist() for column in arrow_table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, rounding doubles in the sort key so that floating-point error does not change the order."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                value is not None,
                float(f"{value:.6g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets, tolerating floating-point error from summation order."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the result has the same column names, types and rows as a DuckDB query."""
    actual = _collect_as_arrow(result)
    expected = pa.table(connection.sql(sql))
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def open_database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame for the named input table from tuples in schema order."""
    return create_dataframe(spark, SCHEMAS[name], rows)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(_create_arrow_table(schema, rows), schema)


def write_table_part(
    data_dir: Path, name: str, rows: Iterable[tuple] | pa.Table, part: int = 0
) -> None:
    """Write a Parquet part file to an input table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else _create_arrow_table(SCHEMAS[name], rows)
    )
    pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")


def read_csv_lines(dataset_dir: Path) -> tuple[set[str], list[str]]:
    """Return the distinct headers and the sorted data lines of a CSV dataset's part files."""
    parts = [
        path.read_text(encoding="utf-8").splitlines()
        for path in dataset_dir.glob("part-*")
    ]
    return {lines[0] for lines in parts}, sorted(
        line for lines in parts for line in lines[1:]
    )


def _collect_as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
