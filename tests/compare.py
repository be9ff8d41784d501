"""Compare a Spark result against a reference SQL query or expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.schemas.tables import INPUT_TABLES
from tests.rows import to_tuples

Rows = DataFrame | pa.Table | Iterable[Sequence]


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the input tables, using a non-UTC time zone to expose time zone dependencies."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'America/St_Johns'")
        for name in INPUT_TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the output of ``query``."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"got {_column_types(actual)}, expected {_column_types(expected)}"
    assert_same_rows(actual, expected)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal as multisets. Doubles use a tolerance for summation order, and NaN equals NaN."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _sorted_rows(rows: Rows) -> list[tuple]:
    return sorted(
        to_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else map(tuple, rows),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return non_float_keys, float_keys


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-8) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
