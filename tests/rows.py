"""Build small test inputs from tuples and collect results as tuples. Both use epoch microseconds for timestamps."""

import uuid
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.functions.clock import SECOND
from tests.plain_avro import encode_framed

# 2025-12-08 00:00 UTC, a Monday.
START = 1_765_152_000 * SECOND


def at(seconds: float) -> int:
    """Return the timestamp ``seconds`` after ``START``, in epoch microseconds."""
    return START + round(seconds * SECOND)


def record(name="t1", customer=7, amount=1.5, currency="USD", seconds=0) -> tuple:
    return name, customer, amount, currency, at(seconds) // 1000


def submission(submission_id: int, seconds: float, name="t1", **fields) -> tuple:
    return submission_id, at(seconds), *record(name, **fields), "web_pos"


def raw_message(offset: int, value: bytes | None, seconds: float = 0) -> tuple:
    return None, value, "transactions", 0, offset, at(seconds), 0


def message(offset: int, name="t1", seconds: float = 0, **fields) -> tuple:
    return raw_message(
        offset, encode_framed(record(name, seconds=seconds, **fields)), seconds
    )


def history_row(name="t1", seconds: float = 0, **fields) -> tuple:
    return *record(name, seconds=seconds, **fields), at(seconds)


def arrow_table(schema: StructType | str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def append_parquet_file(
    directory: str, schema: StructType, rows: Iterable[tuple]
) -> Path:
    """Write the rows to a new Parquet file in the directory and return its path."""
    path = Path(directory, f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return path


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    converted = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in columns
    ]
    return list(zip(*(column.to_pylist() for column in converted)))
