"""Validate submissions against the record schema, which determines the required fields and value ranges."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from cupel.functions import avro_encode, wire
from cupel.schemas.record import RecordSchema
from cupel.sources.scratch import new_scratch_path, materialize
from cupel.sources.table import load

# Record fields that have a different column name in the inbox and history tables.
_FIELD_TO_COLUMN = {"timestamp": "timestamp_ms"}
_INT_RANGE = (-(2**31), 2**31 - 1)


def record_columns(schema: RecordSchema) -> list[str]:
    """Return the column names for the record's fields, in wire order."""
    return [_FIELD_TO_COLUMN.get(field.name, field.name) for field in schema.fields]


def is_valid(schema: RecordSchema) -> Column:
    """Return whether the row can be encoded as a record. Unusual but representable values, such as NaN, are valid."""
    return ~reduce(operator.or_, _violation_conditions(schema).values())


def encode_record(schema: RecordSchema, schema_id: int) -> Column:
    """Encode a valid row as a framed Avro message value."""
    return wire.encode_frame(
        avro_encode.encode([col(name) for name in record_columns(schema)], schema),
        schema_id,
    )


def find_invalid_rows(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return the invalid rows with all their columns and a ``violations`` array of (field_name, problem)."""
    violations = [
        when(
            condition,
            struct(lit(column).alias("field_name"), lit(problem).alias("problem")),
        )
        for (column, problem), condition in _violation_conditions(schema).items()
    ]
    return df.where(~is_valid(schema)).withColumn(
        "violations", array_compact(array(*violations))
    )


def inbox_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid submissions and list their violations, one row per invalid field."""
    invalid = find_invalid_rows(
        load(spark, data_dir, "producer_inbox"), RecordSchema.load()
    )
    quarantine = materialize(invalid, new_scratch_path(spark, "invalid-submissions"))
    return quarantine.select("submission_id", inline("violations"), "source_system")


def _violation_conditions(schema: RecordSchema) -> dict[tuple[str, str], Column]:
    """Map each (column, problem) pair to a condition that detects it. The conditions never evaluate to null."""
    conditions = {}
    for field, name in zip(schema.fields, record_columns(schema)):
        column = col(name)
        if field.required:
            conditions[name, "missing"] = column.isNull()
        if field.kind == "int":
            conditions[name, "out_of_range"] = column.isNotNull() & ~column.between(
                *_INT_RANGE
            )
    return conditions
