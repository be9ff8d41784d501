"""Parse source-system JSON lines, which use ``user-123`` customer ids and timestamps in epoch seconds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    regexp_extract,
    struct,
    when,
)

from cupel.functions import json_members as js
from cupel.functions.structs import expand_struct_once
from cupel.schemas.record import RecordSchema
from cupel.schemas.tables import SUBMISSION_SCHEMA
from cupel.sources.scratch import new_scratch_path, materialize_splits
from cupel.sources.table import load

# Largest value accepted as epoch seconds. Millisecond timestamps from 1973 onward exceed it and are rejected.
MAX_SECONDS = 99_999_999_999

# Required JSON fields, in validation order, mapped to their record columns.
_REQUIRED_FIELDS = {
    "transaction_id": "transaction_id",
    "user_id": "customer_id",
    "amount": "amount",
    "currency": "currency",
    "timestamp": "timestamp",
}
_OPTIONAL_FIELDS = ("source_system", "status")
_REJECT_COLUMNS = ("line_id", "reason", "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into record columns and a ``reason``: its first validation error, or null if it is valid."""

    def string_field(name: str) -> Column:
        return js.as_string(col("members")[name]).alias(name)

    record = struct(
        col("members").isNotNull().alias("is_object"),
        string_field("transaction_id"),
        regexp_extract(string_field("user_id"), r"\Auser-([0-9]+)\z", 1)
        .try_cast("int")
        .alias("customer_id"),
        js.as_number(col("members")["amount"]).alias("amount"),
        string_field("currency"),
        js.as_whole_number(col("members")["timestamp"]).alias("timestamp"),
        *map(string_field, _OPTIONAL_FIELDS),
    )
    seconds = col("timestamp")
    millis = when(seconds.between(0, MAX_SECONDS), seconds * 1000)
    reason = coalesce(
        when(
            col("line_text").isNull() | ~col("line_text").rlike(r"[^ \t\r\n]"), "blank"
        ),
        when(~col("is_object"), "malformed"),
        *(
            when(col(column).isNull(), json_field)
            for json_field, column in _REQUIRED_FIELDS.items()
        ),
    )
    return (
        js.with_json_members(lines, "line_text", [*_REQUIRED_FIELDS, *_OPTIONAL_FIELDS])
        .select(*lines.columns, expand_struct_once(record))
        .withColumn("timestamp", millis)
        .withColumn("reason", reason)
        .drop("is_object")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection reason and raw text."""
    return parse_lines(lines).where(col("reason").isNotNull()).select(*_REJECT_COLUMNS)


def conform_lines(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to a producer inbox table and the rest to a quarantine table, and return both."""
    is_rejected = col("reason").isNotNull()
    parsed = parse_lines(lines).withColumns(
        {
            "submission_id": col("line_id"),
            "line_text": when(is_rejected, col("line_text")),
        }
    )
    return materialize_splits(
        parsed.withColumnRenamed("timestamp", "timestamp_ms"),
        when(is_rejected, "quarantine").otherwise("inbox"),
        output_dir,
        inbox=[*SUBMISSION_SCHEMA.names, "status"],
        quarantine=_REJECT_COLUMNS,
    )


def inbox_path(output_dir: str) -> str:
    """Return the path of the inbox table written by ``conform_lines``, for use in the producer's settings."""
    return f"{output_dir}/table=inbox"


def detect_schema_drift(lines: DataFrame, schema: RecordSchema) -> DataFrame:
    """Profile top-level fields by JSON type: line count, first and last seen, and presence in the record schema."""
    json_fields = js.with_json_members(lines, "line_text").select(
        "received_at", explode("members")
    )
    stats = json_fields.groupBy(
        col("key").alias("field_name"), js.json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("line_count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    return stats.withColumn("in_record", col("field_name").isin(*schema.kinds))


def source_lines_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid source lines to transaction records, store them for the producer, and return them."""
    inbox, _ = conform_lines(
        load(spark, data_dir, "source_lines"), new_scratch_path(spark, "source-lines")
    )
    return inbox.withColumnsRenamed(
        {"submission_id": "line_id", "timestamp_ms": "timestamp"}
    ).drop("received_at")


def source_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source lines that cannot be converted to transaction records, with their rejection reasons."""
    return get_rejected_lines(load(spark, data_dir, "source_lines"))


def source_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the source lines."""
    return detect_schema_drift(
        load(spark, data_dir, "source_lines"), RecordSchema.load()
    )
