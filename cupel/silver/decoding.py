"""Decode messages into transaction columns, for both batch and streaming DataFrames.

Decoding skips the five-byte header without validating it, and succeeds if the remaining bytes start with a complete
record in the reader schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cupel.functions import avro_decode, clock, wire
from cupel.functions.avro_decode import DECODED
from cupel.functions.structs import expand_struct_once
from cupel.schemas.record import RecordSchema


def decoded_messages(
    messages: DataFrame,
    *keep: Column | str,
    fields: Sequence[str] | None = None,
    schema: RecordSchema | None = None
) -> DataFrame:
    """Return one row per message: the ``keep`` columns, a ``decoded`` flag, and the record fields (null on failure).

    Spark cannot prune the output of a UDF, so use ``fields`` to select only those needed. Defaults to all fields.
    """
    schema = schema or RecordSchema.load()
    types = (
        schema.kinds
        if fields is None
        else {name: schema.kinds[name] for name in fields}
    )
    return messages.select(
        *keep,
        expand_struct_once(
            avro_decode.decode(wire.body(col("msg_value")), schema, types)
        )
    )


def transactions(
    messages: DataFrame,
    *keep: Column | str,
    fields: Sequence[str] | None = None,
    schema: RecordSchema | None = None
) -> DataFrame:
    """Return the ``keep`` columns and record fields for successfully decoded messages only."""
    return (
        decoded_messages(messages, *keep, fields=fields, schema=schema)
        .where(DECODED)
        .drop(DECODED)
    )


def silver_rows(messages: DataFrame, schema: RecordSchema | None = None) -> DataFrame:
    """Return exactly one silver row per message: the record and its event timestamp, or all nulls if decoding fails."""
    return with_event_time(decoded_messages(messages, schema=schema).drop(DECODED))


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_timestamp``, converted from the record's epoch milliseconds."""
    return records.withColumn("event_timestamp", clock.from_millis(col("timestamp")))


def as_silver(history: DataFrame) -> DataFrame:
    """Rename history columns to match the silver schema."""
    return history.withColumnRenamed("timestamp_ms", "timestamp")


def as_history(silver: DataFrame) -> DataFrame:
    """Rename silver columns to match the history schema, which the reports and checks expect."""
    return silver.withColumnRenamed("timestamp", "timestamp_ms")
