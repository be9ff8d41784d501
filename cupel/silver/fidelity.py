"""Measure how much of bronze can be rebuilt from silver. Useful to check before expiring old raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, startswith, when, zeroifnull

from cupel.functions import avro_encode, wire
from cupel.functions.avro_decode import DECODED
from cupel.schemas.record import RecordSchema
from cupel.silver.decoding import decoded_messages
from cupel.sources.table import load


def round_trips(messages: DataFrame, schema: RecordSchema) -> DataFrame:
    """Decode and re-encode every message row, and count the outcomes per schema id.

    The outcome is 'identical' (same bytes), 'shortened' (trailing bytes dropped), 'respelled' (same values, different
    encoding) or 'undecodable'. ``lost_bytes`` is the total length of the original bodies minus that of the re-encoded
    bodies.
    """
    value = col("msg_value")
    records = decoded_messages(
        messages,
        wire.extract_schema_id(value).alias("schema_id"),
        wire.body(value).alias("body"),
        schema=schema,
    )
    comparison = records.withColumn(
        "rewritten", avro_encode.encode([col(name) for name in schema.kinds], schema)
    )
    body = col("body")
    reencoded = col("rewritten")
    outcome = (
        when(~col(DECODED), "undecodable")
        .when(body == reencoded, "identical")
        .when(startswith(body, reencoded), "shortened")
        .otherwise("respelled")
    )
    return comparison.groupBy("schema_id", outcome.alias("outcome")).agg(
        count("*").alias("message_count"),
        F.sum(zeroifnull(length(body)) - zeroifnull(length(reencoded))).alias(
            "lost_bytes"
        ),
    )


def wire_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per schema id, how many messages are byte-identical after a decode and re-encode round trip."""
    return round_trips(load(spark, data_dir, "topic_messages"), RecordSchema.load())
