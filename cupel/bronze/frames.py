"""Parse and summarize message headers without decoding the bodies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, zeroifnull

from cupel.functions import clock, wire
from cupel.operators.offsets import distinct_counts
from cupel.operators.skew import lookup_join
from cupel.schemas.tables import OFFSET_KEY
from cupel.sources.scratch import truncate_lineage
from cupel.sources.table import load


def split_frames(messages: DataFrame) -> DataFrame:
    """Return each message's offset key, size, magic byte, schema id and body, without validating or filtering."""
    value = col("msg_value")
    return messages.select(
        *OFFSET_KEY,
        length(value).alias("value_bytes"),
        wire.magic_byte(value).alias("magic_byte"),
        wire.schema_id(value).alias("schema_id"),
        F.hex(wire.body(value)).alias("body_hex"),
    )


def summarize_schema_usage(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Count distinct messages and their bytes per day and schema id.

    Values without a valid header get a null id, and unregistered ids get a null subject.
    """
    group_cols = [
        clock.utc_date("msg_timestamp").alias("message_date"),
        wire.extract_schema_id(col("msg_value")).alias("schema_id"),
        zeroifnull(length("msg_value")).cast("bigint").alias("size"),
    ]
    by_schema = distinct_counts(messages, group_cols).groupBy(
        "message_date", "schema_id"
    )
    value_bytes = F.sum(col("messages") * col("size"))
    # Corrupt headers can contain any schema id, so the cardinality per day may be high.
    usage = truncate_lineage(
        by_schema.agg(
            F.sum("messages").alias("message_count"), value_bytes.alias("value_bytes")
        )
    )
    daily_totals = usage.groupBy("message_date").agg(
        F.sum("message_count").alias("day_count")
    )
    return (
        lookup_join(usage, daily_totals, ["message_date"])
        .join(registry, "schema_id", "left")
        .select(
            "message_date",
            "schema_id",
            "subject",
            "schema_version",
            "message_count",
            "value_bytes",
            (col("message_count") / col("day_count")).alias("day_share"),
        )
    )


def wire_header_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message into magic byte, schema id and body."""
    return split_frames(load(spark, data_dir, "topic_messages"))


def schema_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema versions that producers use each day, including ids missing from the registry."""
    return summarize_schema_usage(
        load(spark, data_dir, "topic_messages"),
        load(spark, data_dir, "schema_versions"),
    )
