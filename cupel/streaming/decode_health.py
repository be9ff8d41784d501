"""Hourly counts of messages that the silver layer would silently decode to null rows. Late data is always counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length

from cupel.functions import clock, wire
from cupel.functions.avro_decode import DECODED
from cupel.schemas.tables import PARTITION_KEY
from cupel.silver.decoding import decoded_messages
from cupel.sources.replay import backfill
from cupel.sources.streams import for_each_batch
from cupel.sources.table import load
from cupel.sources.versioned import VersionedTable

_COUNT_COLUMNS = (
    "message_count",
    "tombstone_count",
    "undecodable_count",
    "bad_magic_count",
)
_TOTALS_SCHEMA = (
    "topic string, msg_partition int, hour_start timestamp, message_count bigint, tombstone_count bigint, "
    "undecodable_count bigint, bad_magic_count bigint, message_date date"
)


def track_decode_health(messages: DataFrame, folder: str) -> DataFrame:
    """Count tombstones, undecodable messages and invalid magic bytes per partition and hour.

    Each batch is merged into ``metrics`` in ``folder`` exactly once, rewriting only the affected date partitions.
    Returns the metrics.
    """
    metrics_table = VersionedTable(f"{folder}/metrics", _TOTALS_SCHEMA, "message_date")
    value = col("msg_value")
    flagged_messages = decoded_messages(
        messages,
        *PARTITION_KEY,
        clock.interval_start("msg_timestamp", clock.HOUR).alias("hour_start"),
        value.isNull().alias("is_tombstone"),
        ((length(value) > 0) & ~wire.has_magic_byte(value)).alias("has_bad_magic"),
        fields=[],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics_table.merge(str(batch_id), _count_by_hour(batch_df), _merge_totals)

    for_each_batch(flagged_messages, folder, process_batch)
    null_row_share = (col("tombstone_count") + col("undecodable_count")) / col(
        "message_count"
    )
    return (
        metrics_table.read(messages.sparkSession)
        .drop("message_date")
        .withColumn("null_row_share", null_row_share)
    )


def stream_decode_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill tombstone and undecodable message counts per partition and hour, across batches and restarts."""
    return backfill(
        track_decode_health, (load(spark, data_dir, "topic_messages"), "msg_timestamp")
    )


def _count_by_hour(flagged_messages: DataFrame) -> DataFrame:
    hourly_counts = flagged_messages.groupBy(*PARTITION_KEY, "hour_start").agg(
        count("*").alias("message_count"),
        count_if("is_tombstone").alias("tombstone_count"),
        count_if(~col("is_tombstone") & ~col(DECODED)).alias("undecodable_count"),
        count_if("has_bad_magic").alias("bad_magic_count"),
    )
    return hourly_counts.withColumn("message_date", clock.utc_date("hour_start"))


def _merge_totals(hours: DataFrame) -> DataFrame:
    return hours.groupBy("message_date", *PARTITION_KEY, "hour_start").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
