"""Streaming currency volume over one-hour sliding event-time windows. Expects input ordered by message timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros, when, window

from cupel.functions import clock
from cupel.schemas.tables import OFFSET_KEY
from cupel.silver.decoding import transactions
from cupel.sources.replay import backfill
from cupel.sources.streams import read_aggregation_state
from cupel.sources.table import Table, load
from cupel.streaming.intake import stage_valid_rows

# A record is on time if its event time is at most MAX_DELAY before and MAX_LEAD after its message timestamp.
MAX_DELAY = clock.HOUR
MAX_LEAD = 5 * clock.MINUTE


def track_currency_windows(messages: DataFrame, folder: str) -> DataFrame:
    """Aggregate on-time records per currency over one-hour windows that slide every 15 minutes.

    Finalized windows are appended to ``windows`` in ``folder``. Returns all windows, including open ones. The on-time
    check uses each record's message timestamp rather than the watermark, so it is independent of batch boundaries.
    ``intake.read_quarantine`` returns the 'untimely' records, and the 'late' records from out-of-order messages.
    """
    spark = messages.sparkSession
    checkpoint = f"{folder}/checkpoints/windows"
    records = transactions(messages, *OFFSET_KEY, "msg_timestamp")
    event_time = clock.from_millis(col("timestamp"))
    valid_records = stage_valid_rows(
        records, event_time, folder, checkpoint, fault=when(~_is_on_time(), "untimely")
    )
    windows = (
        valid_records.select("amount", "currency", event_time.alias("event_time"))
        # An on-time record cannot lag an earlier record by more than this in event time.
        .withWatermark(
            "event_time", f"{(MAX_DELAY + MAX_LEAD) // clock.SECOND} seconds"
        )
        .groupBy(window("event_time", "1 hour", "15 minutes"), "currency")
        .agg(F.sum("amount").alias("total_volume"), count("*").alias("total_count"))
        .select(
            col("window.start").alias("window_start"),
            "currency",
            "total_volume",
            "total_count",
        )
    )
    windows_table = Table(f"{folder}/windows", windows.schema)
    windows_table.append_stream(windows, checkpoint)

    result = windows_table.read(spark)
    open_windows = read_aggregation_state(
        spark, checkpoint, "total_volume: double, total_count: bigint"
    )
    if open_windows is not None:
        result = result.union(
            open_windows.select("key.window.start", "key.currency", "value.*")
        )
    return result


def stream_currency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the volume and count of on-time records per currency and sliding window, across batches and restarts."""
    return backfill(
        track_currency_windows,
        (load(spark, data_dir, "topic_messages"), "msg_timestamp"),
    )


def _is_on_time() -> Column:
    lead_micros = unix_micros(clock.from_millis(col("timestamp"))) - unix_micros(
        "msg_timestamp"
    )
    return coalesce(lead_micros.between(-MAX_DELAY, MAX_LEAD), lit(False))
