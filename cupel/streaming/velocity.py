"""Velocity alerts for submission bursts, such as card testing or retry storms. Expects a time-ordered stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, unix_micros, when

from cupel.functions import clock
from cupel.operators.running import running_totals
from cupel.operators.skew import HotKeys
from cupel.sources.batches import BatchTable
from cupel.sources.replay import backfill
from cupel.sources.streams import checkpoint_path, for_each_batch
from cupel.sources.table import load

# A submission triggers an alert when its customer's count within the lookback window is at least the threshold.
ALERT_THRESHOLD = 5
LOOKBACK_WINDOW = 5 * clock.MINUTE

_STATE_SCHEMA = "submission_id bigint, customer_id bigint, received_at timestamp"


def recent_table(folder: str) -> BatchTable:
    """Return the state table, which holds the last five minutes of submissions as of each batch."""
    return BatchTable(f"{checkpoint_path(folder)}/recent", _STATE_SCHEMA)


def count_recent(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return each new submission with its customer's submission count and earliest timestamp in the lookback window.

    A sliding window frame is quadratic in the burst size, so time is instead bucketed by ``LOOKBACK_WINDOW``. A
    submission arrives in one bucket and expires in the next, so its window contains the rows that have already arrived
    in its bucket plus the unexpired rows from the previous bucket. This takes two running counts after one shuffle.
    """
    submissions = state_df.withColumn("is_new", lit(False)).unionByName(
        batch_df.withColumn("is_new", lit(True))
    )
    is_expiry = col("expires")
    received_at = col("received_at")
    events = (
        submissions.withColumn("expires", explode(lit([False, True])))
        .withColumn(
            "at",
            unix_micros(received_at) + when(is_expiry, LOOKBACK_WINDOW).otherwise(0),
        )
        .withColumn("slot", clock.floor_div(col("at"), LOOKBACK_WINDOW))
    )
    keys = ["customer_id", "slot"]
    hot_keys = HotKeys.find(events, keys)

    unexpired_aggs = {
        "carried": (F.sum, is_expiry.cast("int")),
        "carried_since": (F.min, when(is_expiry, received_at)),
    }
    arrivals = running_totals(
        events, keys, [desc("at"), "expires"], unexpired_aggs, hot_keys
    ).where(~is_expiry)
    arrival_aggs = {"arrived": (F.sum, lit(1)), "arrived_since": (F.min, received_at)}
    running_counts = running_totals(
        arrivals, keys, ["at", "submission_id"], arrival_aggs, hot_keys
    )
    return running_counts.where("is_new").select(
        *batch_df.columns,
        (col("carried") + col("arrived")).alias("recent_count"),
        coalesce("carried_since", "arrived_since").alias("since_at"),
    )


def raise_alerts(submissions: DataFrame, folder: str) -> DataFrame:
    """Raise an alert for each submission that is its customer's fifth or later within five minutes.

    Each alert is appended to ``alerts`` in ``folder`` exactly once. Returns all alerts so far.
    """
    state_table = recent_table(folder)
    alerts_table = BatchTable(
        f"{folder}/alerts", f"{_STATE_SCHEMA}, recent_count bigint, since_at timestamp"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.read_batch(batch_df.sparkSession, batch_id - 1)
        alerts_table.write(
            batch_id,
            count_recent(batch_df, state_df).where(
                col("recent_count") >= ALERT_THRESHOLD
            ),
        )
        combined_df = state_df.unionByName(batch_df)
        max_event_time = clock.from_micros(
            clock.get_max_epoch_micros(combined_df, "received_at")
        )
        state_table.write(
            batch_id,
            combined_df.where(
                col("received_at") > clock.add_micros(max_event_time, -LOOKBACK_WINDOW)
            ),
        )

    with_customer_id = submissions.where(col("customer_id").isNotNull()).select(
        "submission_id", "customer_id", "received_at"
    )
    for_each_batch(with_customer_id, folder, process_batch)
    return alerts_table.read(submissions.sparkSession)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for a customer's fifth or later submission within five minutes, across batches and restarts."""
    submissions = load(spark, data_dir, "producer_inbox").select(
        "submission_id", "customer_id", "received_at"
    )
    return backfill(raise_alerts, (submissions, "received_at"))
