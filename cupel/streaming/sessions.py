"""Sessionize customer activity from a time-ordered stream of submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window, when

from cupel.functions.amounts import is_finite
from cupel.session import scoped_conf
from cupel.sources.replay import backfill
from cupel.sources.streams import checkpoint_path, read_aggregation_state
from cupel.sources.table import Table, load
from cupel.streaming.intake import stage_valid_rows

SESSION_GAP = "30 minutes"

# Merge sessions within each task first, so a hot customer key shuffles partial sessions instead of raw rows.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

_SESSION_STATE_FIELDS = (
    "customer_id: bigint, session_window: struct<start: timestamp, end: timestamp>, "
    "session_end: timestamp, submission_count: bigint, max_amount: double"
)


def track_sessions(submissions: DataFrame, folder: str) -> DataFrame:
    """Group each customer's submissions into sessions that close after more than 30 minutes of inactivity.

    Sessions have no maximum duration. Closed sessions are appended to ``sessions`` in ``folder``. Returns all sessions,
    including open ones. Out-of-order submissions behind the watermark are quarantined; see ``intake.read_quarantine``.
    """
    spark = submissions.sparkSession
    checkpoint = checkpoint_path(folder)
    sessions = _as_sessions(
        stage_valid_rows(
            submissions.where(col("customer_id").isNotNull()),
            col("received_at"),
            folder,
            checkpoint,
        )
        # The watermark delay keeps a session open for rows with the same timestamp that arrive in the next batch.
        .withWatermark("received_at", "1 second")
        .groupBy("customer_id", session_window("received_at", SESSION_GAP))
        .agg(
            F.max("received_at").alias("session_end"),
            count("*").alias("submission_count"),
            F.max(when(is_finite("amount"), col("amount"))).alias("max_amount"),
        )
    )
    sessions_table = Table(f"{folder}/sessions", sessions.schema)
    with scoped_conf(spark, _MERGE_BEFORE_SHUFFLE):
        sessions_table.append_stream(sessions, checkpoint)

    result = sessions_table.read(spark)
    open_sessions = read_aggregation_state(spark, checkpoint, _SESSION_STATE_FIELDS)
    if open_sessions is not None:
        result = result.unionByName(_as_sessions(open_sessions.select("value.*")))
    return result


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each customer's activity sessions, across batches and restarts."""
    submissions = load(spark, data_dir, "producer_inbox").select(
        "customer_id", "received_at", "amount"
    )
    return backfill(track_sessions, (submissions, "received_at"))


def _as_sessions(aggregates: DataFrame) -> DataFrame:
    session_start = col("session_window.start").alias("session_start")
    return aggregates.select(
        "customer_id", session_start, "session_end", "submission_count", "max_amount"
    )
