"""Match submissions to broker delivery reports. Each stream is in time order, but either may run ahead of the other.

A stream-stream join would pair every submission of a repeatedly retried id with each of its reports. Only the first
report is needed, so the streams are unioned and a running minimum is computed per id in descending time order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from cupel.functions import clock
from cupel.operators.running import running_totals
from cupel.sources.batches import BatchTable
from cupel.sources.replay import backfill
from cupel.sources.streams import checkpoint_path, for_each_batch
from cupel.sources.table import load

MAX_WAIT = 300 * clock.SECOND

# An event is either a submission or a delivery report. Reports set ``failed`` and have a null ``submission_id``.
_EVENT_SCHEMA = (
    "transaction_id string, at timestamp, submission_id bigint, failed boolean"
)
_OUTCOME_SCHEMA = (
    "submission_id bigint, transaction_id string, outcome string, latency_ms bigint"
)


def pending_table(folder: str) -> BatchTable:
    """Return the per-batch state table of pending submissions and the reports that can still match a submission."""
    return BatchTable(f"{checkpoint_path(folder)}/waiting", _EVENT_SCHEMA)


def match_deliveries(
    submissions: DataFrame, reports: DataFrame, folder: str
) -> DataFrame:
    """Append each submission's outcome to ``outcomes`` in ``folder`` once no later report can change it.

    Returns the finalized outcomes, plus provisional outcomes for pending submissions.
    """
    state_table = pending_table(folder)
    outcomes_table = BatchTable(f"{folder}/outcomes", _OUTCOME_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = state_table.read_batch(
            batch_df.sparkSession, batch_id - 1
        ).unionByName(batch_df)
        is_finalized = _is_finalized(events)
        outcomes_table.write(
            batch_id, _match_delivery_reports(events.where(_is_report() | is_finalized))
        )
        state_table.write(batch_id, events.where(~is_finalized))

    submission_events = submissions.select(
        "transaction_id", col("received_at").alias("at"), "submission_id"
    ).dropna()
    failed = col("error_text").isNotNull().alias("failed")
    report_events = reports.select(
        "transaction_id", col("reported_at").alias("at"), failed
    )
    for_each_batch(
        submission_events.unionByName(report_events, allowMissingColumns=True),
        folder,
        process_batch,
    )
    spark = submissions.sparkSession
    return outcomes_table.read(spark).unionByName(
        _match_delivery_reports(state_table.read_last(spark))
    )


def stream_delivery_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each submission's delivery outcome and latency from the two streams, across batches and restarts."""
    submissions = load(spark, data_dir, "producer_inbox").select(
        "submission_id", "transaction_id", "received_at"
    )
    reports = load(spark, data_dir, "delivery_reports").select(
        "transaction_id", "reported_at", "error_text"
    )
    return backfill(
        match_deliveries, (submissions, "received_at"), (reports, "reported_at")
    )


def _is_report() -> Column:
    return col("submission_id").isNull()


def _is_finalized(events: DataFrame) -> Column:
    """Flag submissions more than ``MAX_WAIT`` behind the latest report, and reports older than all pending submissions."""
    event_time = col("at")
    max_times = events.agg(
        *(
            unix_micros(F.max(when(side, event_time)))
            for side in (~_is_report(), _is_report())
        )
    ).first()
    max_submission_time, max_report_time = map(clock.from_micros, max_times)
    is_expired = event_time < clock.add_micros(max_report_time, -MAX_WAIT)
    return coalesce(
        is_expired & (~_is_report() | (event_time < max_submission_time)), lit(False)
    )


def _match_delivery_reports(events: DataFrame) -> DataFrame:
    """Match each submission to the earliest report for its id within ``MAX_WAIT``, preferring a success on ties.

    Each id's events are split into time buckets of ``MAX_WAIT``, and reports are replicated to the preceding bucket.
    """
    bucket = clock.floor_div(unix_micros("at"), MAX_WAIT)
    buckets = when(_is_report(), array(bucket, bucket - 1)).otherwise(array(bucket))
    matched = running_totals(
        events.withColumn("slot", explode(buckets)),
        keys=["transaction_id", "slot"],
        order=[desc("at"), asc_nulls_first("submission_id")],
        totals={"report": (F.min, when(_is_report(), struct("at", "failed")))},
    )
    report = when(col("report.at") <= clock.add_micros("at", MAX_WAIT), col("report"))
    return matched.where(~_is_report()).select(
        "submission_id",
        "transaction_id",
        when(report.isNull(), "unreported")
        .when(report["failed"], "failed")
        .otherwise("delivered")
        .alias("outcome"),
        clock.millis_between("at", report["at"]).alias("latency_ms"),
    )
