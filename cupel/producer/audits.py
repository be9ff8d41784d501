"""Exactly-once delivery audits: reconcile the inbox, the broker's delivery reports and the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_replace,
    when,
)

from cupel.functions import clock
from cupel.functions.avro_decode import DECODED
from cupel.operators.skew import HotKeys
from cupel.producer.dedup import select_submissions_to_send
from cupel.producer.validation import is_valid
from cupel.schemas.record import RecordSchema
from cupel.schemas.tables import OFFSET_KEY
from cupel.silver.decoding import decoded_messages, transactions
from cupel.sources.table import load


def unconfirmed_acknowledgements(reports: DataFrame, messages: DataFrame) -> DataFrame:
    """Return successful delivery reports whose offset has no message, an undecodable one, or another transaction."""
    acked_df = reports.where(col("error_text").isNull())
    decoded_df = decoded_messages(
        messages, *OFFSET_KEY, fields=["transaction_id"]
    ).distinct()
    # A faulty client can report the same offset, or a null one, for many ids, which skews the join.
    hot_keys = HotKeys.find(acked_df, OFFSET_KEY)
    joined_df = hot_keys.join(
        acked_df, decoded_df.withColumnRenamed("transaction_id", "held_id"), "left"
    )
    finding = (
        when(col(DECODED).isNull(), "missing")
        .when(~col(DECODED), "unreadable")
        .when(col("held_id") != col("transaction_id"), "other_id")
    )
    return (
        joined_df.where(finding.isNotNull())
        .groupBy("transaction_id", *OFFSET_KEY, finding.alias("finding"))
        .agg(F.min("reported_at").alias("first_reported_at"))
    )


def daily_outcomes(reports: DataFrame) -> DataFrame:
    """Aggregate delivery reports by day, topic and ``error_kind``, which is null for successful deliveries.

    Errors are grouped together if they differ only in their numbers, or in the details after a colon.
    """
    error_kind = regexp_replace(
        regexp_replace("error_text", "(?s):.*", ""), "[0-9]+", "#"
    )
    report_date = clock.utc_date("reported_at").alias("report_date")
    return reports.groupBy(report_date, "topic", error_kind.alias("error_kind")).agg(
        count("*").alias("report_count"),
        count_distinct("msg_partition").alias("partition_count"),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
    )


def reconcile(
    submissions: DataFrame, messages: DataFrame, schema: RecordSchema
) -> DataFrame:
    """Return submitted ids whose count in the topic differs from the count expected after validation and deduplication.

    Ids that appear only in the topic belong to other producers and are excluded.
    """

    def tag_ids(df: DataFrame, kind: str) -> DataFrame:
        return df.select("transaction_id", lit(kind).alias("kind"))

    invalid_df = submissions.where(
        col("transaction_id").isNotNull() & ~is_valid(schema)
    )
    topic_df = transactions(
        messages, *OFFSET_KEY, fields=["transaction_id"], schema=schema
    ).distinct()
    tagged_df = (
        tag_ids(select_submissions_to_send(submissions, schema), "due")
        .union(tag_ids(invalid_df, "invalid"))
        .union(tag_ids(topic_df, "found"))
    )
    counts_df = tagged_df.groupBy("transaction_id").agg(
        bool_or(col("kind") != "found").alias("offered"),
        count_if(col("kind") == "due").alias("expected_count"),
        count_if(col("kind") == "found").alias("found_count"),
    )
    count_diff = col("found_count") - col("expected_count")
    mismatched_df = counts_df.where(col("offered") & (count_diff != 0)).drop("offered")
    return mismatched_df.withColumn(
        "finding", when(count_diff < 0, "missing").otherwise("surplus")
    )


def delivery_ack_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that the broker acknowledged but that cannot be read at the reported offset."""
    reports = load(spark, data_dir, "delivery_reports")
    messages = load(spark, data_dir, "topic_messages")
    return unconfirmed_acknowledgements(reports, messages)


def delivery_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of successful and failed deliveries by error kind, with the number of partitions affected."""
    return daily_outcomes(load(spark, data_dir, "delivery_reports"))


def inbox_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic against the inbox and return the ids with missing or surplus messages."""
    submissions = load(spark, data_dir, "producer_inbox")
    messages = load(spark, data_dir, "topic_messages")
    return reconcile(submissions, messages, RecordSchema.load())
