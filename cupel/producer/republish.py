"""Republish transactions: retry failed deliveries, or replay all of silver to backfill an expired topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, current_timestamp, struct

from cupel.operators.skew import lookup_join
from cupel.producer.validation import (
    encode_record,
    find_invalid_rows,
    is_valid,
    record_columns,
)
from cupel.schemas.record import RecordSchema
from cupel.settings import Settings
from cupel.silver.decoding import decoded_messages, transactions
from cupel.sources import files
from cupel.sources.scratch import truncate_lineage, new_scratch_path
from cupel.sources.table import load

log = logging.getLogger(__name__)


def find_lost_ids(
    reports: DataFrame, messages: DataFrame, schema: RecordSchema
) -> DataFrame:
    """Return the ids that have only failed delivery reports and are not in the topic, with ``last_failed_at``."""
    status_df = reports.groupBy("transaction_id").agg(
        bool_and(col("error_text").isNotNull()).alias("always_failed"),
        F.max("reported_at").alias("last_failed_at"),
    )
    failed_df = truncate_lineage(status_df.where("always_failed").drop("always_failed"))
    topic_df = transactions(messages, fields=["transaction_id"], schema=schema)
    delivered_df = lookup_join(
        topic_df, failed_df, ["transaction_id"], "left_semi"
    ).distinct()
    return failed_df.join(delivered_df, "transaction_id", "left_anti")


def republish_lost(
    reports: DataFrame,
    messages: DataFrame,
    submissions: DataFrame,
    settings: Settings,
    label: str,
) -> int:
    """Republish the latest valid submission for each lost id, once per ``label``.

    Lost ids with no valid submission are quarantined in ``unrecoverable/<label>`` under the producer's folder.
    Returns the number of quarantined ids.
    """
    schema = settings.record_schema()
    lost_df = truncate_lineage(find_lost_ids(reports, messages, schema))
    payload_cols = [name for name in record_columns(schema) if name != "transaction_id"]
    candidates_df = lookup_join(
        submissions.where(is_valid(schema)), lost_df, ["transaction_id"]
    )
    latest_df = truncate_lineage(
        candidates_df.groupBy("transaction_id", "last_failed_at")
        .agg(
            F.max(struct("received_at", "submission_id", *payload_cols)).alias("latest")
        )
        .select("transaction_id", "last_failed_at", "latest.*")
    )
    _send(
        latest_df,
        settings,
        label,
        headers=["transaction_id", "submission_id", "last_failed_at"],
    )

    unrecoverable_df = lost_df.join(latest_df, "transaction_id", "left_anti")
    quarantined_count = _write_quarantine(
        unrecoverable_df, f"{settings.producer_folder}/unrecoverable/{label}"
    )
    log.info(
        "%s: %d lost ids have no valid record to send again", label, quarantined_count
    )
    return quarantined_count


def replay_history(history: DataFrame, settings: Settings, label: str) -> int:
    """Publish every valid silver row as a message, once per ``label``.

    Rows that fail schema validation are quarantined in ``incomplete/<label>`` under the producer's folder.
    Returns the number of quarantined rows.
    """
    schema = settings.record_schema()
    _send(history.where(is_valid(schema)), settings, label, headers=[])
    quarantined_count = _write_quarantine(
        find_invalid_rows(history, schema),
        f"{settings.producer_folder}/incomplete/{label}",
    )
    log.info("%s: %d incomplete rows were set aside", label, quarantined_count)
    return quarantined_count


def republish_failed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish transactions that failed delivery and never reached the topic, and return the new messages."""
    settings = Settings.under(new_scratch_path(spark, "republish"))
    inputs = [
        load(spark, data_dir, name)
        for name in ("delivery_reports", "topic_messages", "producer_inbox")
    ]
    republish_lost(*inputs, settings, label="republish")
    header_schema = (
        "transaction_id string, submission_id bigint, last_failed_at timestamp"
    )
    sent_df = settings.topic.read_with_headers(spark, header_schema)
    return sent_df.select(
        "transaction_id",
        "submission_id",
        "last_failed_at",
        F.hex("msg_value").alias("value_hex"),
    )


def silver_replay_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the silver history to the topic and return the messages with their decoded transaction ids."""
    settings = Settings.under(new_scratch_path(spark, "silver-replay"))
    replay_history(load(spark, data_dir, "silver_history"), settings, label="replay")
    sent_df = decoded_messages(
        settings.topic.read(spark), "topic", "msg_value", fields=["transaction_id"]
    )
    return sent_df.select(
        "topic", "transaction_id", F.hex("msg_value").alias("value_hex")
    )


def _send(
    records: DataFrame, settings: Settings, label: str, headers: list[str]
) -> None:
    value = encode_record(settings.record_schema(), settings.schema_id).alias(
        "msg_value"
    )
    settings.topic.send(
        label,
        records.select(value, current_timestamp().alias("msg_timestamp"), *headers),
    )


def _write_quarantine(df: DataFrame, path: str) -> int:
    files.write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()
