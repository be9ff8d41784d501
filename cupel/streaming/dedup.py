"""Streaming deduplication upstream and downstream of the topic. Expects batches to arrive in time order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cupel.functions import clock
from cupel.functions.avro_decode import DECODED
from cupel.operators.ttl import TtlRule
from cupel.operators.ttl_batches import BatchTtlDeduplicator
from cupel.producer.dedup import TRANSACTION_DEDUP_RULE
from cupel.schemas.tables import OFFSET_KEY
from cupel.silver.decoding import decoded_messages
from cupel.sources.batches import BatchTable
from cupel.sources.replay import backfill
from cupel.sources.scratch import cached
from cupel.sources.streams import for_each_batch
from cupel.sources.table import load

MESSAGE_DEDUP_RULE = TtlRule(
    key="transaction_id", time="msg_timestamp", tie_break=OFFSET_KEY
)


def block_repeated_submissions(submissions: DataFrame, folder: str) -> DataFrame:
    """Append each submission exactly once, unless its id was accepted in the preceding hour. Return all accepted rows."""
    deduplicator = BatchTtlDeduplicator(
        TRANSACTION_DEDUP_RULE, folder, submissions.schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicator.accept(
            batch_id, batch_df, clock.get_time_range(batch_df, "received_at")
        )

    for_each_batch(submissions, folder, process_batch)
    return deduplicator.accepted.read(submissions.sparkSession)


def quarantine_table(folder: str) -> BatchTable:
    """Return the table of undecodable messages quarantined by ``refine_without_repeats``, with their raw payloads."""
    schema = "topic string, msg_partition int, msg_offset bigint, msg_timestamp timestamp, msg_value binary"
    return BatchTable(f"{folder}/quarantine", schema)


def refine_without_repeats(messages: DataFrame, folder: str) -> DataFrame:
    """Decode messages into a silver table, deduplicated by transaction id with a one-hour TTL, and return its rows."""
    undecodable_value = when(~col(DECODED), col("msg_value"))
    decoded = decoded_messages(
        messages, *OFFSET_KEY, "msg_timestamp", "msg_value"
    ).withColumn("msg_value", undecodable_value)
    deduplicator = BatchTtlDeduplicator(
        MESSAGE_DEDUP_RULE, folder, _records(decoded).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            undecodable_messages = batch_df.where(~col(DECODED)).select(
                *OFFSET_KEY, "msg_timestamp", "msg_value"
            )
            quarantine_table(folder).write(batch_id, undecodable_messages)
            deduplicator.accept(
                batch_id,
                _records(batch_df),
                clock.get_time_range(batch_df, "msg_timestamp"),
            )

    for_each_batch(decoded, folder, process_batch)
    return deduplicator.accepted.read(messages.sparkSession).drop("msg_timestamp")


def ttl_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the submissions accepted by streaming deduplication, across batches and restarts."""
    return backfill(
        block_repeated_submissions,
        (load(spark, data_dir, "producer_inbox"), "received_at"),
    )


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the deduplicated silver table from the topic, across batches and restarts."""
    return backfill(
        refine_without_repeats,
        (load(spark, data_dir, "topic_messages"), "msg_timestamp"),
    )


def _records(decoded: DataFrame) -> DataFrame:
    return decoded.where(DECODED).drop(DECODED, "msg_value")
