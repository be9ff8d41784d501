"""The producer: validate new inbox submissions, deduplicate them by transaction id, and publish them to the topic."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, when

from cupel.operators.ttl_batches import BatchTtlDeduplicator
from cupel.producer.dedup import TRANSACTION_DEDUP_RULE
from cupel.producer.validation import encode_record, find_invalid_rows, is_valid
from cupel.schemas.record import RecordSchema
from cupel.schemas.tables import SUBMISSION_SCHEMA
from cupel.settings import Settings
from cupel.sources import files
from cupel.sources.batches import BatchTable
from cupel.sources.scratch import new_scratch_path
from cupel.sources.streams import for_each_batch, query_id
from cupel.sources.table import Table, input_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishCounts:
    """Record counts by outcome for one run. They sum to the number of records submitted."""

    sent: int = 0
    blocked: int = 0
    invalid: int = 0
    late: int = 0


def inbox(settings: Settings) -> Table:
    """Return the landing table where source systems write their submissions."""
    return Table(settings.inbox_table, SUBMISSION_SCHEMA)


def get_deduplicator(settings: Settings) -> BatchTtlDeduplicator:
    """Return the producer's deduplicator, which stores accepted submissions, late submissions and unexpired ids."""
    return BatchTtlDeduplicator(
        TRANSACTION_DEDUP_RULE, settings.producer_folder, SUBMISSION_SCHEMA
    )


def invalid_table(settings: Settings) -> BatchTable:
    """Return the quarantine table, which stores invalid submissions in full with their violations."""
    schema = f"{SUBMISSION_SCHEMA.toDDL()}, violations array<struct<field_name: string, problem: string>>"
    return BatchTable(f"{settings.producer_folder}/invalid", schema)


def run(spark: SparkSession, settings: Settings) -> PublishCounts:
    """Publish the inbox files that are new since the last run.

    Sent ids persist across runs. A run commits only after its messages are written to the topic, so a failed send
    is retried, not lost. All new files are processed in one batch, because file order may not match time order.
    """
    schema = settings.record_schema()
    totals = Counter()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.update(_publish_batch(batch_df, batch_id, settings, schema))

    if not settings.kafka_servers:
        files.make_folder(spark, settings.topic_folder)
    for_each_batch(
        inbox(settings).read_stream(spark), settings.producer_folder, process_batch
    )
    counts = PublishCounts(**totals)
    log.info("published to %s: %s", settings.topic_name, counts)
    return counts


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the inbox and return the published messages with their submission ids."""
    settings = Settings.under(
        new_scratch_path(spark, "publish"),
        inbox_table=input_table(data_dir, "producer_inbox").path,
    )
    run(spark, settings)
    messages = settings.topic.read_with_headers(spark, "submission_id bigint")
    return messages.select(
        "submission_id", "topic", F.hex("msg_value").alias("value_hex")
    )


def _publish_batch(
    batch_df: DataFrame, batch_id: int, settings: Settings, schema: RecordSchema
) -> dict[str, int]:
    is_valid_row = is_valid(schema)
    micros = when(is_valid_row, unix_micros("received_at"))
    total_count, valid_count, *time_range = batch_df.agg(
        count("*"), count_if(is_valid_row), F.min(micros), F.max(micros)
    ).first()
    invalid_table(settings).write(batch_id, find_invalid_rows(batch_df, schema))

    accepted_df = get_deduplicator(settings).accept(
        batch_id, batch_df.where(is_valid_row), tuple(time_range)
    )
    messages = accepted_df.select(
        encode_record(schema, settings.schema_id).alias("msg_value"),
        col("received_at").alias("msg_timestamp"),
        "submission_id",
    )
    settings.topic.send(f"publish-{query_id(batch_df)}-{batch_id}", messages)
    sent_count = accepted_df.count()
    late_count = get_deduplicator(settings).late_count(batch_df.sparkSession, batch_id)
    return {
        "sent": sent_count,
        "blocked": valid_count - sent_count - late_count,
        "invalid": total_count - valid_count,
        "late": late_count,
    }
