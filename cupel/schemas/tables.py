"""Explicit schemas for the lake's input tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns that locate a message in the broker. Rows with the same offset key are duplicates of one message.
PARTITION_KEY = ("topic", "msg_partition")
OFFSET_KEY = (*PARTITION_KEY, "msg_offset")

# The currencies that the source systems are expected to send.
MAIN_CURRENCIES = ("USD", "EUR", "TRY")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGE_SCHEMA = _build_schema(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_timestamp=TimestampType(),
    timestamp_type=IntegerType(),
)

HISTORY_SCHEMA = _build_schema(
    transaction_id=StringType(),
    customer_id=IntegerType(),
    amount=DoubleType(),
    currency=StringType(),
    timestamp_ms=LongType(),
    event_timestamp=TimestampType(),
)

SUBMISSION_SCHEMA = _build_schema(
    submission_id=LongType(),
    received_at=TimestampType(),
    transaction_id=StringType(),
    customer_id=LongType(),
    amount=DoubleType(),
    currency=StringType(),
    timestamp_ms=LongType(),
    source_system=StringType(),
)

CACHED_ID_SCHEMA = _build_schema(
    transaction_id=StringType(), expires_at=TimestampType()
)

DELIVERY_REPORT_SCHEMA = _build_schema(
    transaction_id=StringType(),
    reported_at=TimestampType(),
    topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    error_text=StringType(),
)

OFFSET_RANGE_SCHEMA = _build_schema(
    range_id=LongType(),
    run_at=TimestampType(),
    topic=StringType(),
    msg_partition=IntegerType(),
    from_offset=LongType(),
    until_offset=LongType(),
    committed_at=TimestampType(),
)

SOURCE_LINE_SCHEMA = _build_schema(
    line_id=LongType(), received_at=TimestampType(), line_text=StringType()
)

REGISTRY_ENTRY_SCHEMA = _build_schema(
    schema_id=LongType(),
    subject=StringType(),
    schema_version=IntegerType(),
    schema_text=StringType(),
    registered_at=TimestampType(),
)

REVIEW_SCHEMA = _build_schema(
    review_id=LongType(),
    transaction_id=StringType(),
    reviewed_at=TimestampType(),
    verdict=StringType(),
)

ERASURE_REQUEST_SCHEMA = _build_schema(
    request_id=LongType(), customer_id=LongType(), requested_at=TimestampType()
)

EXCHANGE_RATE_SCHEMA = _build_schema(
    rate_id=LongType(),
    currency=StringType(),
    rate_date=DateType(),
    usd_rate=DoubleType(),
)

INPUT_TABLES = {
    "topic_messages": MESSAGE_SCHEMA,
    "silver_history": HISTORY_SCHEMA,
    "producer_inbox": SUBMISSION_SCHEMA,
    "cached_ids": CACHED_ID_SCHEMA,
    "delivery_reports": DELIVERY_REPORT_SCHEMA,
    "checkpoint_ranges": OFFSET_RANGE_SCHEMA,
    "source_lines": SOURCE_LINE_SCHEMA,
    "schema_versions": REGISTRY_ENTRY_SCHEMA,
    "review_labels": REVIEW_SCHEMA,
    "erasure_requests": ERASURE_REQUEST_SCHEMA,
    "exchange_rates": EXCHANGE_RATE_SCHEMA,
}
