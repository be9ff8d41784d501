"""Bronze stage: ingest the topic into an append-only table, incrementally and exactly once."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cupel.schemas.tables import OFFSET_KEY, MESSAGE_SCHEMA
from cupel.settings import Settings
from cupel.sources.scratch import new_scratch_path
from cupel.sources.table import Table, Transform, input_table, untouched


class MissingValueColumnError(ValueError):
    """Raised when the configured bronze table has no message value column."""


def table(settings: Settings) -> Table:
    """Return the bronze table."""
    return Table(settings.bronze_table, MESSAGE_SCHEMA, settings.table_format)


def resolve_value_column(spark: SparkSession, settings: Settings) -> str:
    """Return the name of bronze's message value column: the lake's ``msg_value`` or the source's ``value``.

    Inspects the stored schema, because an explicit schema would read a missing column as nulls. Raises
    ``MissingValueColumnError`` if neither exists as a binary column.
    """
    try:
        stored_types = dict(
            Table(settings.bronze_table, format=settings.table_format)
            .read(spark)
            .dtypes
        )
    except AnalysisException:
        if table(settings).read(spark).inputFiles():
            raise
        return "msg_value"
    for name in ("msg_value", "value"):
        if stored_types.get(name) == "binary":
            return name
    raise MissingValueColumnError(
        f"{settings.bronze_table} has no binary column msg_value or value, only {stored_types}"
    )


def read_value_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read bronze as a stream of ``msg_value``, regardless of which job wrote the table."""
    value_col = resolve_value_column(spark, settings)
    bronze = Table(settings.bronze_table, f"{value_col} binary", settings.table_format)
    return bronze.read_stream(spark, settings.max_files_per_batch).select(
        col(value_col).alias("msg_value")
    )


def run(spark: SparkSession, settings: Settings, tap: Transform = untouched) -> None:
    """Append messages that arrived since the last checkpoint, without parsing, filtering or shuffling."""
    messages = settings.topic.read_stream(spark, settings.max_files_per_batch)
    table(settings).append_stream(tap(messages), settings.bronze_checkpoint)


def create_scratch_lake(spark: SparkSession, data_dir: str) -> Settings:
    """Return settings for a new scratch lake that uses the input messages table as its topic."""
    return Settings.under(
        new_scratch_path(spark, "lake"),
        topic_folder=input_table(data_dir, "topic_messages").path,
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic twice and return the bronze table. The second run is a no-op."""
    settings = create_scratch_lake(spark, data_dir)
    run(spark, settings)
    run(spark, settings)
    hex_cols = [
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    ]
    return (
        table(settings)
        .read(spark)
        .select(*hex_cols, *OFFSET_KEY, "msg_timestamp", "timestamp_type")
    )
