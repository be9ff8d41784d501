"""The silver stage: decode bronze into a typed table, incrementally and exactly once."""

from pyspark.sql import DataFrame, SparkSession

from cupel.bronze import ingest
from cupel.schemas.record import SPARK_TYPES
from cupel.settings import Settings
from cupel.silver.decoding import silver_rows
from cupel.sources.scratch import new_scratch_path
from cupel.sources.table import Table, Transform, input_table, untouched


def table(settings: Settings) -> Table:
    """Return the silver table, whose schema is the record's fields followed by ``event_timestamp``."""
    columns = [
        f"`{name}` {SPARK_TYPES[field_type]}"
        for name, field_type in settings.record_schema().kinds.items()
    ]
    return Table(
        settings.silver_table,
        ", ".join([*columns, "event_timestamp timestamp"]),
        settings.table_format,
    )


def run(spark: SparkSession, settings: Settings, tap: Transform = untouched) -> None:
    """Append one row per bronze row added since the checkpoint. Malformed messages yield nulls instead of failing."""
    schema = settings.record_schema()
    bronze_df = ingest.read_value_stream(spark, settings)
    table(settings).append_stream(
        tap(silver_rows(bronze_df, schema)), settings.silver_checkpoint
    )


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages into a silver table and return it. Each undecodable message yields an all-null row."""
    settings = Settings.under(
        new_scratch_path(spark, "lake"),
        bronze_table=input_table(data_dir, "topic_messages").path,
    )
    run(spark, settings)
    return table(settings).read(spark)
