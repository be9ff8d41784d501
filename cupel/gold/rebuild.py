"""The gold stage: recompute both tables from all of silver and overwrite them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from cupel.gold import aggregates
from cupel.session import PORTABLE_TIMESTAMPS, scoped_conf
from cupel.settings import Settings
from cupel.silver import refine
from cupel.sources.scratch import truncate_lineage, new_scratch_path
from cupel.sources.table import Table, Transform, input_table, untouched

# Table names exposed to downstream consumers.
CUSTOMER_TABLE_NAME = "customer_spending_summary"
CURRENCY_TABLE_NAME = "currency_stats"
TABLE_NAMES = (CUSTOMER_TABLE_NAME, CURRENCY_TABLE_NAME)

# The Delta protocol versions that older external SQL engines support, and the features that they cannot read.
BASE_PROTOCOL = {"minReaderVersion": 1, "minWriterVersion": 2}
DISABLED_DELTA_FEATURES = {
    "delta.columnMapping.mode": "none",
    "delta.enableDeletionVectors": "false",
}
DELTA_PROPERTIES = {
    **{f"delta.{name}": str(version) for name, version in BASE_PROTOCOL.items()},
    **DISABLED_DELTA_FEATURES,
}


def table(settings: Settings, name: str) -> Table:
    """Return the named gold table. Its schema comes from the most recent write."""
    return Table(f"{settings.gold_folder}/{name}", format=settings.table_format)


def overwrite_gold_table(settings: Settings, name: str, df: DataFrame) -> None:
    """Overwrite a gold table's data and schema in a format that external engines can read."""
    with scoped_conf(df.sparkSession, PORTABLE_TIMESTAMPS):
        table(settings, name).overwrite(
            df, DELTA_PROPERTIES if settings.table_format == "delta" else None
        )


def run(spark: SparkSession, settings: Settings, tap: Transform = untouched) -> None:
    """Rebuild both tables from one scan of silver, so that they count the same transactions."""
    partial_totals = truncate_lineage(
        aggregates.totals(refine.table(settings).read(spark), "customer_id", "currency")
    )
    overwrite_gold_table(
        settings,
        CUSTOMER_TABLE_NAME,
        tap(
            aggregates.as_customer_spending(
                aggregates.add_up(partial_totals, "customer_id")
            )
        ),
    )
    overwrite_gold_table(
        settings,
        CURRENCY_TABLE_NAME,
        tap(
            aggregates.as_currency_stats(aggregates.add_up(partial_totals, "currency"))
        ),
    )


def aggregate_customer_activity(silver: DataFrame) -> DataFrame:
    """Aggregate to the newer customer schema, which drops the mean and adds currency count and first/last event time."""
    return silver.groupBy("customer_id").agg(
        F.sum("amount").alias("total_spent"),
        count("transaction_id").alias("transaction_count"),
        count_distinct("currency").alias("currency_count"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )


def create_lake_from_history(spark: SparkSession, data_dir: str) -> Settings:
    """Create a scratch lake with the input history as silver, build gold from it and return the lake's settings."""
    settings = Settings.under(
        new_scratch_path(spark, "lake"),
        silver_table=input_table(data_dir, "silver_history").path,
    )
    run(spark, settings)
    return settings


def gold_customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold table of total spending, transaction count and average spending per customer."""
    return table(create_lake_from_history(spark, data_dir), CUSTOMER_TABLE_NAME).read(
        spark
    )


def gold_currency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold table of volume and transaction count per currency."""
    return table(create_lake_from_history(spark, data_dir), CURRENCY_TABLE_NAME).read(
        spark
    )


def gold_schema_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the customer gold table in place with its newer schema and return the result."""
    settings = create_lake_from_history(spark, data_dir)
    overwrite_gold_table(
        settings,
        CUSTOMER_TABLE_NAME,
        aggregate_customer_activity(refine.table(settings).read(spark)),
    )
    return table(settings, CUSTOMER_TABLE_NAME).read(spark)
