"""Incrementally aggregate spending per customer and currency. Messages may arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cupel.silver.decoding import transactions
from cupel.sources.replay import backfill
from cupel.sources.streams import for_each_batch
from cupel.sources.table import load
from cupel.sources.totals import TotalsTable

_TOTALS_SCHEMA = "customer_id int, currency string, total_spent double, transaction_count bigint, last_message_at timestamp"


def track_spending(messages: DataFrame, folder: str) -> DataFrame:
    """Maintain total spending, transaction count and average transaction value per customer and currency.

    Each batch's totals are upserted exactly once into ``spending`` in ``folder``, which is the job's only state.
    Returns the current totals.
    """
    spending_table = TotalsTable(f"{folder}/spending", _TOTALS_SCHEMA, _merge_totals)
    updates = transactions(
        messages, "msg_timestamp", fields=["customer_id", "currency", "amount"]
    ).select(
        "customer_id",
        "currency",
        col("amount").alias("total_spent"),
        lit(1).alias("transaction_count"),
        col("msg_timestamp").alias("last_message_at"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spending_table.merge(str(batch_id), batch_df)

    for_each_batch(updates, folder, process_batch)
    return spending_table.read(messages.sparkSession).select(
        "customer_id",
        "currency",
        "total_spent",
        "transaction_count",
        (col("total_spent") / col("transaction_count")).alias("avg_transaction_value"),
        "last_message_at",
    )


def stream_customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the table of spending per customer and currency, across batches and restarts."""
    messages = load(spark, data_dir, "topic_messages").select(
        "msg_value", "msg_timestamp"
    )
    return backfill(track_spending, (messages, "msg_timestamp"))


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id", "currency").agg(
        F.sum("total_spent").alias("total_spent"),
        F.sum("transaction_count").alias("transaction_count"),
        F.max("last_message_at").alias("last_message_at"),
    )
