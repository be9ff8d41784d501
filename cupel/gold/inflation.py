"""Measure how much duplicate transactions in silver inflate the gold totals, which are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from cupel.sources.table import load

# Deduplication keeps the first row per id when ordered by these columns, ascending with nulls last.
_DEDUP_ORDER_COLUMNS = ("timestamp_ms", "customer_id", "amount", "currency")


def deduplicate_by_id(history: DataFrame) -> DataFrame:
    """Return the amount and currency of the first row per transaction id. Rows with a null id are dropped."""
    sort_key = struct(
        *(
            expr
            for name in _DEDUP_ORDER_COLUMNS
            for expr in (isnull(name).alias(f"no_{name}"), col(name))
        )
    )
    by_id = history.where(col("transaction_id").isNotNull()).groupBy("transaction_id")
    return by_id.agg(F.min(sort_key).alias("first")).select(
        "first.amount", "first.currency"
    )


def duplicate_inflation(history: DataFrame) -> DataFrame:
    """Return each currency's volume and count before and after deduplication, plus the duplicate count.

    Rows with a null id are never treated as duplicates, so their amounts are included in both volumes.
    """
    unique_amount = when(isnull("transaction_id"), col("amount")).alias("unique_amount")
    all_rows_df = history.select("currency", "transaction_id", "amount", unique_amount)
    deduplicated_df = deduplicate_by_id(history).select(
        "currency", col("amount").alias("unique_amount"), lit(1).alias("first")
    )
    by_currency = all_rows_df.unionByName(
        deduplicated_df, allowMissingColumns=True
    ).groupBy("currency")
    return by_currency.agg(
        F.sum("amount").alias("total_volume"),
        count("transaction_id").alias("total_count"),
        F.sum("unique_amount").alias("unique_volume"),
        count("first").alias("unique_count"),
        (count("transaction_id") - count("first")).alias("duplicate_count"),
    )


def gold_duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the gold currency totals with their deduplicated equivalents."""
    return duplicate_inflation(load(spark, data_dir, "silver_history"))
