"""Aggregate measures for the gold layer.

All measures derive from three additive totals, so a table can be rolled up from finer-grained groups or updated
incrementally with new rows. Rows are not filtered or deduplicated: null keys form their own group, currencies are not
converted, and NaN propagates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

TOTAL_COLUMNS = ("amount_sum", "amount_count", "id_count")
TOTALS_DDL = "amount_sum double, amount_count bigint, id_count bigint"


def totals(silver: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the sum and count of non-null amounts and the count of non-null transaction ids per group."""
    return silver.groupBy(*keys).agg(
        F.sum("amount").alias("amount_sum"),
        count("amount").alias("amount_count"),
        count("transaction_id").alias("id_count"),
    )


def add_up(partial_totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum partial totals by ``keys``."""
    return partial_totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def as_customer_spending(customer_totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the customer table from per-customer totals. The mean divides by ``amount_count``, not ``id_count``."""
    return customer_totals.select(
        "customer_id",
        *extra_cols,
        col("amount_sum").alias("total_spent"),
        col("id_count").alias("transaction_count"),
        try_divide("amount_sum", "amount_count").alias("avg_transaction_value"),
    )


def as_currency_stats(currency_totals: DataFrame) -> DataFrame:
    """Build the currency table from per-currency totals."""
    return currency_totals.select(
        "currency",
        col("amount_sum").alias("total_volume"),
        col("id_count").alias("total_count"),
    )


def customer_spending(silver: DataFrame) -> DataFrame:
    """Compute total spending, transaction count and mean transaction value per customer."""
    return as_customer_spending(totals(silver, "customer_id"))


def currency_stats(silver: DataFrame) -> DataFrame:
    """Compute volume and transaction count per currency, without normalizing currency codes."""
    return as_currency_stats(totals(silver, "currency"))
