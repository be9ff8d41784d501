"""Customer gold in a base currency. Each transaction is converted at its daily rate before aggregation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, last, max_by, when

from cupel.functions import clock
from cupel.functions.amounts import is_finite
from cupel.gold import rebuild
from cupel.operators.skew import lookup_join
from cupel.settings import Settings
from cupel.sources.scratch import truncate_lineage, new_scratch_path
from cupel.sources.table import load

BASE_CURRENCY = "USD"
TABLE_NAME = "customer_spending_usd"

_RATE_JOIN_KEYS = ["currency", "rate_date"]


def with_usd_rate(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``usd_rate``: the latest valid rate on or before the event's UTC date, however old, or null if none exists.

    Rates are forward-filled over distinct dates only, then joined to the transactions on currency and date.
    """
    dated_df = silver.withColumn("rate_date", clock.utc_date("event_timestamp"))
    valid_rates = rates.where(is_finite("usd_rate") & (col("usd_rate") > 0))
    rates_and_event_dates = valid_rates.unionByName(
        dated_df.select(*_RATE_JOIN_KEYS).dropna(), allowMissingColumns=True
    )
    daily_rates = rates_and_event_dates.groupBy(*_RATE_JOIN_KEYS).agg(
        max_by("usd_rate", "rate_id").alias("usd_rate")
    )
    filled_rate = last("usd_rate", ignorenulls=True).over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    joined_df = lookup_join(
        dated_df,
        truncate_lineage(daily_rates.withColumn("usd_rate", filled_rate).dropna()),
        _RATE_JOIN_KEYS,
        "left",
    )
    rate = when(col("currency") == BASE_CURRENCY, 1.0).otherwise(col("usd_rate"))
    return joined_df.select(*silver.columns, rate.alias("usd_rate"))


def aggregate_spending_usd(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute total and average USD spending per customer. Rows without a rate or a finite amount are only counted."""
    amount_usd = when(is_finite("amount"), col("amount") * col("usd_rate"))
    by_customer = with_usd_rate(silver, rates).groupBy("customer_id")
    return by_customer.agg(
        F.sum(amount_usd).alias("total_spent_usd"),
        avg(amount_usd).alias("avg_value_usd"),
        count(amount_usd).alias("converted_count"),
        count_if(amount_usd.isNull()).alias("unconverted_count"),
    )


def gold_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold table of customer spending in USD, converted at each transaction date's rate."""
    settings = Settings.under(new_scratch_path(spark, "lake"))
    history = load(spark, data_dir, "silver_history")
    rates = load(spark, data_dir, "exchange_rates")
    rebuild.overwrite_gold_table(
        settings, TABLE_NAME, aggregate_spending_usd(history, rates)
    )
    return rebuild.table(settings, TABLE_NAME).read(spark)
