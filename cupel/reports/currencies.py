"""Currency volume over time. Currency codes are matched exactly, and amounts are never summed across currencies."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    trunc,
    unix_date,
)

from cupel.functions import clock
from cupel.functions.amounts import is_finite
from cupel.gold import aggregates
from cupel.sources.table import load

PERIOD_COLUMNS = ("grain", "period_start")


def explode_periods(date_col: str) -> Column:
    """Explode a date into three (grain, period_start) rows: day, month, and all time with a null start."""
    starts = _period_starts(date_col)
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return inline(array(*periods))


def rollup(history: DataFrame) -> DataFrame:
    """Aggregate volume, transaction count and exact distinct customers per currency by day, month and all time.

    Each grain's per-customer totals are rolled up from the previous grain, so the input is scanned and shuffled once.
    Grouping by customer also spreads a skewed currency across all tasks.
    """
    dated = history.where(col("event_timestamp").isNotNull())
    day = clock.utc_date("event_timestamp").alias("period_start")
    per_customer = aggregates.totals(dated, "currency", "customer_id", day)
    levels = []
    for grain, start in _period_starts("period_start").items():
        if grain != "day":
            per_customer = aggregates.add_up(
                per_customer, "currency", "customer_id", start.alias("period_start")
            )
        levels.append(per_customer.withColumn("grain", lit(grain)))
    by_period = reduce(DataFrame.unionByName, levels).groupBy(
        "currency", *PERIOD_COLUMNS
    )
    return by_period.agg(
        F.sum("amount_sum").alias("total_volume"),
        F.sum("id_count").alias("total_count"),
        count("customer_id").alias("customer_count"),
    )


def trend(history: DataFrame) -> DataFrame:
    """Sum finite amounts per currency and day, with a seven-day moving average, running total and prior-week value."""
    daily_volume = (
        history.dropna(subset=["currency", "event_timestamp"])
        .where(is_finite("amount"))
        .groupBy("currency", clock.utc_date("event_timestamp").alias("event_date"))
        .agg(F.sum("amount").alias("day_volume"))
    )
    # Each window partition has at most one row per calendar day. Range frames are measured in days, not rows.
    date_window = Window.partitionBy("currency").orderBy(unix_date("event_date"))

    def sum_volume(start_offset: int, end_offset: int) -> Column:
        return F.sum("day_volume").over(
            date_window.rangeBetween(start_offset, end_offset)
        )

    return daily_volume.withColumns(
        {
            "week_average": sum_volume(-6, 0) / 7,
            "running_volume": sum_volume(Window.unboundedPreceding, 0),
            "prior_week_volume": sum_volume(-7, -7),
        }
    )


def currency_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, monthly and all-time currency statistics in one table."""
    return rollup(load(spark, data_dir, "silver_history"))


def currency_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each currency's daily volume with its moving average, running total and volume seven days earlier."""
    return trend(load(spark, data_dir, "silver_history"))


def _period_starts(date_col: str) -> dict[str, Column]:
    """Map each grain, from finest to coarsest, to the start of the period containing the date."""
    return {
        "day": col(date_col),
        "month": trunc(date_col, "month"),
        "all": lit(None).cast("date"),
    }
