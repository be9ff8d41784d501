"""Estimate distinct customers over any period from one HyperLogLog sketch per currency and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from cupel.functions import clock
from cupel.reports.currencies import PERIOD_COLUMNS, explode_periods
from cupel.sources.scratch import new_scratch_path, materialize
from cupel.sources.table import load

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14


def build_daily_sketches(history: DataFrame) -> DataFrame:
    """Return the exact row count and an HLL sketch of customer ids for each currency and day."""
    valid_df = history.dropna(subset=["customer_id", "currency", "event_timestamp"])
    return valid_df.groupBy(
        "currency", clock.utc_date("event_timestamp").alias("event_date")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("customer_id", _REGISTER_BITS).alias("customers"),
    )


def estimate_periods(sketches_df: DataFrame) -> DataFrame:
    """Roll daily sketches up to daily, monthly and all-time estimates. A day may have sketches from several loads."""
    by_period = sketches_df.select("*", explode_periods("event_date")).groupBy(
        "currency", *PERIOD_COLUMNS
    )
    return by_period.agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per currency by day, month and all time, from stored daily sketches."""
    sketches_df = build_daily_sketches(load(spark, data_dir, "silver_history"))
    return estimate_periods(
        materialize(sketches_df, new_scratch_path(spark, "customer-sketches"))
    )
