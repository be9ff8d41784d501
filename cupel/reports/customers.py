"""Customer reports: spend by currency, spend rankings and weekly cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    datediff,
    desc,
    least,
    lit,
    row_number,
    struct,
    trunc,
    weekday,
    when,
)

from cupel.functions import clock
from cupel.functions.amounts import clean_currency, is_finite, to_cents
from cupel.operators.running import sliced_running_totals
from cupel.schemas.tables import MAIN_CURRENCIES
from cupel.sources.scratch import truncate_lineage
from cupel.sources.table import load


def currency_breakdown(history: DataFrame) -> DataFrame:
    """Return each customer's spend per main currency and their most used one, ignoring case and padding in codes."""
    spending = _filter_valid_spending(history).withColumn(
        "code", clean_currency("currency")
    )
    filters = {code: col("code") == code for code in MAIN_CURRENCIES}
    counts = [
        struct((-count_if(cond)).alias("rows"), lit(code).alias("code"))
        for code, cond in filters.items()
    ]
    most_used = least(*counts)
    amounts = {
        code: when(cond, col("amount")).otherwise(0) for code, cond in filters.items()
    }
    return spending.groupBy("customer_id").agg(
        *(
            F.sum(amount).alias(f"{code.lower()}_spent")
            for code, amount in amounts.items()
        ),
        (F.count("*") - count_if(col("code").isin(*MAIN_CURRENCIES))).alias(
            "other_count"
        ),
        when(most_used["rows"] != 0, most_used["code"]).alias("main_currency"),
    )


def monthly_leaders(history: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` spenders per month and currency. Each task applies the limit before the shuffle."""
    month_start = trunc(clock.utc_date("event_timestamp"), "month").alias("month_start")
    totals = (
        _filter_valid_spending(history)
        .dropna(subset=["currency", "event_timestamp"])
        .groupBy(month_start, "currency", "customer_id")
        .agg(
            F.sum("amount").alias("total_spent"),
            F.count("transaction_id").alias("transaction_count"),
        )
    )
    rank_window = Window.partitionBy("month_start", "currency").orderBy(
        to_cents("total_spent").desc(), "customer_id"
    )
    rank = row_number().over(rank_window).alias("spend_rank")
    ranked = totals.select(
        "month_start",
        "currency",
        rank,
        "customer_id",
        "total_spent",
        "transaction_count",
    )
    return ranked.where(col("spend_rank") <= size)


def concentration(history: DataFrame) -> DataFrame:
    """Rank customers with positive total spend and add decile and cumulative share, without a single-partition sort."""
    totals = (
        _filter_valid_spending(history)
        .groupBy("customer_id")
        .agg(to_cents(F.sum("amount")).alias("total_spent"))
    )
    spenders = truncate_lineage(totals.where(col("total_spent") > 0))
    count, volume = spenders.agg(F.count("*"), F.sum("total_spent")).first()

    running_aggs = {
        "spend_rank": (F.sum, lit(1)),
        "spent_so_far": (F.sum, col("total_spent")),
    }
    ranked = sliced_running_totals(
        spenders, [], [desc("total_spent"), "customer_id"], running_aggs, count
    )
    # Force the last share to exactly 1: the volume was summed in a different order, so rounding may differ.
    share = when(col("spend_rank") == count, 1.0).otherwise(
        least(col("spent_so_far") / volume, lit(1.0))
    )
    return ranked.select(
        "customer_id",
        "total_spent",
        "spend_rank",
        (1 + clock.floor_div(10 * (col("spend_rank") - 1), count))
        .cast("int")
        .alias("decile"),
        share.alias("cumulative_share"),
    )


def cohort_retention(history: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first transaction."""
    day = clock.utc_date("event_timestamp")
    activity = history.where(
        col("customer_id").isNotNull()
        & clock.is_plausible_timestamp(col("event_timestamp"))
    )
    # The window partitions below, by customer and then by cohort, have at most one row per calendar week.
    active_weeks = activity.select(
        "customer_id", date_sub(day, weekday(day)).alias("week")
    ).distinct()
    cohorts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_count"))
        .withColumn(
            "cohort_size", F.max("active_count").over(Window.partitionBy("cohort_week"))
        )
    )
    retention = (col("active_count") / col("cohort_size")).alias("retention")
    return cohorts.select(
        "cohort_week", "week_no", "cohort_size", "active_count", retention
    )


def customer_currency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's spend by currency, unlike the gold total, which sums across currencies."""
    return currency_breakdown(load(spark, data_dir, "silver_history"))


def top_customers_per_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten spenders per month and currency."""
    return monthly_leaders(load(spark, data_dir, "silver_history"))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend to show how concentrated the volume is."""
    return concentration(load(spark, data_dir, "silver_history"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for weekly cohorts of new customers."""
    return cohort_retention(load(spark, data_dir, "silver_history"))


def _filter_valid_spending(history: DataFrame) -> DataFrame:
    return history.where(col("customer_id").isNotNull() & is_finite("amount"))
