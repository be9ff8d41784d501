"""Data quality checks to run before relying on gold: column profiles, conflicting ids and implausible timestamps."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    unix_millis,
    when,
    zeroifnull,
)

from cupel.functions import clock
from cupel.functions.amounts import is_finite
from cupel.operators.offsets import distinct_counts
from cupel.schemas.tables import OFFSET_KEY, MAIN_CURRENCIES
from cupel.silver.decoding import transactions
from cupel.sources.table import load

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_EPOCH_SECONDS_RANGE = (1_000_000_000, 9_999_999_999)
_PAYLOAD_COLUMNS = ("customer_id", "amount", "currency", "timestamp_ms")


def profile(history: DataFrame) -> DataFrame:
    """Return the row count, null count, exact distinct count and suspect value count for each column."""
    suspect_conditions = {
        "transaction_id": ~col("transaction_id").rlike(_UUID_PATTERN),
        "customer_id": col("customer_id") < 1,
        "amount": ~(is_finite("amount") & (col("amount") > 0)),
        "currency": ~col("currency").isin(*MAIN_CURRENCIES),
        "timestamp_ms": col("timestamp_ms") < clock.YEAR_2000_MILLIS,
        "event_timestamp": ~clock.is_plausible_timestamp(col("event_timestamp")),
    }

    def profile_column(name: str) -> DataFrame:
        """Profile one column, scanning only that column and validating each distinct value once."""
        return (
            history.groupBy(name)
            .count()
            .agg(
                lit(name).alias("column_name"),
                _count_rows_where(lit(True)).alias("row_count"),
                _count_rows_where(col(name).isNull()).alias("null_count"),
                count(name).alias("distinct_count"),
                _count_rows_where(suspect_conditions[name]).alias("suspect_count"),
            )
        )

    return reduce(DataFrame.unionByName, map(profile_column, suspect_conditions))


def conflicting_ids(history: DataFrame) -> DataFrame:
    """Return the transaction ids that have more than one distinct payload, with the fields that differ."""

    def has_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    variants_df = (
        history.where(col("transaction_id").isNotNull())
        .groupBy("transaction_id", *_PAYLOAD_COLUMNS)
        .count()
    )
    id_stats_df = variants_df.groupBy("transaction_id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("variant_count"),
        concat_ws(
            ",", *(when(has_conflict(name), name) for name in _PAYLOAD_COLUMNS)
        ).alias("differing_fields"),
    )
    return id_stats_df.where(col("variant_count") > 1)


def classify_event_times(messages: DataFrame) -> DataFrame:
    """Count distinct messages per day, classified by how their event time compares with the message timestamp."""
    event_time = col("timestamp")
    message_time = unix_millis("msg_timestamp")

    def is_lag_within(micros: int) -> Column:
        return message_time - event_time <= micros // clock.MILLISECOND

    time_class = (
        when(event_time.between(*_EPOCH_SECONDS_RANGE), "seconds")
        .when(event_time < clock.YEAR_2000_MILLIS, "implausible")
        .when(event_time > message_time, "future")
        .when(is_lag_within(5 * clock.MINUTE), "on_time")
        .when(is_lag_within(clock.HOUR), "within_hour")
        .when(is_lag_within(clock.DAY), "within_day")
        .otherwise("older")
    )
    partial_counts_df = distinct_counts(
        transactions(messages, *OFFSET_KEY, "msg_timestamp", fields=["timestamp"]),
        [
            clock.utc_date("msg_timestamp").alias("message_date"),
            time_class.alias("time_class"),
        ],
        F.min(event_time).alias("least"),
        F.max(event_time).alias("greatest"),
    )
    return partial_counts_df.groupBy("message_date", "time_class").agg(
        F.sum("messages").alias("message_count"),
        F.min("least").alias("min_timestamp"),
        F.max("greatest").alias("max_timestamp"),
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, distinct and suspect value counts for every silver column."""
    return profile(load(spark, data_dir, "silver_history"))


def conflicting_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction ids for which deduplicating by id would lose information."""
    return conflicting_ids(load(spark, data_dir, "silver_history"))


def event_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of records that are on time, late, clock-skewed, or in seconds instead of milliseconds."""
    return classify_event_times(load(spark, data_dir, "topic_messages"))


def _count_rows_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("count"))))
