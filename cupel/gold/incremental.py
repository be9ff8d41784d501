"""Incremental gold updates that avoid rescanning silver, with a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from cupel.functions import clock
from cupel.gold import aggregates
from cupel.silver.decoding import decoded_messages, transactions
from cupel.sources.scratch import new_scratch_path
from cupel.sources.table import load
from cupel.sources.totals import TotalsTable
from cupel.sources.versioned import VersionedTable

_CUSTOMER_FIELDS = ["transaction_id", "customer_id", "amount"]
_DAILY_MEASURES = ("total_volume", "total_count", "history_count", "added_count")


def get_customer_table(path: str) -> TotalsTable:
    """Return the customer totals table. It stores the count of amounts because means cannot be merged without it."""
    schema = f"customer_id int, {aggregates.TOTALS_DDL}"
    return TotalsTable(path, schema, lambda df: aggregates.add_up(df, "customer_id"))


def merge_customers(target: TotalsTable, batch_id: str, silver: DataFrame) -> None:
    """Upsert a batch of silver rows into the customer totals. Idempotent per ``batch_id``."""
    target.merge(batch_id, aggregates.totals(silver, "customer_id"))


def build_change_feed(old_totals: DataFrame, new_silver: DataFrame) -> DataFrame:
    """Return before and after values for customers that ``new_silver`` inserts or whose count it changes."""
    combined_totals = old_totals.select(
        "customer_id", *aggregates.TOTAL_COLUMNS, lit(True).alias("is_old")
    ).unionByName(
        aggregates.totals(new_silver, "customer_id").withColumn("is_old", lit(False))
    )
    comparison_df = combined_totals.groupBy("customer_id").agg(
        when(bool_or("is_old"), "update").otherwise("insert").alias("change_type"),
        F.sum(when(col("is_old"), col("id_count"))).alias("old_count"),
        F.sum("id_count").alias("new_count"),
        F.sum(when(col("is_old"), col("amount_sum"))).alias("old_total"),
        F.sum("amount_sum").alias("new_total"),
    )
    return comparison_df.where(~col("old_count").eqNullSafe(col("new_count")))


def get_daily_table(path: str) -> VersionedTable:
    """Return the currency statistics table partitioned by event date, with separate history and message row counts."""
    measures_ddl = "total_volume double, total_count bigint, history_count bigint, added_count bigint"
    return VersionedTable(
        path, f"currency string, {measures_ddl}, event_date date", "event_date"
    )


def load_daily_history(
    target: VersionedTable, batch_id: str, history: DataFrame
) -> None:
    """Merge historical silver rows into the daily table. Idempotent per ``batch_id``."""
    _merge_daily_stats(
        target,
        batch_id,
        history.withColumnRenamed("timestamp_ms", "timestamp"),
        from_history=True,
    )


def restate_daily_stats(
    target: VersionedTable, batch_id: str, messages: DataFrame
) -> None:
    """Merge decodable messages, however late, rewriting only affected date partitions. Idempotent per ``batch_id``."""
    records = transactions(
        messages, fields=["transaction_id", "amount", "currency", "timestamp"]
    )
    _merge_daily_stats(target, batch_id, records, from_history=False)


def build_daily_report(daily_stats: DataFrame) -> DataFrame:
    """Return daily statistics with a ``restated`` flag for dates in the history that messages later changed."""
    is_restated = (F.sum("history_count") > 0) & (F.sum("added_count") > 0)
    flags = daily_stats.groupBy("event_date").agg(is_restated.alias("restated"))
    return daily_stats.join(flags, "event_date").drop("history_count")


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer gold from the history, then merge the topic's messages. The result matches a full recompute."""
    target = get_customer_table(new_scratch_path(spark, "incremental-gold"))
    merge_customers(target, "history", load(spark, data_dir, "silver_history"))
    merge_customers(
        target,
        "topic",
        decoded_messages(
            load(spark, data_dir, "topic_messages"), fields=_CUSTOMER_FIELDS
        ),
    )
    return aggregates.as_customer_spending(target.read(spark))


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer gold rows that the topic's messages insert or update."""
    old_totals = aggregates.totals(
        load(spark, data_dir, "silver_history"), "customer_id"
    )
    return build_change_feed(
        old_totals,
        decoded_messages(
            load(spark, data_dir, "topic_messages"), fields=_CUSTOMER_FIELDS
        ),
    )


def daily_volume_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currency statistics by event date, restating dates affected by new and late-arriving messages."""
    target = get_daily_table(new_scratch_path(spark, "daily-volume"))
    load_daily_history(target, "history", load(spark, data_dir, "silver_history"))
    restate_daily_stats(target, "topic", load(spark, data_dir, "topic_messages"))
    return build_daily_report(target.read(spark))


def _merge_daily_stats(
    target: VersionedTable, batch_id: str, records: DataFrame, from_history: bool
) -> None:
    dated_df = records.withColumn(
        "event_date", clock.utc_date(clock.from_millis(col("timestamp")))
    )
    changes = (
        dated_df.where(col("event_date").isNotNull())
        .groupBy("event_date", "currency")
        .agg(
            F.sum("amount").alias("total_volume"),
            count("transaction_id").alias("total_count"),
            count_if(lit(from_history)).alias("history_count"),
            count_if(lit(not from_history)).alias("added_count"),
        )
    )
    sums = [F.sum(name).alias(name) for name in _DAILY_MEASURES]
    target.merge(
        batch_id, changes, lambda df: df.groupBy("event_date", "currency").agg(*sums)
    )
