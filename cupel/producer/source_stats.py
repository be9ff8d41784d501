"""Source-system metrics: volume, invalid and duplicate records, and ingestion lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from cupel.functions import clock
from cupel.operators.percentiles import exact_percentiles
from cupel.producer.validation import is_valid
from cupel.schemas.record import RecordSchema
from cupel.sources.table import load

_LAG_PERCENTILES = {"median_lag_ms": 50, "p95_lag_ms": 95}


def daily_source_stats(submissions: DataFrame, schema: RecordSchema) -> DataFrame:
    """Compute total, invalid and duplicate counts and the exact median and p95 lag per day and source system."""
    keyed = submissions.withColumn(
        "source_day",
        struct(clock.utc_date("received_at").alias("received_date"), "source_system"),
    )
    counts = keyed.groupBy("source_day").agg(
        count("*").alias("offered_count"),
        count_if(~is_valid(schema)).alias("invalid_count"),
        count("transaction_id").alias("with_id"),
    )
    # Duplicates are rows with an id minus first occurrences, which avoids a join back to the submissions.
    first_seen_counts = (
        keyed.where(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            min_by("source_day", struct("received_at", "submission_id")).alias(
                "source_day"
            )
        )
        .groupBy("source_day")
        .agg(count("*").alias("first_count"))
    )
    lag_ms = when(
        col("timestamp_ms") >= 0, unix_millis("received_at") - col("timestamp_ms")
    )
    lag_percentiles = exact_percentiles(
        keyed.withColumn("lag", lag_ms), ["source_day"], "lag", _LAG_PERCENTILES
    )
    return (
        counts.join(first_seen_counts, "source_day", "left")
        .join(lag_percentiles, "source_day", "left")
        .select(
            "source_day.*",
            "offered_count",
            "invalid_count",
            (col("with_id") - zeroifnull("first_count")).alias("repeat_count"),
            "median_lag_ms",
            "p95_lag_ms",
        )
    )


def source_system_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, invalid and duplicate counts, and lag for each source system."""
    return daily_source_stats(
        load(spark, data_dir, "producer_inbox"), RecordSchema.load()
    )
