"""Repair stored silver data in a single pass without a shuffle. The repair is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from cupel.functions import clock
from cupel.functions.amounts import clean_currency, is_finite
from cupel.schemas.tables import HISTORY_SCHEMA
from cupel.sources.scratch import new_scratch_path, materialize_splits
from cupel.sources.table import load

# Ten-digit timestamps are epoch seconds. Read as milliseconds, they would fall in early 1970.
_EPOCH_SECONDS_RANGE = (1_000_000_000, 9_999_999_999)


def repair(history: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the repaired rows and the quarantined rows, the latter unchanged with their first failed check.

    Timestamps in seconds are converted to milliseconds, and currencies are trimmed and uppercased.
    """
    raw_timestamp = col("timestamp_ms")
    currency = clean_currency("currency")
    millis = when(
        raw_timestamp.between(*_EPOCH_SECONDS_RANGE), raw_timestamp * 1000
    ).otherwise(raw_timestamp)
    checks = {
        "transaction_id": col("transaction_id").isNotNull(),
        "customer_id": col("customer_id").isNotNull(),
        "amount": is_finite("amount"),
        "currency": currency != "",
        "timestamp_ms": millis.between(clock.YEAR_2000_MILLIS, clock.LAST_MILLIS),
    }
    reason = coalesce(
        *(when(~is_valid.eqNullSafe(True), name) for name, is_valid in checks.items())
    )
    is_repairable = col("reason").isNull()
    repaired_values = {
        "currency": currency,
        "timestamp_ms": millis,
        "event_timestamp": clock.from_millis(millis),
    }
    updates = {
        name: when(is_repairable, value).otherwise(col(name))
        for name, value in repaired_values.items()
    }
    return materialize_splits(
        history.withColumn("reason", reason).withColumns(updates),
        when(is_repairable, "repaired").otherwise("quarantine"),
        folder,
        repaired=HISTORY_SCHEMA.names,
        quarantine=[*HISTORY_SCHEMA.names, "reason"],
    )


def repaired_path(folder: str) -> str:
    """Return the path where ``repair`` writes the repaired rows, for use in the gold stage's settings."""
    return f"{folder}/table=repaired"


def silver_repair_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver history with timestamps and currencies normalized, excluding unrepairable rows."""
    repaired_df, _ = repair(
        load(spark, data_dir, "silver_history"), new_scratch_path(spark, "repair")
    )
    return repaired_df
