"""Fault injection drill: fail each gold overwrite once to show that readers see the old table until a retry succeeds."""

import logging
from functools import reduce

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error

from cupel.gold import rebuild
from cupel.settings import Settings
from cupel.silver.decoding import as_silver, silver_rows
from cupel.sources.scratch import new_scratch_path, materialize
from cupel.sources.table import load

log = logging.getLogger(__name__)

_FAILURE_MESSAGE = "stopped with a gold table half written"

# Maps each table to its key, total amount and transaction count columns.
_COLUMNS = {
    rebuild.CUSTOMER_TABLE_NAME: ("customer_id", "total_spent", "transaction_count"),
    rebuild.CURRENCY_TABLE_NAME: ("currency", "total_volume", "total_count"),
}


def run_drill(spark: SparkSession, settings: Settings) -> DataFrame:
    """Rebuild the existing gold tables, failing each once. Return snapshots after each failure and after the retry."""
    snapshots = []
    for table_name in rebuild.TABLE_NAMES:
        _inject_write_failure(spark, settings, table_name)
        snapshots.append(_snapshot_gold_table(spark, settings, table_name, "failed"))
    rebuild.run(spark, settings)
    snapshots += [
        _snapshot_gold_table(spark, settings, table_name, "retried")
        for table_name in rebuild.TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, snapshots)


def gold_failed_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both gold tables as readers see them after a failed overwrite and after the retry."""
    settings = Settings.under(new_scratch_path(spark, "lake"))
    as_silver(load(spark, data_dir, "silver_history")).write.parquet(
        settings.silver_table
    )
    rebuild.run(spark, settings)
    silver_rows(load(spark, data_dir, "topic_messages")).write.parquet(
        settings.silver_table, mode="append"
    )
    return run_drill(spark, settings)


def _inject_write_failure(
    spark: SparkSession, settings: Settings, table_name: str
) -> None:
    """Run the gold stage, adding a task to the write of ``table_name`` that fails while the other tasks write rows."""

    def add_failing_task(df: DataFrame) -> DataFrame:
        failing_df = (
            spark.range(1, numPartitions=1)
            .where(raise_error(_FAILURE_MESSAGE).isNull())
            .drop("id")
        )
        return (
            df.unionByName(failing_df, allowMissingColumns=True)
            if _COLUMNS[table_name][0] in df.columns
            else df
        )

    try:
        rebuild.run(spark, settings, tap=add_failing_task)
    except SparkRuntimeException as error:
        if _FAILURE_MESSAGE not in str(error):
            raise
        log.warning(
            "the overwrite of %s failed as planned: %s", table_name, _FAILURE_MESSAGE
        )
    else:
        raise RuntimeError(f"the drill did not interrupt the overwrite of {table_name}")


def _snapshot_gold_table(
    spark: SparkSession, settings: Settings, table_name: str, phase: str
) -> DataFrame:
    key_col, amount_col, count_col = _COLUMNS[table_name]
    gold_df = rebuild.table(settings, table_name).read(spark)
    labels = lit(phase).alias("moment"), lit(table_name).alias("table_name")
    totals = col(amount_col).alias("total_amount"), col(count_col).alias(
        "transaction_count"
    )
    snapshot_df = gold_df.select(
        *labels, col(key_col).cast("string").alias("group_key"), *totals
    )
    return materialize(snapshot_df, new_scratch_path(spark, "reading"))
