"""Control totals: compute metrics from each layer's stored rows to verify that no rows were lost or added."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from cupel.bronze import ingest
from cupel.functions import clock
from cupel.gold import rebuild
from cupel.plans.stages import run_stages
from cupel.settings import Settings
from cupel.silver import refine
from cupel.sources.scratch import truncate_lineage, new_scratch_path
from cupel.sources.table import load

# Scheduled time of the daily run (UTC).
DAILY_RUN_AT = 17 * clock.HOUR

# Maps each control total to the layers across which it must match.
_RECONCILIATION_RULES = {
    "row_count": ("topic", "bronze", "silver"),
    "transaction_count": ("silver", "gold_customer", "gold_currency"),
}

_RUN_LOG_SCHEMA = (
    "run_no int, bronze_added bigint, silver_added bigint, silver_rows bigint, "
    "customer_rows bigint, currency_rows bigint, gold_transactions bigint"
)


class ReconciliationError(RuntimeError):
    """Raised when control totals do not match."""


def compute_control_totals(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return row, null key and transaction counts, with one row each for bronze, silver and both gold tables."""
    customer_df, currency_df = (
        rebuild.table(settings, name).read(spark) for name in rebuild.TABLE_NAMES
    )
    layer_totals = [
        _compute_layer_totals(
            "bronze", ingest.table(settings).read(spark), "msg_value"
        ),
        _compute_layer_totals(
            "silver",
            refine.table(settings).read(spark),
            "transaction_id",
            count("transaction_id"),
        ),
        _compute_layer_totals(
            "gold_customer",
            customer_df,
            "customer_id",
            zeroifnull(F.sum("transaction_count")),
        ),
        _compute_layer_totals(
            "gold_currency", currency_df, "currency", zeroifnull(F.sum("total_count"))
        ),
    ]
    return reduce(DataFrame.unionByName, layer_totals)


def reconcile(
    spark: SparkSession, settings: Settings, with_topic: bool = True
) -> DataFrame:
    """Return the control totals of all layers, or raise ``ReconciliationError`` on a mismatch.

    Pass ``with_topic=False`` once the topic's oldest messages have expired, or while it is being written to.
    """
    totals_df = compute_control_totals(spark, settings)
    if with_topic:
        totals_df = _compute_layer_totals(
            "topic", settings.topic.read(spark), "msg_value"
        ).unionByName(totals_df)
    totals_df = truncate_lineage(totals_df)
    layer_totals = _collect_by_layer(totals_df)
    for metric, layers in _RECONCILIATION_RULES.items():
        values = {
            layer: layer_totals[layer][metric]
            for layer in layers
            if layer in layer_totals
        }
        if len(set(values.values())) > 1:
            raise ReconciliationError(f"{metric} differs between layers: {values}")
    return totals_df


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return the topic, bronze, silver and gold control totals. Raises on a mismatch."""
    settings = ingest.create_scratch_lake(spark, data_dir)
    run_stages(spark, settings)
    return reconcile(spark, settings)


def medallion_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for three incremental runs: data before the last 17:00 cutoff, no new data, then the rest."""
    messages = load(spark, data_dir, "topic_messages")
    max_micros = clock.get_max_epoch_micros(messages, "msg_timestamp") or 0
    before_cutoff = col("msg_timestamp") < clock.from_micros(
        max_micros - (max_micros - DAILY_RUN_AT) % clock.DAY
    )
    settings = Settings.under(new_scratch_path(spark, "lake"))

    runs, bronze_before, silver_before = [], 0, 0
    for run_no, batch_df in enumerate(
        [messages.where(before_cutoff), None, messages.where(~before_cutoff)], start=1
    ):
        if batch_df is not None:
            batch_df.write.parquet(settings.topic_folder, mode="append")
        run_stages(spark, settings)
        layer_totals = _collect_by_layer(
            compute_control_totals(spark, settings).drop("null_count")
        )
        bronze_count = layer_totals["bronze"].row_count
        silver_count = layer_totals["silver"].row_count
        customers = layer_totals["gold_customer"]
        currencies = layer_totals["gold_currency"]
        added = (bronze_count - bronze_before, silver_count - silver_before)
        runs.append(
            (
                run_no,
                *added,
                silver_count,
                customers.row_count,
                currencies.row_count,
                customers.transaction_count,
            )
        )
        bronze_before = bronze_count
        silver_before = silver_count
    return spark.createDataFrame(runs, _RUN_LOG_SCHEMA)


def _compute_layer_totals(
    layer: str, df: DataFrame, key: str, transaction_count: Column | None = None
) -> DataFrame:
    return df.agg(
        lit(layer).alias("layer"),
        count("*").alias("row_count"),
        count_if(col(key).isNull()).alias("null_count"),
        lit(transaction_count).cast("bigint").alias("transaction_count"),
    )


def _collect_by_layer(totals_df: DataFrame) -> dict[str, Row]:
    return {row.layer: row for row in totals_df.collect()}
