"""Dry-run the silver stage on bronze tables written by other jobs, before migrating an existing lake."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from cupel.bronze.ingest import MissingValueColumnError
from cupel.functions.amounts import is_finite
from cupel.settings import Settings
from cupel.silver import refine
from cupel.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


def dry_run_silver(spark: SparkSession, bronze_table: str) -> DataFrame:
    """Run the silver stage in scratch space. Return one row with the outcome and, if loaded, summary statistics."""
    settings = Settings.under(
        new_scratch_path(spark, "lake"), bronze_table=bronze_table
    )
    try:
        refine.run(spark, settings)
    except MissingValueColumnError as error:
        log.warning("%s", error)
        return spark.range(1, numPartitions=1).select(lit("refused").alias("outcome"))
    silver_df = refine.table(settings).read(spark)
    return silver_df.agg(
        lit("loaded").alias("outcome"),
        count("*").alias("silver_rows"),
        count("transaction_id").alias("transaction_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum(when(is_finite("amount"), col("amount"))).alias("total_amount"),
        F.max("timestamp").alias("max_timestamp"),
    )


def compare_layouts(spark: SparkSession, bronze_tables: dict[str, str]) -> DataFrame:
    """Run ``dry_run_silver`` on each table and union the results, labeled by ``layout``."""
    results = [
        dry_run_silver(spark, path).select(lit(name).alias("layout"), "*")
        for name, path in bronze_tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )
