"""SQL serving layer for gold: catalog registration, column statistics and reports."""

import uuid
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from cupel.gold import rebuild
from cupel.settings import Settings
from cupel.sources import catalog

# Apply LIMIT before row_number() so that only the reported rows are shuffled to a single partition.
TOP_CUSTOMERS_SQL = """
WITH leaders AS (
    SELECT customer_id, total_spent, transaction_count, round(total_spent, 2) AS rounded
    FROM customer_spending_summary
    WHERE customer_id IS NOT NULL AND abs(total_spent) < double('infinity')
    ORDER BY rounded DESC, customer_id
    LIMIT :size
)
SELECT row_number() OVER (ORDER BY rounded DESC, customer_id) AS spend_rank,
       customer_id,
       total_spent,
       transaction_count,
       try_divide(transaction_count, (SELECT sum(total_count) FROM currency_stats)) AS transaction_share
FROM leaders
"""


def register_gold_tables(spark: SparkSession, settings: Settings) -> dict[str, str]:
    """Register both gold tables with their stored schemas and return a mapping of table name to qualified name.

    Run this after each rebuild to refresh the catalog's schemas and file listings.
    """
    database = settings.gold_database
    catalog.create_database(spark, database, f"{settings.gold_folder}/_database")
    tables = {name: rebuild.table(settings, name) for name in rebuild.TABLE_NAMES}
    return {
        name: catalog.register(spark, database, name, table)
        for name, table in tables.items()
    }


def sql(
    spark: SparkSession,
    settings: Settings,
    query: str,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query against the registered gold tables, binding ``args`` to its ``:name`` parameters."""
    return catalog.run_sql(spark, settings.gold_database, query, args)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal position, data type, table row count and null count."""
    column_stats = [
        struct(
            lit(name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(col(field.name).isNull()).alias("null_count"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def register_and_profile_tables(spark: SparkSession, settings: Settings) -> DataFrame:
    """Register both gold tables and run ``profile_table`` on each, reading through the catalog."""
    tables = register_gold_tables(spark, settings)
    return reduce(
        DataFrame.unionByName,
        [
            profile_table(name, spark.table(full_name))
            for name, full_name in tables.items()
        ],
    )


def gold_catalog_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl both gold tables into the catalog and return their column metadata and statistics."""
    return register_and_profile_tables(spark, _create_scratch_gold(spark, data_dir))


def gold_sql_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the registered gold tables for the top 100 customers by spending and their share of all transactions."""
    settings = _create_scratch_gold(spark, data_dir)
    register_gold_tables(spark, settings)
    return sql(spark, settings, TOP_CUSTOMERS_SQL, {"size": 100})


def _create_scratch_gold(spark: SparkSession, data_dir: str) -> Settings:
    """Build gold in scratch space, with a unique database name to avoid overwriting a real lake's catalog entries."""
    return replace(
        rebuild.create_lake_from_history(spark, data_dir),
        gold_database=f"gold_{uuid.uuid4().hex}",
    )
