"""Register stored tables in the catalog so that SQL can query them by name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cupel.sources import files
from cupel.sources.table import Table


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    escaped = (
        files.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION '{escaped}'"
    )


def register(spark: SparkSession, database: str, name: str, table: Table) -> str:
    """Register the table's location in the catalog, using its stored schema, and return its qualified name.

    The table is external: no data is copied, and replacing the catalog entry does not delete any data.
    """
    full_name = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    if spark.catalog.tableExists(full_name):
        if spark.catalog.getTable(full_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{full_name} exists and is not an external table, so it is not replaced"
            )
        spark.sql(f"DROP TABLE {full_name}")
    # Qualify the path, or the catalog would resolve a relative one against its own directory.
    spark.catalog.createTable(
        full_name, path=files.qualify_path(spark, table.path), source=table.format
    )
    return full_name


def run_sql(
    spark: SparkSession,
    database: str,
    query: str,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query, resolving unqualified table names against ``database``."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(query, dict(args or {}))
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
