"""Check that the stored gold tables are compatible with older external SQL engines."""

from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, lit, zeroifnull

from cupel.functions.structs import expand_struct_once
from cupel.gold import rebuild
from cupel.settings import Settings
from cupel.sources.files import arrow_location
from cupel.sources.table import Table

_FOOTER_METADATA_SCHEMA = (
    "row_count bigint, column_names array<string>, has_int96 boolean"
)

# Protocol versions and features that a Delta table can require of readers and writers. None apply to plain Parquet.
_DELTA_REQUIREMENT_TYPES = {
    "min_reader_version": "int",
    "min_writer_version": "int",
    "column_mapping": "boolean",
    "deletion_vectors": "boolean",
}


def audit_gold(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run ``audit_table`` on both gold tables. Nothing is written."""
    audits = [
        audit_table(spark, name, rebuild.table(settings, name))
        for name in rebuild.TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, audits)


def audit_table(spark: SparkSession, name: str, table: Table) -> DataFrame:
    """Return a one-row compatibility report for a stored table, with a ``readable`` flag.

    File footers are read with Arrow's Parquet reader, independently of Spark and the transaction log. They must match
    the table's column names, contain no deprecated INT96 timestamps, and sum to Spark's row count. A Delta table must
    also not require a newer protocol; an overwrite never downgrades an existing table's protocol.
    """
    df = table.read(spark)
    requirements = (
        _get_delta_requirements(spark, table) if table.format == "delta" else {}
    )
    paths = spark.createDataFrame(
        pa.table({"path": pa.array(map(unquote, df.inputFiles()), pa.string())})
    )
    summary = paths.select(
        expand_struct_once(arrow_udf(_read_footers, _FOOTER_METADATA_SCHEMA)("path"))
    ).agg(
        lit(name).alias("table_name"),
        lit(table.format).alias("format"),
        *(
            lit(requirements.get(key)).cast(data_type).alias(key)
            for key, data_type in _DELTA_REQUIREMENT_TYPES.items()
        ),
        lit(df.count()).cast("bigint").alias("row_count"),
        zeroifnull(F.sum("row_count")).alias("outside_row_count"),
        count("*").alias("file_count"),
        count_if((col("column_names") != lit(df.columns)) | col("has_int96")).alias(
            "unfit_file_count"
        ),
    )
    requires_newer_protocol = (
        (col("min_reader_version") > rebuild.BASE_PROTOCOL["minReaderVersion"])
        | (col("min_writer_version") > rebuild.BASE_PROTOCOL["minWriterVersion"])
        | col("column_mapping")
        | col("deletion_vectors")
    )
    files_compatible = (col("outside_row_count") == col("row_count")) & (
        col("unfit_file_count") == 0
    )
    return summary.withColumn(
        "readable", files_compatible & ~requires_newer_protocol.eqNullSafe(True)
    )


def gold_reader_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold for older external SQL engines and verify that a non-Spark reader can read each table."""
    return audit_gold(spark, rebuild.create_lake_from_history(spark, data_dir))


def _get_delta_requirements(spark: SparkSession, table: Table) -> dict[str, int | bool]:
    detail = spark.sql(f"DESCRIBE DETAIL delta.`{table.path}`").first()
    return {
        "min_reader_version": detail.minReaderVersion,
        "min_writer_version": detail.minWriterVersion,
        "column_mapping": detail.properties.get("delta.columnMapping.mode", "none")
        != "none",
        "deletion_vectors": detail.properties.get(
            "delta.enableDeletionVectors", "false"
        ).lower()
        == "true",
    }


def _read_footers(paths: pa.Array) -> pa.Array:
    footers = [
        pq.read_metadata(path, filesystem=fs)
        for fs, path in map(arrow_location, paths.to_pylist())
    ]
    return pa.StructArray.from_arrays(
        [
            pa.array([footer.num_rows for footer in footers]),
            pa.array([footer.schema.to_arrow_schema().names for footer in footers]),
            pa.array(
                [
                    any(column.physical_type == "INT96" for column in footer.schema)
                    for footer in footers
                ]
            ),
        ],
        ["row_count", "column_names", "has_int96"],
    )
