"""Deduplicate and compact a bronze table that contains replayed offset ranges and many small files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cupel.functions import clock
from cupel.schemas.tables import OFFSET_KEY, MESSAGE_SCHEMA
from cupel.sources.scratch import new_scratch_path
from cupel.sources.table import Table, load


def deduplicate_and_compact(bronze: DataFrame, path: str) -> Table:
    """Write distinct messages with their ``copy_count`` to a new date-partitioned table. Raises if it exists.

    Each file is about ``spark.sql.adaptive.advisoryPartitionSizeInBytes``: a large date partition is split across
    several tasks, and a small one produces a single file.
    """
    # Duplicates match on every column, and grouping by all columns keeps this a hash aggregate.
    deduplicated = bronze.groupBy(*MESSAGE_SCHEMA.names).agg(
        count("*").alias("copy_count")
    )
    with_date = deduplicated.withColumn("message_date", clock.utc_date("msg_timestamp"))
    rebalanced = with_date.hint("rebalance", "message_date").sortWithinPartitions(
        "message_date", *OFFSET_KEY
    )
    rebalanced.write.parquet(path, partitionBy="message_date")
    return Table(path, with_date.schema)


def bronze_repair_and_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages, partition them by date, and return each with the number of times it was fetched."""
    compacted = deduplicate_and_compact(
        load(spark, data_dir, "topic_messages"),
        new_scratch_path(spark, "compacted-bronze"),
    )
    return compacted.read(spark).select(
        *OFFSET_KEY, "message_date", "copy_count", F.hex("msg_value").alias("value_hex")
    )
