"""Track bronze ingestion per partition with a table of offset ranges, and resume from the committed offsets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, length, lit, when, zeroifnull

from cupel.functions import clock
from cupel.operators.offsets import distinct_counts
from cupel.operators.skew import lookup_join
from cupel.schemas.tables import OFFSET_KEY, MESSAGE_SCHEMA, PARTITION_KEY
from cupel.sources import files
from cupel.sources.batches import BatchTable
from cupel.sources.scratch import truncate_lineage, new_scratch_path
from cupel.sources.table import load

_RESUME_OFFSET_SCHEMA = "topic string, msg_partition int, committed_until bigint"


def filter_committed_ranges(ranges: DataFrame) -> DataFrame:
    """Return the ranges whose messages were written, excluding those that were planned but never committed."""
    return ranges.where(col("committed_at").isNotNull())


def get_resume_offsets(ranges: DataFrame) -> DataFrame:
    """Return each partition's ``committed_until``: the first offset past all of its committed ranges."""
    return (
        filter_committed_ranges(ranges)
        .groupBy(*PARTITION_KEY)
        .agg(F.max("until_offset").alias("committed_until"))
    )


def resume_ingestion(
    messages: DataFrame, ranges: DataFrame, bronze_path: str, progress_path: str
) -> BatchTable:
    """Append distinct messages at or after each partition's resume offset, then commit the new offsets.

    Resume offsets come from ``ranges`` and from previous calls. A failure between the two writes creates no
    duplicates: the next call detects the written batch, commits its offsets, and resumes from there.
    """
    spark = messages.sparkSession
    if files.exists(spark, f"{bronze_path}/_spark_metadata"):
        raise ValueError(
            f"{bronze_path} belongs to a streaming sink, whose readers would not see appended files"
        )
    bronze = BatchTable(bronze_path, MESSAGE_SCHEMA)
    progress = BatchTable(progress_path, _RESUME_OFFSET_SCHEMA)

    def merge_offsets(new_offsets: DataFrame, batch_id: int) -> DataFrame:
        all_offsets = progress.read_batch(spark, batch_id - 1).unionByName(new_offsets)
        return all_offsets.groupBy(*PARTITION_KEY).agg(
            F.max("committed_until").alias("committed_until")
        )

    def commit_offsets(batch_id: int) -> None:
        next_offset = (col("msg_offset") + 1).alias("committed_until")
        progress.write(
            batch_id,
            merge_offsets(
                bronze.read_batch(spark, batch_id).select(*PARTITION_KEY, next_offset),
                batch_id,
            ),
        )

    batch_id = progress.batch_count(spark)
    if bronze.has(spark, batch_id):
        commit_offsets(batch_id)
        batch_id += 1
    with_resume_offset = lookup_join(
        messages,
        truncate_lineage(merge_offsets(get_resume_offsets(ranges), batch_id)),
        PARTITION_KEY,
        "left",
    )
    bronze.write(
        batch_id,
        with_resume_offset.where(_is_pending())
        .select(*MESSAGE_SCHEMA.names)
        .distinct(),
    )
    commit_offsets(batch_id)
    return bronze


def compute_backlog(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute each partition's distinct message count, share of the topic, and backlog from its resume offset."""
    with_resume_offset = lookup_join(
        messages, truncate_lineage(get_resume_offsets(ranges)), PARTITION_KEY, "left"
    )
    pending_size = when(_is_pending(), zeroifnull(length("msg_value")).cast("bigint"))
    partial_counts = distinct_counts(
        with_resume_offset,
        ["committed_until", pending_size.alias("pending_size")],
        F.max("msg_offset").alias("last_offset"),
        F.min("msg_timestamp").alias("oldest_at"),
    )
    is_pending = col("pending_size").isNotNull()
    partition_stats = partial_counts.groupBy(*PARTITION_KEY, "committed_until").agg(
        F.sum("messages").alias("message_count"),
        F.max("last_offset").alias("last_offset"),
        F.sum(when(is_pending, col("messages")).otherwise(0)).alias("pending_count"),
        zeroifnull(F.sum(col("messages") * col("pending_size"))).alias("pending_bytes"),
        F.min(when(is_pending, col("oldest_at"))).alias("oldest_pending_at"),
    )
    return partition_stats.select(
        *PARTITION_KEY,
        "message_count",
        (
            col("message_count")
            / F.sum("message_count").over(Window.partitionBy("topic"))
        ).alias("message_share"),
        "last_offset",
        "committed_until",
        "pending_count",
        "pending_bytes",
        "oldest_pending_at",
    )


def summarize_runs(ranges: DataFrame) -> DataFrame:
    """Summarize each bronze run: planned and committed ranges and offsets, and the time until its last commit."""
    offset_count = greatest(col("until_offset") - col("from_offset"), lit(0))
    planned = count("*")
    committed = count("committed_at")
    return ranges.groupBy("run_at").agg(
        when(committed == planned, "complete")
        .when(committed == 0, "failed")
        .otherwise("partial")
        .alias("status"),
        planned.alias("range_count"),
        committed.alias("committed_range_count"),
        F.sum(offset_count).alias("planned_offsets"),
        F.sum(when(col("committed_at").isNotNull(), offset_count).otherwise(0)).alias(
            "committed_offsets"
        ),
        clock.millis_between("run_at", F.max("committed_at")).alias("duration_ms"),
    )


def bronze_resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that bronze ingests when resuming from its checkpointed offset ranges."""
    scratch_dir = new_scratch_path(spark, "resumed-bronze")
    messages = load(spark, data_dir, "topic_messages")
    ranges = load(spark, data_dir, "checkpoint_ranges")
    bronze = resume_ingestion(
        messages, ranges, f"{scratch_dir}/bronze", f"{scratch_dir}/progress"
    )
    return bronze.read(spark).select(
        *OFFSET_KEY, "msg_timestamp", F.hex("msg_value").alias("value_hex")
    )


def partition_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's share of the load and its bronze ingestion lag."""
    return compute_backlog(
        load(spark, data_dir, "topic_messages"),
        load(spark, data_dir, "checkpoint_ranges"),
    )


def bronze_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, ingested volume and duration of past bronze runs and retries."""
    return summarize_runs(load(spark, data_dir, "checkpoint_ranges"))


def _is_pending() -> Column:
    return col("committed_until").isNull() | (
        col("msg_offset") >= col("committed_until")
    )
