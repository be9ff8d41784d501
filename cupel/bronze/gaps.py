"""Detect offset gaps within topic partitions, which indicate data loss."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lag, max_by, min_by, shiftright

from cupel.operators.offsets import unbroken_spans
from cupel.operators.skew import lookup_join
from cupel.schemas.tables import OFFSET_KEY, PARTITION_KEY
from cupel.sources.scratch import truncate_lineage
from cupel.sources.table import load

# Compare contiguous spans within blocks of 2^20 offsets, then compare block boundaries within successively larger blocks.
_BLOCK_BITS = (20, 42)


def find_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets, with the timestamps of the messages before and after it.

    Gaps are detected from the offset keys alone; timestamps are then looked up only for the boundary messages.
    """
    boundary_offset = explode(array("before", "after")).alias("msg_offset")
    boundaries = truncate_lineage(
        _find_gap_boundaries(unbroken_spans(messages)).select("*", boundary_offset)
    )
    boundary_messages = lookup_join(
        messages.select(*OFFSET_KEY, "msg_timestamp"), boundaries, OFFSET_KEY
    )
    gap_cols = {
        "gap_start": col("before") + 1,
        "gap_end": col("after") - 1,
        "missing_count": col("after") - 1 - col("before"),
    }
    return boundary_messages.groupBy(
        *PARTITION_KEY, *(expr.alias(name) for name, expr in gap_cols.items())
    ).agg(
        min_by("msg_timestamp", "msg_offset").alias("before_at"),
        max_by("msg_timestamp", "msg_offset").alias("after_at"),
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from each topic partition."""
    return find_gaps(load(spark, data_dir, "topic_messages"))


def _find_gap_boundaries(spans: DataFrame) -> DataFrame:
    """Return the offsets ``before`` and ``after`` each gap.

    Each block is aggregated to a single span for the next level, so no task sorts an entire topic partition.
    """
    gaps = []
    for bits in _BLOCK_BITS:
        blocks = spans.withColumn("block", shiftright("first", bits))
        gaps.append(_find_gaps_in_group(blocks, [*PARTITION_KEY, "block"]))
        spans = blocks.groupBy(*PARTITION_KEY, "block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return reduce(
        DataFrame.unionByName, gaps, _find_gaps_in_group(spans, list(PARTITION_KEY))
    )


def _find_gaps_in_group(spans: DataFrame, group_cols: list[str]) -> DataFrame:
    prev_offset = lag("last").over(Window.partitionBy(*group_cols).orderBy("first"))
    boundaries = spans.select(
        *PARTITION_KEY, prev_offset.alias("before"), col("first").alias("after")
    )
    return boundaries.where(col("before") + 1 < col("after"))
