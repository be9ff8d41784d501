"""Quarantine late and invalid rows ahead of a watermarked aggregation, which would otherwise drop late rows silently."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when

from cupel.functions import clock
from cupel.sources import files
from cupel.sources.table import Table


def stage_valid_rows(
    stream: DataFrame,
    event_time: Column,
    folder: str,
    checkpoint: str,
    fault: Column | None = None,
) -> DataFrame:
    """Stage new rows in ``folder`` exactly once and return the valid ones as a single-batch stream.

    A row is quarantined with the reason given by ``fault``, or as 'late' if its ``event_time`` is behind the
    aggregation's watermark in ``checkpoint``. The source is read and decoded only once.
    """
    spark = stream.sparkSession
    late_reason = when(
        event_time < clock.from_micros(_watermark_micros(spark, checkpoint)), "late"
    )
    flagged_rows = stream.withColumn(
        "reason", late_reason if fault is None else coalesce(fault, late_reason)
    )
    staging_table = Table(f"{folder}/intake", flagged_rows.schema)
    staging_table.append_stream(flagged_rows, f"{folder}/intake-checkpoint")
    return staging_table.read_stream(spark).where("reason IS NULL").drop("reason")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined rows that the job in ``folder`` excluded from its results, each with a ``reason``."""
    return Table(f"{folder}/intake").read(spark).where("reason IS NOT NULL")


def _watermark_micros(spark: SparkSession, checkpoint: str) -> int | None:
    if not (commits := files.list_names(spark, f"{checkpoint}/commits")):
        return None
    _, content = files.read_text(
        spark, f"{checkpoint}/commits/{max(commits, key=int)}"
    ).split("\n", 1)
    return json.loads(content)["nextBatchWatermarkMs"] * clock.MILLISECOND or None
