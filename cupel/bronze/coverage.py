"""Audit exactly-once ingestion by checking that exactly one committed offset range covers each message.

Ranges can have any length and overlap arbitrarily, so the audit avoids a range join. Coverage is a running sum of
deltas (+1 at each range's start, -1 at its end) over bitmap words of 64 offsets. The deltas of adjacent ranges cancel,
so only the few words with a remaining delta or a coverage count other than 1 are checked message by message.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cupel.bronze.progress import filter_committed_ranges, get_resume_offsets
from cupel.operators import offsets
from cupel.operators.running import running_totals
from cupel.operators.skew import lookup_join
from cupel.schemas.tables import OFFSET_KEY, PARTITION_KEY
from cupel.sources.scratch import truncate_lineage
from cupel.sources.table import load


def find_coverage_errors(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return distinct messages below their partition's resume offset that were 'skipped' or 'reread'."""
    with_resume_offset = lookup_join(
        messages.select(*OFFSET_KEY),
        truncate_lineage(get_resume_offsets(ranges)),
        PARTITION_KEY,
    )
    audited_offsets = with_resume_offset.where(
        col("msg_offset") < col("committed_until")
    ).select(*OFFSET_KEY)
    nonempty_ranges = filter_committed_ranges(ranges).where(
        col("from_offset") < col("until_offset")
    )

    findings = truncate_lineage(
        _find_miscovered_offsets(audited_offsets, nonempty_ranges)
    )
    first_ranges = _with_first_range_id(
        findings.where(col("range_count") > 1), nonempty_ranges
    )
    return findings.join(first_ranges, list(OFFSET_KEY), "left").select(
        *OFFSET_KEY,
        when(col("range_count") == 0, "skipped").otherwise("reread").alias("finding"),
        "range_count",
        "first_range_id",
    )


def checkpoint_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that committed bronze runs skipped or read more than once."""
    return find_coverage_errors(
        load(spark, data_dir, "topic_messages"),
        load(spark, data_dir, "checkpoint_ranges"),
    )


def _find_miscovered_offsets(
    message_offsets: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return distinct offset keys whose ``range_count`` (the number of covering ranges) is not 1."""
    boundary_deltas = explode(
        create_map("from_offset", lit(1), "until_offset", lit(-1))
    ).alias("msg_offset", "step")
    word_deltas = (
        ranges.select(*PARTITION_KEY, boundary_deltas)
        .groupBy(*OFFSET_KEY)
        .agg(F.sum("step").alias("step"))
        .where(col("step") != 0)
        .groupBy(*PARTITION_KEY, offsets.word())
        .agg(
            F.sum("step").alias("net"),
            collect_list(struct("msg_offset", "step")).alias("steps"),
        )
    )
    bitmap_words = truncate_lineage(
        offsets.bitmaps(message_offsets).join(
            word_deltas, [*PARTITION_KEY, "word"], "full"
        )
    )
    coverage = running_totals(
        bitmap_words,
        PARTITION_KEY,
        ["word"],
        {"count_at_end": (F.sum, zeroifnull("net"))},
    )

    later_deltas = F.filter(
        "steps", lambda delta: delta["msg_offset"] > col("msg_offset")
    )
    later_delta_sum = aggregate(
        later_deltas, lit(0).cast("bigint"), lambda acc, delta: acc + delta["step"]
    )
    return (
        coverage.where(col("steps").isNotNull() | (col("count_at_end") != 1))
        .withColumn("msg_offset", explode(offsets.offsets_in(col("bits"))))
        .select(
            *OFFSET_KEY,
            (col("count_at_end") - zeroifnull(later_delta_sum)).alias("range_count"),
        )
        .where(col("range_count") != 1)
    )


def _with_first_range_id(message_offsets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each offset key with the lowest id among the ranges that cover it.

    Each range is decomposed into dyadic intervals (tiles): at most two aligned tiles of each size 2^level. The
    minimum range id is computed per tile, and each offset is joined to the tile that contains it at each level.
    """
    range_length = col("until_offset").cast("decimal(20)") - col("from_offset")
    max_length = int(ranges.agg(F.max(range_length)).first()[0] or 1)
    level = explode(sequence(lit(0), lit(max_length.bit_length() - 1))).alias("level")

    def tile_index(offset_col: str) -> Column:
        return call_function("shiftright", col(offset_col), col("level"))

    is_unaligned = call_function(
        "shiftleft", tile_index("from_offset"), col("level")
    ) != col("from_offset")
    start_tile = tile_index("from_offset") + is_unaligned.cast("int")
    end_tile = tile_index("until_offset")
    tiles = (
        ranges.select("*", level)
        .where(start_tile < end_tile)
        .select(
            *PARTITION_KEY,
            "level",
            explode(array(start_tile, end_tile - 1)).alias("tile"),
            "range_id",
        )
        .groupBy(*PARTITION_KEY, "level", "tile")
        .agg(F.min("range_id").alias("range_id"))
    )
    probes = message_offsets.select(*OFFSET_KEY, level).withColumn(
        "tile", tile_index("msg_offset")
    )
    matches = lookup_join(
        probes, truncate_lineage(tiles), [*PARTITION_KEY, "level", "tile"]
    )
    return matches.groupBy(*OFFSET_KEY).agg(F.min("range_id").alias("first_range_id"))
