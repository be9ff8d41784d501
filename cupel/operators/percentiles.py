"""Exact nearest-rank percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    sort_array,
    struct,
    when,
)

from cupel.functions.clock import floor_div
from cupel.operators.running import sliced_running_totals
from cupel.operators.skew import HotKeys, lookup_join
from cupel.sources.scratch import truncate_lineage


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the keys, ``value_count`` and one column per percentile for each group with a non-null value.

    For n values in ascending order, percentile p is the value at the 1-based rank ceil(n * p / 100). Null keys are
    grouped like any other key. Spark's built-in exact percentile would hold an entire group in one task's memory.
    """
    values_df = df.where(col(value_col).isNotNull()).select(
        struct(*keys).alias("group"), col(value_col).alias("value")
    )
    hot_keys = HotKeys.find(values_df, ["group"])
    result_df = _compute_by_sorting(hot_keys.ordinary(values_df), percentiles)
    if hot_keys:
        result_df = result_df.unionByName(
            _compute_by_range_partitioning(
                hot_keys.hot(values_df), percentiles, hot_keys.row_count
            )
        )
    return result_df.select("group.*", "value_count", *percentiles)


def _nearest_rank(percentile: int) -> Column:
    return floor_div(col("value_count") * percentile + 99, 100)


def _compute_by_sorting(
    values_df: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute percentiles for non-hot groups by collecting each group into a sorted array."""
    groups_df = values_df.groupBy("group").agg(
        sort_array(collect_list("value")).alias("sorted"),
        count("*").alias("value_count"),
    )
    percentile_cols = [
        element_at("sorted", _nearest_rank(percentile).cast("int")).alias(name)
        for name, percentile in percentiles.items()
    ]
    return groups_df.select("group", "value_count", *percentile_cols)


def _compute_by_range_partitioning(
    values_df: DataFrame, percentiles: Mapping[str, int], row_count: int
) -> DataFrame:
    """Compute each percentile as the smallest value whose cumulative count reaches the target rank."""
    counts_df = truncate_lineage(values_df.groupBy("group", "value").count())
    group_sizes_df = counts_df.groupBy("group").agg(F.sum("count").alias("value_count"))
    cumulative_df = sliced_running_totals(
        counts_df, ["group"], ["value"], {"reached": (F.sum, col("count"))}, row_count
    )
    percentile_cols = [
        F.min(when(col("reached") >= _nearest_rank(percentile), col("value"))).alias(
            name
        )
        for name, percentile in percentiles.items()
    ]
    return (
        lookup_join(cumulative_df, truncate_lineage(group_sizes_df), ["group"])
        .groupBy("group", "value_count")
        .agg(*percentile_cols)
    )
