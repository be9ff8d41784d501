"""Hot key detection and size-checked broadcast joins.

A single stuck client or large customer can account for a third of a table. Operators that must co-locate a key's rows
first detect keys that are too large for one task, and route them through a path that splits them across tasks. Both
paths process all of their rows and produce the same result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from cupel.sources.scratch import truncate_lineage

# Session config keys and their defaults. They affect the query plan but never the result.
HOT_KEY_ROWS_CONF = "spark.cupel.hotKeyRows"
BROADCAST_BYTES_CONF = "spark.cupel.broadcastBytes"
_DEFAULTS = {HOT_KEY_ROWS_CONF: 100_000, BROADCAST_BYTES_CONF: 64 << 20}

# Maximum rows per task when a hot key is split.
_MAX_SLICE_ROWS = 1_000_000

# Expected sample count for a key at the hot key threshold. A key twice that size is missed with probability < 1e-13.
_PROBES = 100

_MAX_LISTED_KEYS = 1_000
_FIELD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, identified by hash.

    A small set of hashes is inlined in a filter, while a large set stays a DataFrame. Hash collisions are harmless:
    they only route a non-hot key through the hot key path.
    """

    keys: Sequence[str]
    hashes: list[int] | DataFrame
    row_count: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a random sample, at the cost of a scan of the key columns and a small shuffle."""
        threshold = get_hot_key_threshold(df.sparkSession)
        sample_weight = max(1, threshold // _PROBES)
        sample_df = df.select(xxhash64(*keys).alias("_key_hash")).sample(
            1 / sample_weight, seed=0
        )
        estimated_counts_df = sample_df.groupBy("_key_hash").agg(
            (count("*") * sample_weight).alias("count")
        )
        hot_counts_df = estimated_counts_df.where(col("count") > threshold)
        counts_by_hash = dict(hot_counts_df.take(_MAX_LISTED_KEYS + 1))
        if len(counts_by_hash) <= _MAX_LISTED_KEYS:
            return cls(keys, list(counts_by_hash), sum(counts_by_hash.values()))
        hot_counts_df = truncate_lineage(hot_counts_df)
        return cls(
            keys,
            broadcast_if_small(hot_counts_df.select("_key_hash")),
            hot_counts_df.agg(F.sum("count")).first()[0],
        )

    def __bool__(self) -> bool:
        return self.row_count > 0

    def hot(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._select(df, hot=True)

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return the rows with a non-hot key."""
        return self._select(df, hot=False) if self else df

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join to a lookup table with few rows per key.

        Non-hot keys use a shuffle join. Lookup rows for hot keys are broadcast, if small enough, to avoid a shuffle.
        """
        joined_df = self.ordinary(df).join(lookup_df, list(self.keys), how)
        if not self:
            return joined_df
        hot_lookup_df = broadcast_if_small(truncate_lineage(self.hot(lookup_df)))
        return joined_df.unionByName(
            self.hot(df).join(hot_lookup_df, list(self.keys), how)
        )

    def _select(self, df: DataFrame, hot: bool) -> DataFrame:
        key_hash = xxhash64(*self.keys)
        if isinstance(self.hashes, list):
            return df.where(key_hash.isin(self.hashes) == hot)
        return df.join(
            self.hashes,
            key_hash == col("_key_hash"),
            "left_semi" if hot else "left_anti",
        )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered too large for a single task."""
    return _get_int_conf(spark, HOT_KEY_ROWS_CONF)


def slice_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count high enough to use the cluster's parallelism and to cap the rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / get_hot_key_threshold(spark)),
    )
    return max(1, parallelism, math.ceil(row_count / _MAX_SLICE_ROWS))


def repartition_by_salted_range(
    df: DataFrame, num_partitions: int, *sort_cols: Column | str
) -> DataFrame:
    """Range-partition by ``sort_cols`` into partitions of similar size.

    Duplicate rows are salted with their input partition ID, which is stable across task retries.
    """
    return (
        df.withColumn("_task", spark_partition_id())
        .repartitionByRange(num_partitions, *sort_cols, "_task")
        .drop("_task")
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. This scans it, so it should be materialized or cheap."""
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in df.schema),
        lit(_FIELD_OVERHEAD_BYTES),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_int_conf(
        df.sparkSession, BROADCAST_BYTES_CONF
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a materialized lookup table with few rows per key.

    Join key types must match. A small lookup table is broadcast in full. Otherwise non-hot keys are shuffled, and only
    the lookup rows for hot keys are broadcast.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return HotKeys.find(df, keys).join(df, lookup_df, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough.

    Larger DataFrames fall back to a shuffle join, where Spark splits skewed partitions.
    """
    return broadcast(df) if is_broadcastable(df) else df


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        payload_bytes = octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        payload_bytes = lit(0)
    else:
        payload_bytes = octet_length(to_json(field.name))
    return coalesce(payload_bytes, lit(0)).cast("bigint") + _FIELD_OVERHEAD_BYTES


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))
