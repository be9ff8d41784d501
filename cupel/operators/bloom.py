"""A blocked Bloom filter stored as a table, so that it can scale beyond a single machine.

Each key sets 8 bits in one 256-bit block (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
The filter is built with a ``bit_or`` aggregation per block, and a lookup is a single equi-join on the block. At 16
bits per key, the false positive rate is about 0.15%.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from cupel.operators.skew import broadcast_if_small
from cupel.sources import files

_KEYS_PER_BLOCK = 16
_WORDS = ("word_0", "word_1", "word_2", "word_3")
_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *_WORDS))


@dataclass(frozen=True)
class BloomTable:
    """A persisted Bloom filter with ``block_count`` blocks."""

    path: str
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str, path: str) -> "BloomTable":
        """Build a filter of the non-null ``key`` values at ``path``, sized by their approximate distinct count."""
        keys_df = df.select(key).dropna()
        key_count = keys_df.agg(approx_count_distinct(key)).first()[0]
        table = cls(path, max(1, math.ceil(key_count / _KEYS_PER_BLOCK)))
        word_aggs = [
            bit_or(mask).alias(name) for name, mask in _build_bit_masks(key).items()
        ]
        keys_df.groupBy(table._block(key).alias("block")).agg(*word_aggs).write.parquet(
            f"{path}/blocks"
        )
        files.create_json(
            df.sparkSession, f"{path}/filter.json", {"block_count": table.block_count}
        )
        return table

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomTable":
        """Load an existing filter from ``path``."""
        return cls(path, **files.read_json(spark, f"{path}/filter.json"))

    def screen(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``, true for all keys in the filter and for rare false positives. Expects unique keys."""
        blocks_df = broadcast_if_small(
            df.sparkSession.read.schema(_SCHEMA).parquet(f"{self.path}/blocks")
        )
        word_matches = [
            col(name).bitwiseAND(mask) == mask
            for name, mask in _build_bit_masks(key).items()
        ]
        all_bits_set = coalesce(reduce(operator.and_, word_matches), lit(False))
        return df.join(
            blocks_df, self._block(key) == blocks_df["block"], "left"
        ).select(*df.columns, all_bits_set.alias(flag_col))

    def _block(self, key: str) -> Column:
        return pmod(xxhash64(key), lit(self.block_count))


def _build_bit_masks(key: str) -> dict[str, Column]:
    """Build a mask for each word of the block, with two bit positions taken from 6-bit chunks of a second hash."""
    bit_hash = xxhash64(key, lit("bits"))

    def build_mask(chunk_index: int) -> Column:
        bit_position = (
            shiftrightunsigned(bit_hash, 6 * chunk_index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("bigint"), bit_position)

    return {
        name: build_mask(2 * index).bitwiseOR(build_mask(2 * index + 1))
        for index, name in enumerate(_WORDS)
    }
