"""A table of totals by key, where the cost of a merge depends on the keys in the batch, not on the table size.

Each batch's totals are written as a separate part, and parts are merged on read. When there are too many, the newest
and smallest are compacted, so a large part is rewritten only after a similar amount of newer data has accumulated.
"""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cupel.sources import files
from cupel.sources.commits import CommitLog


@dataclass(frozen=True)
class TotalsTable:
    """A merge-on-read table. ``add_up`` aggregates rows of ``schema`` to one per key and must accept its own output."""

    path: str
    schema: str
    add_up: Callable[[DataFrame], DataFrame]
    max_parts: int = 16

    def applied_batches(self, spark: SparkSession) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return CommitLog(self.path).batches(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read a snapshot with one row per key. Later batches do not affect the result."""
        return self.add_up(self._rows_of(spark, CommitLog(self.path).latest(spark)))

    def merge(self, batch_name: str, updates: DataFrame) -> None:
        """Atomically add ``updates`` to existing totals and insert new keys. Idempotent per ``batch_name``."""
        spark = updates.sparkSession
        if batch_name in self.applied_batches(spark):
            return
        parts = CommitLog(self.path).latest(spark) | self._new_part(updates)
        if len(parts) > self.max_parts:
            parts_to_compact = dict([parts.popitem(), parts.popitem()])
            while parts and next(reversed(parts.values())) <= sum(
                parts_to_compact.values()
            ):
                parts_to_compact.update([parts.popitem()])
            parts |= self._new_part(self._rows_of(spark, parts_to_compact))
        CommitLog(self.path).add(spark, batch_name, parts)

    def unused_folders(self, spark: SparkSession) -> list[str]:
        """List parts that were compacted or never committed. They can be deleted once no reader or writer is active."""
        current_parts = CommitLog(self.path).latest(spark)
        return [
            f"{self.path}/{name}"
            for name in files.list_names(spark, self.path)
            if name not in current_parts
        ]

    def _new_part(self, df: DataFrame) -> dict[str, int]:
        """Aggregate ``df`` into a new part and return the part's name mapped to its size in bytes."""
        name = uuid.uuid4().hex
        self.add_up(df).write.parquet(f"{self.path}/{name}")
        return {name: files.size_in_bytes(df.sparkSession, f"{self.path}/{name}")}

    def _rows_of(self, spark: SparkSession, parts: Iterable[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in parts)
        )
