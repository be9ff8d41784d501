"""Atomic, idempotent updates to a partitioned Parquet table.

Each batch writes new versions of only the affected partitions, then a small commit file that lists the current version
of each partition. A failure before the commit leaves the table unchanged. The commit file's name identifies the batch,
so replaying a batch is a no-op. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.session import scoped_conf
from cupel.sources import files
from cupel.sources.commits import CommitLog
from cupel.sources.scratch import cached

_COPY_COLUMN = "copy"

# Creating a file takes longer than writing a few rows, so spread partitions across tasks even for a tiny batch.
_MIN_PARTITION_SIZE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
}


@dataclass(frozen=True)
class VersionedTable:
    """A copy-on-write table. ``schema`` is a DDL string that includes ``partition_column``, a non-null date or number."""

    path: str
    schema: str
    partition_column: str

    def applied_batches(self, spark: SparkSession) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return CommitLog(self.path).batches(spark)

    def current_folders(self, spark: SparkSession) -> dict[str, str]:
        """Map each partition value to the directory of its current version, relative to the table path."""
        return CommitLog(self.path).latest(spark)

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later batches do not affect the result."""
        folders = [
            f"{self.path}/{folder}"
            for value, folder in self.current_folders(spark).items()
            if partitions is None or value in partitions
        ]
        if not folders:
            return spark.read.schema(self.schema).parquet().where("false")
        reader = spark.read.schema(f"{self.schema}, {_COPY_COLUMN} string").option(
            "basePath", self.path
        )
        return reader.parquet(*folders).drop(_COPY_COLUMN)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``. There is at most one per calendar day or bucket."""
        return {
            value
            for (value,) in df.select(col(self.partition_column).cast("string"))
            .distinct()
            .collect()
        }

    def replace(
        self,
        batch_name: str,
        partitions: Collection[str],
        df: DataFrame,
        retained: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with the rows of ``df`` and ``retained``, and commit ``batch_name``.

        ``retained`` holds existing rows that are already partitioned, so they are copied without a shuffle.
        """
        spark = df.sparkSession
        folders = {
            value: folder
            for value, folder in self.current_folders(spark).items()
            if value not in partitions
        }
        version_dir = f"{_COPY_COLUMN}=c{uuid.uuid4().hex}"
        # Rebalancing splits partitions that are too large for one task and coalesces small ones.
        rebalanced = df.hint("rebalance", self.partition_column)
        output = rebalanced if retained is None else rebalanced.unionByName(retained)
        with scoped_conf(spark, _MIN_PARTITION_SIZE_CONF):
            output.write.parquet(
                f"{self.path}/{version_dir}", partitionBy=self.partition_column
            )
        for name in files.list_names(spark, f"{self.path}/{version_dir}"):
            if name.startswith(f"{self.partition_column}="):
                folders[name.partition("=")[2]] = f"{version_dir}/{name}"
        CommitLog(self.path).add(spark, batch_name, folders)

    def merge(
        self,
        batch_name: str,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``updates`` once per ``batch_name``. ``merge_fn`` reduces existing and new rows to one row per key."""
        spark = updates.sparkSession
        if batch_name in self.applied_batches(spark):
            return
        if not self.current_folders(spark):
            self.replace(batch_name, (), merge_fn(updates))
            return
        with cached(updates):
            affected_partitions = self.partitions_of(updates)
            self.replace(
                batch_name,
                affected_partitions,
                merge_fn(self.read(spark, affected_partitions).unionByName(updates)),
            )
