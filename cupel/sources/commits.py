"""A commit log with one small file per applied batch, which records the table's state as of that commit."""

from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from cupel.sources import files


@dataclass(frozen=True)
class CommitLog:
    """A single-writer commit log. A failure before a batch's commit file is written leaves the table unchanged."""

    table_path: str

    def batches(self, spark: SparkSession) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [
            unquote(name.removesuffix(".json").partition("-")[2])
            for name in self._names(spark)
        ]

    def latest(self, spark: SparkSession) -> dict:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        file_names = self._names(spark)
        return (
            files.read_json(spark, f"{self.table_path}/_commits/{file_names[-1]}")
            if file_names
            else {}
        )

    def add(self, spark: SparkSession, batch_name: str, metadata: dict) -> None:
        """Record the batch as committed."""
        file_name = f"{len(self._names(spark)):010d}-{quote(batch_name, safe='')}.json"
        files.create_json(spark, f"{self.table_path}/_commits/{file_name}", metadata)

    def _names(self, spark: SparkSession) -> list[str]:
        return files.list_names(spark, f"{self.table_path}/_commits")
