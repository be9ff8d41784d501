"""An idempotent append-only sink keyed by batch id, so that a retried batch is not written twice."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.sources import files


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table laid out as ``<batch id>/<attempt>/``. Only committed attempts are read."""

    path: str
    schema: StructType | str

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return bool(self._folders(spark, batch_id))

    def batch_count(self, spark: SparkSession) -> int:
        """Return the number of committed batches."""
        return len(self._folders(spark))

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write the batch unless it is already committed."""
        if not self.has(df.sparkSession, batch_id):
            df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
                f"{self.path}/{batch_id:010d}/{uuid.uuid4().hex}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed batches."""
        return self._read(spark, self._folders(spark))

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read one batch. A negative id returns no rows; any other missing batch raises ``FileNotFoundError``."""
        folders = self._folders(spark, batch_id)
        if batch_id >= 0 and not folders:
            raise FileNotFoundError(f"{self.path} lacks batch {batch_id}")
        return self._read(spark, folders)

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read all batches before ``batch_id``."""
        return self._read(
            spark,
            [
                folder
                for folder in self._folders(spark)
                if int(folder.split("/")[-2]) < batch_id
            ],
        )

    def read_last(self, spark: SparkSession) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        return self._read(spark, self._folders(spark)[-1:])

    def _folders(self, spark: SparkSession, batch_id: int | None = None) -> list[str]:
        return files.list_committed_folders(
            spark, self.path, "*/*" if batch_id is None else f"{batch_id:010d}/*"
        )

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        df = spark.read.schema(self.schema).parquet(*folders)
        # The optimizer removes joins and unions with a relation that it knows to be empty.
        return df if folders else df.where("false")
