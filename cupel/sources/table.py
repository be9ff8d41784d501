"""A path-based table with a declared schema, and helpers for loading the input tables that queries read."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cupel.schemas.tables import INPUT_TABLES
from cupel.sources import files
from cupel.sources.streams import run_available_now, file_source_options

# A hook that a stage applies to its rows just before writing them, for monitoring or fault injection.
Transform = Callable[[DataFrame], DataFrame]


def untouched(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity transform)."""
    return rows


@dataclass(frozen=True)
class Table:
    """A table at a path. ``format`` is 'parquet', or 'delta' where that connector is installed."""

    path: str
    schema: StructType | str | None = None
    format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows, using the stored schema if none is declared."""
        return spark.read.load(self.path, self.format, self._reader_schema)

    def read_stream(
        self, spark: SparkSession, max_files: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, starting from the earliest file, with at most ``max_files`` files per batch."""
        reader = spark.readStream.options(**file_source_options(max_files))
        return reader.load(
            files.to_stream_path(spark, self.path), self.format, self._reader_schema
        )

    def is_streamed(self, spark: SparkSession) -> bool:
        """Return whether the table has a metadata log from a streaming file sink."""
        return bool(files.list_names(spark, f"{self.path}/_spark_metadata"))

    def appender(self, stream: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return an unstarted writer that appends the stream exactly once.

        The sink logs the files of each committed batch, so readers never see a partially written one.
        """
        spark = stream.sparkSession
        # A new checkpoint resets batch ids, and the sink would silently skip those it has already logged.
        if not files.exists(spark, f"{checkpoint}/offsets") and self.is_streamed(spark):
            raise ValueError(
                f"{self.path} was written with another checkpoint than {checkpoint}"
            )
        writer = stream.writeStream.format(self.format).outputMode("append")
        return writer.options(path=self.path, checkpointLocation=checkpoint)

    def append_stream(self, stream: DataFrame, checkpoint: str) -> None:
        """Append all available data from the stream exactly once, then return. Raises if the query fails."""
        run_available_now(stream.sparkSession, self.appender(stream, checkpoint))

    def overwrite(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> None:
        """Replace the table's rows and schema. If the write fails, readers still see the old table.

        Parquet is written to a spare sibling folder that is then swapped with the table, so the spare holds the
        previous version. The table is missing from its path only during those renames.
        """
        spark = rows.sparkSession
        is_delta = self.format == "delta"
        backup_path = files.hidden_sibling_path(self.path, "retiring")
        if not is_delta:
            self._put_back(spark, backup_path)
        target = self.path if is_delta else self._spare
        rows.write.save(
            target,
            self.format,
            mode="overwrite",
            overwriteSchema="true",
            **(options or {}),
        )
        if not is_delta:
            if files.exists(spark, self.path):
                files.move(spark, self.path, backup_path)
            files.move(spark, self._spare, self.path)
            self._put_back(spark, backup_path)

    def empty_spare(self, spark: SparkSession) -> None:
        """Truncate the previous version that the last ``overwrite`` left in the spare folder."""
        self.read(spark).limit(0).write.save(self._spare, self.format, mode="overwrite")

    def _put_back(self, spark: SparkSession, backup_path: str) -> None:
        """Complete a folder swap, or roll it back if it was interrupted before the new version was in place."""
        if files.exists(spark, backup_path):
            files.move(
                spark,
                backup_path,
                self._spare if files.exists(spark, self.path) else self.path,
            )

    @property
    def _spare(self) -> str:
        return files.hidden_sibling_path(self.path, "spare")

    @property
    def _reader_schema(self) -> StructType | str | None:
        # Delta stores the schema in its transaction log and rejects a user-specified one.
        return None if self.format == "delta" else self.schema


def input_table(data_dir: str, name: str) -> Table:
    """Return the input table ``name``, stored as the file or folder ``<name>.parquet`` in ``data_dir``."""
    return Table(f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of an input table."""
    return input_table(data_dir, name).read(spark)
