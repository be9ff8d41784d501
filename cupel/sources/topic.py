"""Message topic backends: a Kafka topic, or a directory of Parquet files with the same schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from cupel.schemas.tables import MESSAGE_SCHEMA
from cupel.sources import files
from cupel.sources.streams import file_source_options

DEFAULT_TOPIC = "transactions"

# Maps Kafka source columns to data lake column names, which avoid SQL keywords.
KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}

# The low bits of monotonically_increasing_id hold the row number within a task.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used for topic dumps or to exchange messages without a broker."""

    path: str
    name: str = DEFAULT_TOPIC

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(
        self, spark: SparkSession, max_files: int | None = None
    ) -> DataFrame:
        """Stream messages from the beginning of the topic, with at most ``max_files`` files per micro-batch."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup=True, **file_source_options(max_files)
        )
        return reader.parquet(files.to_stream_path(spark, self.path))

    def send(self, batch_name: str, df: DataFrame) -> None:
        """Append keyless messages built from ``msg_value`` and ``msg_timestamp``. Idempotent per ``batch_name``.

        Extra columns are stored with the messages, like Kafka headers. Each write task acts as a topic partition,
        and each send starts at a higher offset than the previous one, so (partition, offset) pairs are unique without
        a shuffle. Concurrent writers are not supported.
        """
        existing_batches = files.list_names(df.sparkSession, self.path)
        first_offset = len(set(existing_batches) - {batch_name}) << _ROW_NUMBER_BITS
        row_number = monotonically_increasing_id().bitwiseAND(
            (1 << _ROW_NUMBER_BITS) - 1
        )
        messages = df.withColumns(
            {
                "msg_key": lit(None).cast("binary"),
                "topic": lit(self.name),
                "msg_partition": spark_partition_id(),
                "msg_offset": row_number + first_offset,
                "timestamp_type": lit(0),
            }
        )
        header_columns = [
            column for column in df.columns if column not in MESSAGE_SCHEMA.names
        ]
        files.write_once(
            messages.select(*MESSAGE_SCHEMA.names, *header_columns),
            f"{self.path}/{batch_name}",
        )

    def read_with_headers(self, spark: SparkSession, header_schema: str) -> DataFrame:
        """Read all messages along with the header columns in ``header_schema``, a DDL string."""
        return spark.read.schema(f"{MESSAGE_SCHEMA.toDDL()}, {header_schema}").parquet(
            self.path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector.

    ``options`` are passed through to the connector, e.g. security settings, a group id or ``maxOffsetsPerTrigger``.
    """

    bootstrap_servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    @property
    def source_options(self) -> dict[str, str]:
        """Reader options. ``startingOffsets`` only applies to new checkpoints; large backlogs are split across tasks."""
        defaults = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": "2000000",
        }
        return {**defaults, **self.options}

    @property
    def sink_options(self) -> dict[str, str]:
        """Writer options. All replicas must acknowledge, and idempotence prevents duplicates from producer retries."""
        defaults = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }
        return {
            **defaults,
            **{
                name: value
                for name, value in self.options.items()
                if name.startswith("kafka.")
            },
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the broker."""
        return from_kafka_columns(
            spark.read.format(self.connector).options(**self.source_options).load()
        )

    def read_stream(
        self, spark: SparkSession, max_files: int | None = None
    ) -> DataFrame:
        """Stream messages from the earliest offset. ``max_files`` is ignored for Kafka."""
        return from_kafka_columns(
            spark.readStream.format(self.connector)
            .options(**self.source_options)
            .load()
        )

    def send(self, batch_name: str, df: DataFrame) -> None:
        """Publish the ``msg_value`` column as keyless messages with at-least-once delivery.

        The broker does not track ``batch_name``, so a retried task or batch resends its messages.
        """
        values = df.select(col("msg_value").alias("value"))
        values.write.format(self.connector).mode("append").options(
            **self.sink_options
        ).save()


Topic = FolderTopic | KafkaTopic


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    """Rename Kafka source columns to their data lake names. Values are unchanged."""
    return messages.select(
        *(
            col(kafka_name).alias(lake_name)
            for kafka_name, lake_name in KAFKA_COLUMNS.items()
        )
    )
