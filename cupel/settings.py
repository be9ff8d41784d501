"""Pipeline configuration: table and checkpoint paths, and runtime options for the stages."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from cupel.schemas.record import RecordSchema
from cupel.sources.topic import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic

# Default paths, relative to the lake root.
LAYOUT = {
    "inbox_table": "inbox",
    "producer_folder": "producer",
    "topic_folder": "topic",
    "bronze_table": "bronze/transactions",
    "bronze_checkpoint": "checkpoints/bronze",
    "silver_table": "silver/transactions",
    "silver_checkpoint": "checkpoints/silver",
    "gold_folder": "gold",
    "live_folder": "live",
}

TABLE_FORMATS = ("parquet", "delta")

# Matches scheme://name:secret@host, where the secret may contain slashes. A port number is not treated as a secret.
_URL_CREDENTIALS_PATTERN = re.compile(r"\A[\w+.-]+://[^/@:]*:(?!\d+/)[^@]*@")


@dataclass(frozen=True)
class Settings:
    """Settings shared by all stages. Credentials belong in Spark's Hadoop configuration, never here."""

    inbox_table: str
    producer_folder: str
    topic_folder: str
    bronze_table: str
    bronze_checkpoint: str
    silver_table: str
    silver_checkpoint: str
    gold_folder: str
    live_folder: str
    gold_database: str = "gold"
    table_format: str = "parquet"
    topic_name: str = DEFAULT_TOPIC
    kafka_servers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema_file: str | None = None
    schema_id: int = 1
    max_files_per_batch: int | None = None
    retries: int = 1
    retry_delay_seconds: float = 0

    def __post_init__(self) -> None:
        for name in LAYOUT:
            if _URL_CREDENTIALS_PATTERN.match(getattr(self, name)):
                raise ValueError(
                    f"{name} holds credentials, which would end up in logs and checkpoints"
                )
        if len({getattr(self, name).rstrip("/") for name in LAYOUT}) < len(LAYOUT):
            raise ValueError("every table and checkpoint needs a location of its own")
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(
                f"table_format must be one of {TABLE_FORMATS}, not {self.table_format!r}"
            )
        if self.retries < 0:
            raise ValueError("retries must not be negative")

    @classmethod
    def under(cls, root: str, **overrides: object) -> "Settings":
        """Create settings with the default layout under ``root``, applying any keyword overrides."""
        if unknown := set(overrides) - {setting.name for setting in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
        locations = {
            name: f"{root.rstrip('/')}/{folder}" for name, folder in LAYOUT.items()
        }
        return cls(**{**locations, **overrides})

    @property
    def topic(self) -> Topic:
        """The Kafka topic if ``kafka_servers`` is set, otherwise the folder-backed topic."""
        if self.kafka_servers:
            return KafkaTopic(self.kafka_servers, self.topic_name, self.kafka_options)
        return FolderTopic(self.topic_folder, self.topic_name)

    def record_schema(self) -> RecordSchema:
        """Load the record schema shared by the producer and the silver layer. Raises if the file is missing."""
        return RecordSchema.load(self.schema_file)
