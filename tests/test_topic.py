"""Tests for folder and Kafka topics. A fake data source mimics the Kafka connector, so no broker is used."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from cupel.bronze import ingest
from cupel.schemas.tables import OFFSET_KEY, MESSAGE_SCHEMA
from cupel.settings import Settings
from cupel.sources.topic import FolderTopic
from tests.rows import START, make_df, to_tuples

OUTGOING_SCHEMA = "msg_value binary, msg_timestamp timestamp"


@pytest.fixture
def stand_in(spark, folder):
    """Register a fake Kafka connector that echoes its options as a message and records writes; return its name."""

    class FakeReader(DataSourceReader):
        def __init__(self, options):
            self.value = json.dumps(options).encode()

        def read(self, partition):
            yield None, self.value, "payments", 3, 2**33, datetime(
                2025, 12, 8, tzinfo=UTC
            ), 0

    class FakeStreamReader(FakeReader, DataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def latestOffset(self):
            return {"next": 1}

        def partitions(self, start, end):
            return [
                InputPartition(offset) for offset in range(start["next"], end["next"])
            ]

    class FakeWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            for row in rows:
                sent_message = {
                    name: value.hex() for name, value in row.asDict().items()
                }
                Path(folder, "sent.json").write_text(
                    json.dumps([sent_message, self.options])
                )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in_broker"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return FakeReader(dict(self.options))

        def streamReader(self, schema):
            return FakeStreamReader(dict(self.options))

        def writer(self, schema, overwrite):
            return FakeWriter(dict(self.options))

    spark.dataSource.register(FakeKafkaDataSource)
    return FakeKafkaDataSource.name()


def test_folder_topic_send_is_idempotent_and_assigns_unique_offset_keys(spark, folder):
    topic = FolderTopic(folder)
    outgoing_df = make_df(
        spark, OUTGOING_SCHEMA, [(bytes([i]), START) for i in range(20)]
    ).repartition(3)
    for label in ("first", "first", "second"):
        topic.send(label, outgoing_df)
    messages_df = topic.read(spark)
    assert (
        messages_df.count() == messages_df.select(*OFFSET_KEY).distinct().count() == 40
    )
    assert to_tuples(
        messages_df.select("msg_key", "topic", "timestamp_type").distinct()
    ) == [(None, "transactions", 0)]


def test_kafka_topic_passes_options_and_sends_keyless_messages(spark, stand_in, folder):
    options = {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "1000"}
    settings = Settings.under(
        folder,
        kafka_servers="broker:9092",
        topic_name="payments",
        kafka_options=options,
    )
    topic = replace(settings.topic, connector=stand_in)
    expected_connection = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
    }

    messages_df = topic.read(spark)
    ((key, value, *metadata),) = to_tuples(messages_df)
    assert messages_df.schema == MESSAGE_SCHEMA
    assert (key, *metadata) == (None, "payments", 3, 2**33, START, 0)
    expected_source = {"subscribe": "payments", "startingoffsets": "earliest"}
    expected_limits = {
        "maxoffsetspertrigger": "1000",
        "maxrecordsperpartition": "2000000",
    }
    assert json.loads(value) == expected_connection | expected_source | expected_limits

    topic.send("run-1", make_df(spark, OUTGOING_SCHEMA, [(b"\x00\xff", START)]))
    sent_message, sink_options = json.loads(Path(folder, "sent.json").read_text())
    expected_sink = {
        "topic": "payments",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
    assert sent_message == {"value": "00ff"}
    assert sink_options == expected_connection | expected_sink


def test_bronze_ingests_from_kafka_exactly_once(spark, stand_in, folder, monkeypatch):
    settings = Settings.under(
        folder, kafka_servers="broker:9092", topic_name="payments"
    )
    monkeypatch.setattr(Settings, "topic", replace(settings.topic, connector=stand_in))
    for _ in range(2):
        ingest.run(spark, settings)
    ((key, value, *metadata),) = to_tuples(ingest.table(settings).read(spark))
    assert (key, *metadata) == (None, "payments", 3, 2**33, START, 0)
    assert json.loads(value)["subscribe"] == "payments"
