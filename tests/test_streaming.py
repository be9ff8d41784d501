"""Tests for streaming jobs at worst-case micro-batch boundaries: emitted rows, state eviction and batch replay."""

from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.schemas.tables import (
    DELIVERY_REPORT_SCHEMA,
    MESSAGE_SCHEMA,
    SUBMISSION_SCHEMA,
)
from cupel.sources.table import Table
from cupel.streaming import (
    currency_windows,
    decode_health,
    dedup,
    deliveries,
    intake,
    sessions,
    spending,
    velocity,
)
from tests.compare import assert_same_rows
from tests.plain_avro import encode_framed
from tests.rows import (
    START,
    at,
    append_parquet_file,
    message,
    raw_message,
    record,
    submission,
    to_tuples,
)


@dataclass
class StreamFixture:
    """A file-based streaming source that tests append to one batch at a time."""

    spark: SparkSession
    path: str
    schema: StructType

    def __call__(self, *rows: tuple) -> DataFrame:
        Path(self.path).mkdir(exist_ok=True)
        if rows:
            append_parquet_file(self.path, self.schema, rows)
        return Table(self.path, self.schema).read_stream(self.spark)


@pytest.fixture
def inbox(spark, folder):
    return StreamFixture(spark, f"{folder}/inbox", SUBMISSION_SCHEMA)


@pytest.fixture
def topic(spark, folder):
    return StreamFixture(spark, f"{folder}/topic", MESSAGE_SCHEMA)


def delete_checkpoint_commit(folder, batch_id):
    """Delete a batch's commit log entry to simulate a crash after writing the batch but before committing it."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(folder, "checkpoint", "commits", name).unlink()


def test_submission_dedup_is_idempotent_on_batch_replay(inbox, folder):
    dedup.block_repeated_submissions(inbox(submission(1, 0)), folder)
    delete_checkpoint_commit(folder, 0)
    accepted_df = dedup.block_repeated_submissions(
        inbox(submission(2, 0), submission(3, 3600)), folder
    )
    assert_same_rows(accepted_df, [submission(1, 0), submission(3, 3600)])


def test_silver_dedup_quarantines_undecodable_messages(spark, topic, folder):
    # The malformed payload is synthetic.
    dedup.refine_without_repeats(topic(message(0), raw_message(1, b"junk")), folder)
    silver_df = dedup.refine_without_repeats(
        topic(message(0), message(2, seconds=3600), raw_message(3, None)), folder
    )
    assert_same_rows(silver_df.select("msg_offset"), [(0,), (2,)])
    quarantined_df = (
        dedup.quarantine_table(folder).read(spark).select("msg_offset", "msg_value")
    )
    assert_same_rows(quarantined_df, [(1, b"junk"), (3, None)])


def test_spending_is_idempotent_on_batch_replay(topic, folder):
    spending.track_spending(
        topic(message(0, seconds=9, amount=1.0), message(1, customer=8)), folder
    )
    delete_checkpoint_commit(folder, 0)
    spending_df = spending.track_spending(
        topic(message(2, amount=3.0), raw_message(3, None)), folder
    )
    assert_same_rows(
        spending_df, [(7, "USD", 4.0, 2, 2.0, at(9)), (8, "USD", 1.5, 1, 1.5, START)]
    )


def test_decode_health_counts_message_arriving_days_late(topic, folder):
    decode_health.track_decode_health(
        topic(message(0), message(1, seconds=9 * 86_400)), folder
    )
    metrics_df = decode_health.track_decode_health(
        topic(raw_message(2, None, seconds=3599)), folder
    )
    assert min(to_tuples(metrics_df)) == ("transactions", 0, START, 2, 1, 0, 0, 0.5)


def test_windows_are_emitted_only_when_no_on_time_record_can_update_them(
    spark, topic, folder
):
    def make_message(offset, sent_at, event_time):
        return raw_message(
            offset, encode_framed(record(seconds=event_time, amount=1.0)), sent_at
        )

    assert currency_windows.track_currency_windows(topic(), folder).isEmpty()
    currency_windows.track_currency_windows(
        topic(
            make_message(0, 0, 0),
            make_message(1, 7199, 7499),
            make_message(2, 7199, 7500),
        ),
        folder,
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/windows").select("window_start"),
        zip(map(at, [-2700, -1800, -900])),
    )

    windows_df = currency_windows.track_currency_windows(
        topic(make_message(3, 7199, 3599), make_message(4, 7199, 3598)), folder
    )
    counts = dict(to_tuples(windows_df.select("window_start", "total_count")))
    assert (counts[START], sum(counts.values())) == (2, 3 * 4)
    assert_same_rows(
        intake.read_quarantine(spark, folder).select("msg_offset", "reason"),
        [(2, "untimely"), (4, "untimely")],
    )


def test_decodes_messages_once_and_quarantines_late_message(
    spark, topic, folder, monkeypatch
):
    decoded_count = spark.sparkContext.accumulator(0)
    original_decode = currency_windows.transactions

    def count_rows(batches):
        for batch in batches:
            decoded_count.add(len(batch))
            yield batch

    def decode_and_count(*args, **kwargs):
        decoded_df = original_decode(*args, **kwargs)
        return decoded_df.mapInArrow(count_rows, decoded_df.schema)

    monkeypatch.setattr(currency_windows, "transactions", decode_and_count)
    currency_windows.track_currency_windows(topic(message(0, seconds=4 * 3600)), folder)
    windows_df = currency_windows.track_currency_windows(
        topic(message(1), message(2, seconds=4 * 3600)), folder
    )
    assert [count for (count,) in to_tuples(windows_df.select("total_count"))] == [
        2
    ] * 4
    assert to_tuples(
        intake.read_quarantine(spark, folder).select("msg_offset", "reason")
    ) == [(1, "late")]
    assert decoded_count.value == 3


def test_quarantines_submission_behind_watermark(spark, inbox, folder):
    sessions.track_sessions(inbox(submission(1, 67 * 60)), folder)
    sessions_df = sessions.track_sessions(
        inbox(submission(2, 0), submission(3, 67 * 60)), folder
    )
    assert to_tuples(sessions_df.select("submission_count")) == [(2,)]
    assert to_tuples(
        intake.read_quarantine(spark, folder).select("submission_id", "reason")
    ) == [(2, "late")]


def test_session_continues_across_restart_at_exact_gap_boundary(spark, inbox, folder):
    first_batch = [
        submission(0, -9000, customer=1),
        submission(1, 0),
        submission(2, 1800, customer=2, amount=None),
    ]
    sessions.track_sessions(inbox(*first_batch), folder)
    assert to_tuples(spark.read.parquet(f"{folder}/sessions")) == [
        (1, at(-9000), at(-9000), 1, 1.5)
    ]

    sessions_df = sessions.track_sessions(
        inbox(submission(3, 1800, amount=9.0), submission(4, 3600.000001)), folder
    )
    expected = [
        (7, START, at(1800), 2, 9.0),
        (7, at(3600.000001), at(3600.000001), 1, 1.5),
    ]
    assert_same_rows(sessions_df.where("customer_id = 7"), expected)


def test_burst_is_counted_across_batches_then_evicted_from_state(spark, inbox, folder):
    velocity.raise_alerts(inbox(*(submission(i, 100 + i) for i in range(4))), folder)
    delete_checkpoint_commit(folder, 0)
    alerts_df = velocity.raise_alerts(
        inbox(submission(4, 400), submission(5, 400), submission(6, 699)), folder
    )
    assert to_tuples(alerts_df) == [(5, 7, at(400), 5, at(101))]
    assert_same_rows(
        velocity.recent_table(folder).read_last(spark).select("submission_id"),
        [(4,), (5,), (6,)],
    )


def test_deliveries_match_when_either_stream_is_ahead(spark, inbox, folder):
    reports = StreamFixture(spark, f"{folder}/reports", DELIVERY_REPORT_SCHEMA)

    def make_report(transaction_id, seconds, error=None):
        return transaction_id, at(seconds), "transactions", 0, None, error

    deliveries.match_deliveries(
        inbox(submission(1, 0, "a"), submission(2, 5000, "b")), reports(), folder
    )
    early_reports_df = reports(
        make_report("a", 300), make_report("c", 6001, "late"), make_report("d", 9000)
    )
    deliveries.match_deliveries(inbox(), early_reports_df, folder)
    outcomes_df = deliveries.match_deliveries(
        inbox(submission(3, 6000, "c"), submission(4, 8999, "d")), reports(), folder
    )

    finalized = [
        (1, "a", "delivered", 300_000),
        (2, "b", "unreported", None),
        (3, "c", "failed", 1000),
    ]
    assert_same_rows(outcomes_df, [*finalized, (4, "d", "delivered", 1000)])
    assert_same_rows(
        deliveries.pending_table(folder).read_last(spark).select("transaction_id"),
        [("d",), ("d",)],
    )
