"""Tests for producer state across runs and quarantine handling. Malformed lines are synthetic test data."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from cupel.producer import dedup, publish, republish, source_lines, validation
from cupel.producer.publish import PublishCounts
from cupel.schemas.record import RecordSchema
from cupel.schemas.tables import (
    CACHED_ID_SCHEMA,
    DELIVERY_REPORT_SCHEMA,
    HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    SOURCE_LINE_SCHEMA,
    SUBMISSION_SCHEMA,
)
from cupel.sources.topic import FolderTopic
from tests.compare import assert_same_rows
from tests.plain_avro import encode_framed, make_record_schema
from tests.rows import (
    START,
    at,
    make_df,
    history_row,
    append_parquet_file,
    message,
    record,
    submission,
    to_tuples,
)


def sent_values(spark, settings):
    return sorted(
        value for (value,) in to_tuples(settings.topic.read(spark).select("msg_value"))
    )


def test_dedup_state_persists_across_runs(spark, settings):
    invalid_row = submission(0, 0, "a", customer=2**31, amount=None)
    append_parquet_file(
        settings.inbox_table,
        SUBMISSION_SCHEMA,
        [invalid_row, submission(1, 1, "a"), submission(2, 2, "a", amount=2.0)],
    )
    assert publish.run(spark, settings) == PublishCounts(sent=1, blocked=1, invalid=1)
    assert publish.run(spark, settings) == PublishCounts()
    append_parquet_file(
        settings.inbox_table,
        SUBMISSION_SCHEMA,
        [submission(3, 3600, "a", amount=3.0), submission(4, 3601, "a", amount=4.0)],
    )
    assert publish.run(spark, settings) == PublishCounts(sent=1, blocked=1)

    assert sent_values(spark, settings) == sorted(
        encode_framed(record("a", amount=amount)) for amount in (1.5, 4.0)
    )
    ((*quarantined_row, violations),) = to_tuples(
        publish.invalid_table(settings).read(spark)
    )
    assert tuple(quarantined_row) == invalid_row
    assert [tuple(violation.values()) for violation in violations] == [
        ("customer_id", "out_of_range"),
        ("amount", "missing"),
    ]


@pytest.mark.parametrize("amount", [None, 1.0])
def test_clock_skew_does_not_evict_ids_and_late_rows_are_quarantined(
    spark, settings, amount
):
    append_parquet_file(
        settings.inbox_table,
        SUBMISSION_SCHEMA,
        [submission(1, 0, "a"), submission(2, 7200, "ahead", amount=amount)],
    )
    publish.run(spark, settings)
    late_row = submission(4, -86_400, "a")
    append_parquet_file(
        settings.inbox_table,
        SUBMISSION_SCHEMA,
        [submission(3, 60, "a"), late_row, submission(5, -86_400, "unseen")],
    )
    assert publish.run(spark, settings) == PublishCounts(sent=1, blocked=1, late=1)
    assert to_tuples(publish.get_deduplicator(settings).late.read(spark)) == [late_row]


def test_one_hour_ttl_simulation_matches_producer_counts(spark, settings, hostile_dir):
    counts = publish.run(
        spark, replace(settings, inbox_table=f"{hostile_dir}/producer_inbox.parquet")
    )
    simulated = (
        dedup.ttl_length_tradeoff(spark, hostile_dir)
        .where("ttl_seconds = 3600")
        .first()
    )
    assert (simulated.accepted_count, simulated.blocked_count) == (
        counts.sent,
        counts.blocked,
    )


def test_failed_send_is_retried_and_not_blocked_as_duplicate(
    spark, settings, monkeypatch
):
    def fail_send(*_):
        raise OSError("the topic is unreachable")

    append_parquet_file(
        settings.inbox_table, SUBMISSION_SCHEMA, [submission(1, 0, "a")]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="unreachable"
    ):
        patch.setattr(FolderTopic, "send", fail_send)
        publish.run(spark, settings)
    assert publish.run(spark, settings) == PublishCounts(sent=1)
    assert sent_values(spark, settings) == [encode_framed(record("a"))]


def test_producer_fails_on_missing_schema_file(spark, settings, folder):
    with pytest.raises(FileNotFoundError):
        publish.run(spark, replace(settings, schema_file=f"{folder}/missing.avsc"))


def test_validation_rules_are_derived_from_schema(spark):
    submissions_df = make_df(
        spark,
        SUBMISSION_SCHEMA,
        [
            submission(1, 0, customer=2**31, amount=None),
            submission(2, 0, customer=None),
        ],
    )
    widened_schema = RecordSchema.parse(
        json.dumps(make_record_schema(customer_id="long", amount=["null", "double"]))
    )
    result_df = submissions_df.select(
        validation.is_valid(RecordSchema.load()), validation.is_valid(widened_schema)
    )
    assert to_tuples(result_df) == [(False, True), (False, False)]


def test_warm_start_saves_entries_unexpired_at_last_submission(spark, folder):
    cache_entries = [
        ("lapsed", at(10)),
        ("renewed", at(2000)),
        ("live", at(5000)),
        ("just lapsed", at(4000)),
    ]
    rows = [
        submission(1, 0, "old"),
        submission(2, 2000, "renewed"),
        submission(3, 2000, "live"),
    ]
    submissions_df = make_df(
        spark, SUBMISSION_SCHEMA, [*rows, submission(4, 4000, None)]
    )
    dedup.warm_start(
        submissions_df, make_df(spark, CACHED_ID_SCHEMA, cache_entries), folder
    )
    saved_df = spark.read.parquet(f"{folder}/cached_ids")
    assert saved_df.schema == CACHED_ID_SCHEMA
    assert_same_rows(saved_df, [("live", at(5000)), ("renewed", at(5600))])


def test_republishes_only_undelivered_ids(spark, settings):
    errors = [
        ("lost", "timed out"),
        ("arrived", "timed out"),
        ("retried", "timed out"),
        ("retried", None),
        ("bad", ""),
    ]
    reports_df = make_df(
        spark,
        DELIVERY_REPORT_SCHEMA,
        [(txn_id, START, "transactions", 0, None, error) for txn_id, error in errors],
    )
    submissions = [
        submission(i, 0, txn_id)
        for i, txn_id in enumerate(["lost", "arrived", "retried"])
    ]
    submissions += [
        submission(7, 1, "lost", amount=9.0),
        submission(8, 2, "lost", amount=None),
    ]
    input_dfs = (
        reports_df,
        make_df(spark, MESSAGE_SCHEMA, [message(0, "arrived")]),
        make_df(spark, SUBMISSION_SCHEMA, submissions),
    )

    assert republish.republish_lost(*input_dfs, settings, label="monday") == 1
    assert sent_values(spark, settings) == [encode_framed(record("lost", amount=9.0))]
    assert to_tuples(
        spark.read.parquet(f"{settings.producer_folder}/unrecoverable/monday")
    ) == [("bad", START)]


def test_replay_excludes_incomplete_rows_and_is_idempotent_per_label(spark, settings):
    history_df = make_df(
        spark,
        HISTORY_SCHEMA,
        [
            history_row("a"),
            history_row("a"),
            history_row("b", currency=None),
            (None,) * 6,
        ],
    )
    assert [
        republish.replay_history(history_df, settings, label="refill") for _ in range(2)
    ] == [2, 2]
    assert sent_values(spark, settings) == [encode_framed(record("a"))] * 2


def test_every_source_line_is_routed_to_inbox_or_quarantine(spark, folder):
    payload = {
        "transaction_id": "a",
        "user_id": "user-007",
        "amount": 2,
        "currency": "EUR",
        "timestamp": 17,
    }
    raw_lines = [
        json.dumps(payload),
        json.dumps(payload | {"timestamp": 1_765_152_000_000}),
        "{cut",
        None,
    ]
    lines_df = make_df(
        spark,
        SOURCE_LINE_SCHEMA,
        [(line_id, START, line) for line_id, line in enumerate(raw_lines)],
    )
    _, quarantine_df = source_lines.conform_lines(lines_df, f"{folder}/lines")

    inbox_df = spark.read.schema(SUBMISSION_SCHEMA).parquet(
        source_lines.inbox_path(f"{folder}/lines")
    )
    assert to_tuples(inbox_df) == [(0, START, "a", 7, 2.0, "EUR", 17_000, None)]
    assert_same_rows(
        quarantine_df,
        [(1, "timestamp", raw_lines[1]), (2, "malformed", "{cut"), (3, "blank", None)],
    )


def test_parse_lines_handles_numeric_edge_cases_and_parser_limits(spark):
    valid_fields = {
        "transaction_id": '"a"',
        "user_id": '"user-7"',
        "amount": "2",
        "currency": '"EUR"',
        "timestamp": "17",
    }
    cases = [
        ("transaction_id", "1e400", "transaction_id"),
        ("currency", "-1e999", "currency"),
        ("amount", "1e400", None),
        ("amount", '"Infinity"', "amount"),
        ("timestamp", "1e-30", "timestamp"),
        ("timestamp", "17.000000000000000000000000000001", "timestamp"),
        ("timestamp", "1.7e9", None),
        ("timestamp", "17.00", None),
        ("other", "[" * 200 + "]" * 200, None),
        ("other", "[" * 1_100 + "]" * 1_100, "malformed"),
        ("other", "9" * 1_200, "malformed"),
        ("other", '{"a": 1, "a": 2}', "malformed"),
    ]
    json_bodies = [
        ", ".join(f'"{k}": {v}' for k, v in (valid_fields | {field: value}).items())
        for field, value, _ in cases
    ]
    lines_df = make_df(
        spark,
        SOURCE_LINE_SCHEMA,
        [(line_id, START, f"{{{body}}}") for line_id, body in enumerate(json_bodies)],
    )
    parsed_df = source_lines.parse_lines(lines_df).select("line_id", "reason")
    assert_same_rows(
        parsed_df, [(line_id, reason) for line_id, (_, _, reason) in enumerate(cases)]
    )
