"""Tests for the silver layer and its stricter variants. Malformed messages are synthetic test data."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from cupel.bronze.ingest import MissingValueColumnError
from cupel.schemas.record import RecordSchema
from cupel.schemas.tables import HISTORY_SCHEMA, MESSAGE_SCHEMA
from cupel.silver import current_state, fidelity, refine, repair
from cupel.sources.table import load
from tests import plain_avro
from tests.compare import assert_same_rows, run_sql
from tests.plain_avro import encode_framed, make_record_schema
from tests.rows import (
    START,
    make_df,
    history_row,
    append_parquet_file,
    message,
    raw_message,
    record,
    to_tuples,
)

DAY_SECONDS = 86_400

# (accepted Python types, target type) for each column type in the table that unifies all schema versions.
WIDENING = {"string": (str, str), "long": (int, int), "double": (int | float, float)}


def framed_messages(data_dir):
    """Yield each distinct message that has a valid header and a registered schema ID.

    Each item is ([topic, partition, offset], registry entry, payload, decode result).
    """
    registry = run_sql(
        "SELECT schema_id, subject, schema_version, schema_text FROM schema_versions",
        data_dir,
    )
    entries_by_header = {
        b"\x00" + entry["schema_id"].to_bytes(4, "big"): entry
        for entry in registry.to_pylist()
    }
    messages = run_sql(
        "SELECT DISTINCT topic, msg_partition, msg_offset, msg_value FROM topic_messages",
        data_dir,
    )
    for *coordinates, value in to_tuples(messages):
        if entry := entries_by_header.get((value or b"")[:5]):
            try:
                decoded = plain_avro.read(json.loads(entry["schema_text"]), value[5:])
            except json.JSONDecodeError:
                decoded = None
            yield coordinates, entry, value[5:], decoded


def test_writes_one_row_per_message_and_is_idempotent(spark, settings):
    valid_frame = encode_framed(record())
    values = [
        valid_frame,
        b"\x07junk" + valid_frame[5:],
        valid_frame + b"padding",
        None,
        b"",
        valid_frame[:5],
        valid_frame[:8],
        valid_frame[:-1],
    ]
    append_parquet_file(
        settings.bronze_table,
        MESSAGE_SCHEMA,
        [raw_message(offset, value) for offset, value in enumerate(values)],
    )
    refine.run(spark, settings)
    refine.run(spark, settings)
    assert_same_rows(
        refine.table(settings).read(spark), [history_row()] * 3 + [(None,) * 6] * 5
    )


def test_reader_schema_is_loaded_from_required_file(spark, settings, tmp_path):
    settings = replace(settings, schema_file=str(tmp_path / "other.avsc"))
    schema = make_record_schema(timestamp="long", note=["null", "string"])
    append_parquet_file(
        settings.bronze_table,
        MESSAGE_SCHEMA,
        [raw_message(0, encode_framed((START // 1000, "hello"), schema))],
    )
    with pytest.raises(FileNotFoundError):
        refine.run(spark, settings)

    (tmp_path / "other.avsc").write_text(json.dumps(schema))
    refine.run(spark, settings)
    assert to_tuples(refine.table(settings).read(spark)) == [
        (START // 1000, "hello", START)
    ]


def test_upsert_moves_updated_rows_without_rewriting_unaffected_partitions(
    spark, folder, either_plan
):
    table = current_state.table(folder)
    initial_days = {"corrected": 0, "neighbour": 0, "alone": 1, "untouched": 2}
    history_rows = [
        history_row(txn_id, day * DAY_SECONDS) for txn_id, day in initial_days.items()
    ]
    current_state.merge_history(
        table, "history", make_df(spark, HISTORY_SCHEMA, history_rows)
    )
    partitions_before = table.current_folders(spark)

    upserted_days = {"corrected": 3, "alone": 3, "new": 3}
    messages = [
        message(offset, txn_id, 3 * DAY_SECONDS)
        for offset, txn_id in enumerate(upserted_days)
    ]
    for batch in ("monday", "the same messages under another name"):
        current_state.merge_messages(
            table,
            batch,
            make_df(spark, MESSAGE_SCHEMA, [*messages, message(9, "untouched", 0)]),
        )

    expected = [
        record(txn_id, seconds=day * DAY_SECONDS)
        for txn_id, day in (initial_days | upserted_days).items()
    ]
    assert_same_rows(table.read(spark).select(*RecordSchema.load().kinds), expected)
    partitions_after = table.current_folders(spark)
    assert sorted(partitions_after) == ["2025-12-08", "2025-12-10", "2025-12-11"]
    assert partitions_after["2025-12-10"] == partitions_before["2025-12-10"]


def test_round_trips_distinguish_dropped_bytes_from_non_canonical_encodings(spark):
    valid_frame = encode_framed(record(customer=0))
    overlong_varint_frame = valid_frame[:8] + b"\x80\x00" + valid_frame[9:]
    values = [
        valid_frame,
        valid_frame + b"abc",
        overlong_varint_frame,
        valid_frame[:9],
        None,
    ]
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, [raw_message(0, value) for value in values]
    )
    assert_same_rows(
        fidelity.round_trips(messages_df, RecordSchema.load()),
        [
            (1, "identical", 1, 0),
            (1, "shortened", 1, 3),
            (1, "respelled", 1, 1),
            (1, "undecodable", 1, 4),
            (None, "undecodable", 1, 0),
        ],
    )


def test_reads_bronze_with_kafka_column_names_and_rejects_missing_value_column(
    spark, settings, folder
):
    append_parquet_file(
        f"{folder}/valueless", "key binary, timestamp timestamp", [(None, START)]
    )
    with pytest.raises(MissingValueColumnError):
        refine.run(spark, replace(settings, bronze_table=f"{folder}/valueless"))
    assert not Path(settings.silver_table).exists()
    append_parquet_file(
        settings.bronze_table,
        "value binary, timestamp timestamp",
        [(encode_framed(record()), 0)],
    )
    refine.run(spark, settings)
    assert to_tuples(refine.table(settings).read(spark)) == [history_row()]


def test_repair_fixes_recoverable_rows_and_quarantines_others_unchanged(spark, folder):
    invalid_cases = [
        ((None,) * 6, "transaction_id"),
        (("b", 1, 1.0, "  ", 1_765_152_000, 5), "currency"),
    ]
    invalid_cases += [
        (("c", 1, float("inf"), "usd", 0, 0), "amount"),
        (("d", 1, 1.0, "usd", 999_999_999, 0), "timestamp_ms"),
    ]
    rows = [("", -1, 0.0, " eur ", 1_765_152_000, None)] * 2 + [
        row for row, _ in invalid_cases
    ]
    repaired_df, quarantine_df = repair.repair(
        make_df(spark, HISTORY_SCHEMA, rows), f"{folder}/first"
    )
    assert to_tuples(repaired_df) == [("", -1, 0.0, "EUR", START // 1000, START)] * 2
    assert_same_rows(quarantine_df, [(*row, reason) for row, reason in invalid_cases])
    second_pass_df, _ = repair.repair(
        spark.read.parquet(repair.repaired_path(f"{folder}/first")), f"{folder}/second"
    )
    assert_same_rows(second_pass_df, repaired_df)
