"""Test that erasure removes the requested customers from every file and leaves all other data unchanged."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cupel.gold import rebuild
from cupel.plans import erasure, stages
from cupel.plans.control_totals import ReconciliationError
from cupel.schemas.tables import (
    ERASURE_REQUEST_SCHEMA,
    MESSAGE_SCHEMA,
    REGISTRY_ENTRY_SCHEMA,
)
from cupel.silver.decoding import silver_rows
from cupel.sources.table import Table
from tests.plain_avro import TRANSACTION_SCHEMA, make_record_schema
from tests.rows import (
    START,
    make_df,
    append_parquet_file,
    message,
    raw_message,
    to_tuples,
)

# A newer schema version with a wider customer id, incompatible with the transaction reader schema.
REORDERED_SCHEMA = make_record_schema(customer_id="long", transaction_id="string")
RETAINED_MESSAGES = [message(0, "stays", customer=1), raw_message(1, None)]
ERASED_MESSAGES = [message(2, "secret", customer=2, currency="XXX")] * 2

# Customer 2 ** 32 encoded with the newer schema and a deliberately corrupted magic byte.
ERASED_MESSAGES += [raw_message(3, b"\x07\0\0\0\2\x80\x80\x80\x80\x20\x02s")]


@pytest.fixture
def erase(spark, settings):
    requests = make_df(
        spark,
        ERASURE_REQUEST_SCHEMA,
        [
            (n, customer_id, START)
            for n, customer_id in enumerate([2, 2, None, 2**32, 9])
        ],
    )
    versions = [
        (n, "s", n, json.dumps(schema), START)
        for n, schema in [(1, TRANSACTION_SCHEMA), (2, REORDERED_SCHEMA)]
    ]
    return lambda: to_tuples(
        erasure.erase_customers(
            spark, settings, requests, make_df(spark, REGISTRY_ENTRY_SCHEMA, versions)
        )
    )


@pytest.fixture
def lake(spark, settings):
    append_parquet_file(
        settings.bronze_table, MESSAGE_SCHEMA, RETAINED_MESSAGES + ERASED_MESSAGES
    )
    silver_rows(spark.read.parquet(settings.bronze_table)).write.parquet(
        settings.silver_table
    )
    rebuild.run(spark, settings)


def test_erasure_removes_customers_from_all_files_and_is_idempotent(
    lake, erase, folder
):
    assert erase() == [
        ("bronze", 5, 2, 104, 74, 30),
        ("silver", 5, 3, 3, 2, 1),
        ("gold_customer", 3, 2, 3, 2, 1),
        ("gold_currency", 3, 2, 3, 2, 1),
    ]
    rows = [
        row
        for file in Path(folder).rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert not any(
        row.get("customer_id") == 2 or row.get("currency") == "XXX" for row in rows
    )
    assert sorted(row["msg_offset"] for row in rows if "msg_offset" in row) == [0, 1]
    assert all(
        before == after and erased == 0 for _, before, after, _, erased, _ in erase()
    )


def test_erasure_fails_if_retained_row_is_modified(lake, erase, monkeypatch):
    overwrite = Table.overwrite
    monkeypatch.setattr(
        Table,
        "overwrite",
        lambda table, df: overwrite(table, df.replace("transactions", "other")),
    )
    with pytest.raises(ReconciliationError, match="rows that were to stay"):
        erase()


def test_rejects_streaming_sink_tables(spark, settings, erase):
    append_parquet_file(settings.topic_folder, MESSAGE_SCHEMA, RETAINED_MESSAGES)
    stages.DAILY_STAGES["bronze"](spark, settings)
    with pytest.raises(ValueError, match="no stream appends"):
        erase()
