"""Tests for gold null handling, overwrites, incremental updates and external reader compatibility."""

import math
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from cupel.gold import aggregates, compatibility, history, incremental, rebuild, serving
from cupel.schemas.tables import HISTORY_SCHEMA, MESSAGE_SCHEMA
from cupel.sources.table import Table, load
from tests.compare import assert_same_rows
from tests.rows import make_df, history_row, append_parquet_file, message, to_tuples

SILVER_ROWS = [
    history_row("a", customer=1, amount=10.0),
    history_row("a", customer=1, amount=10.0),
    history_row(None, customer=1, amount=-5.0, currency="usd"),
    history_row("b", customer=2, amount=None, currency=""),
    history_row("", customer=3, amount=math.nan, currency="EUR"),
    (None,) * 6,
]
EXPECTED_CUSTOMERS = [
    (1, 15.0, 2, 5.0),
    (2, None, 1, None),
    (3, math.nan, 1, math.nan),
    (None, None, 0, None),
]
EXPECTED_CURRENCIES = [
    ("USD", 20.0, 2),
    ("usd", -5.0, 0),
    ("", None, 1),
    ("EUR", math.nan, 1),
    (None, None, 0),
]


def build_gold(spark, settings, rows=SILVER_ROWS):
    append_parquet_file(settings.silver_table, HISTORY_SCHEMA, rows)
    rebuild.run(spark, settings)


def test_aggregates_handle_nulls_duplicates_and_nan(spark):
    silver_df = make_df(spark, HISTORY_SCHEMA, SILVER_ROWS)
    assert_same_rows(aggregates.customer_spending(silver_df), EXPECTED_CUSTOMERS)
    assert_same_rows(aggregates.currency_stats(silver_df), EXPECTED_CURRENCIES)


def test_rebuild_overwrites_data_and_schema_and_is_readable_without_spark(
    spark, settings
):
    rebuild.overwrite_gold_table(settings, rebuild.CUSTOMER_TABLE_NAME, spark.range(5))
    build_gold(spark, settings)
    rebuild.run(spark, settings)
    for name, expected in {
        rebuild.CUSTOMER_TABLE_NAME: EXPECTED_CUSTOMERS,
        rebuild.CURRENCY_TABLE_NAME: EXPECTED_CURRENCIES,
    }.items():
        table = rebuild.table(settings, name)
        assert_same_rows(table.read(spark), expected)
        assert_same_rows(
            duckdb.read_parquet(f"{table.path}/*.parquet").fetchall(), expected
        )


def test_delta_tables_are_written_with_base_protocol(spark, settings, monkeypatch):
    write_options = {}
    monkeypatch.setattr(
        Table,
        "overwrite",
        lambda table, df, options: write_options.update(options, format=table.format),
    )
    rebuild.overwrite_gold_table(
        replace(settings, table_format="delta"),
        rebuild.CURRENCY_TABLE_NAME,
        spark.range(1),
    )
    assert write_options == {
        "format": "delta",
        "delta.minReaderVersion": "1",
        "delta.minWriterVersion": "2",
        "delta.columnMapping.mode": "none",
        "delta.enableDeletionVectors": "false",
    }


def test_catalog_registration_reflects_overwrite_without_copying_or_deleting_data(
    spark, settings
):
    settings = replace(settings, gold_database="crawled")
    build_gold(spark, settings)
    serving.register_gold_tables(spark, settings)
    query = "SELECT * FROM customer_spending_summary WHERE customer_id = :id"
    assert (
        to_tuples(serving.sql(spark, settings, query, {"id": 1}))
        == EXPECTED_CUSTOMERS[:1]
    )

    rebuild.overwrite_gold_table(
        settings,
        rebuild.CUSTOMER_TABLE_NAME,
        rebuild.aggregate_customer_activity(
            make_df(spark, HISTORY_SCHEMA, SILVER_ROWS)
        ),
    )
    serving.register_gold_tables(spark, settings)
    result_df = serving.sql(spark, settings, query, {"id": 1})
    assert "avg_transaction_value" not in result_df.columns
    assert result_df.first().currency_count == 2
    assert all(
        rebuild.table(settings, rebuild.CUSTOMER_TABLE_NAME).path in file
        for file in result_df.inputFiles()
    )
    assert spark.catalog.currentDatabase() == "default"


def test_gold_tables_pass_compatibility_audit_across_rebuilds(spark, settings):
    build_gold(spark, settings)
    for _ in range(2):
        audit_df = compatibility.audit_gold(spark, settings)
        result_df = audit_df.select(
            "table_name",
            "format",
            "min_reader_version",
            "outside_row_count",
            "readable",
        )
        assert_same_rows(
            result_df,
            [
                (name, "parquet", None, n, True)
                for name, n in zip(rebuild.TABLE_NAMES, (4, 5))
            ],
        )
        rebuild.run(spark, settings)


def test_int96_timestamps_fail_audit_and_gold_writer_avoids_them(spark, settings):
    table = rebuild.table(settings, "odd name 100%")
    timestamped_df = rebuild.aggregate_customer_activity(
        make_df(spark, HISTORY_SCHEMA, SILVER_ROWS)
    )
    table.overwrite(timestamped_df)
    assert not compatibility.audit_table(spark, "plain", table).first().readable
    rebuild.overwrite_gold_table(settings, "odd name 100%", timestamped_df)
    assert compatibility.audit_table(spark, "released", table).first().readable


def test_current_customer_versions_match_gold_aggregates(spark, sample_dir):
    silver_df = load(spark, sample_dir, "silver_history")
    current_df = (
        history.customer_versions(silver_df)
        .where("valid_until IS NULL")
        .drop("valid_from", "valid_until")
    )
    assert_same_rows(current_df, aggregates.customer_spending(silver_df))


def test_incremental_merge_writes_only_customers_in_batch(spark, folder):
    table = incremental.get_customer_table(folder)
    for batch, customer_count in {"history": 5_000, "small": 20}.items():
        existing_files = set(Path(folder).rglob("*.parquet"))
        rows = [
            history_row(customer=customer_id) for customer_id in range(customer_count)
        ] * 2
        incremental.merge_customers(table, batch, make_df(spark, HISTORY_SCHEMA, rows))
        new_files = set(Path(folder).rglob("*.parquet")) - existing_files
        assert (
            sum(pq.read_metadata(file).num_rows for file in new_files) == customer_count
        )


def test_incremental_merge_is_idempotent_and_matches_full_recompute(spark, folder):
    table = incremental.get_customer_table(folder)
    for batch, rows in [
        ("old", SILVER_ROWS[::2]),
        ("new", SILVER_ROWS[1::2]),
        ("new", SILVER_ROWS[1::2]),
        ("idle", []),
    ]:
        incremental.merge_customers(table, batch, make_df(spark, HISTORY_SCHEMA, rows))
    assert_same_rows(
        aggregates.as_customer_spending(table.read(spark)), EXPECTED_CUSTOMERS
    )


def test_late_message_restates_only_its_date_partition(spark, folder):
    table = incremental.get_daily_table(folder)
    incremental.load_daily_history(
        table,
        "history",
        make_df(spark, HISTORY_SCHEMA, [history_row(), history_row(seconds=86_400)]),
    )
    partitions_before = table.current_folders(spark)
    incremental.restate_daily_stats(
        table,
        "late",
        make_df(spark, MESSAGE_SCHEMA, [message(0, seconds=86_399, currency="EUR")]),
    )

    assert table.current_folders(spark)["2025-12-09"] == partitions_before["2025-12-09"]
    report_df = incremental.build_daily_report(table.read(spark))
    daily_stats = [
        (row.event_date.day, row.currency, row.added_count, row.restated)
        for row in report_df.collect()
    ]
    assert sorted(daily_stats) == [
        (8, "EUR", 1, True),
        (8, "USD", 0, True),
        (9, "USD", 0, False),
    ]
