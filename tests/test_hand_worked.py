"""Tests for reports and audits against hand-calculated results on a small synthetic dataset."""

import math
from datetime import date

import pytest

from cupel.discovery import find_queries
from tests.compare import assert_same_rows
from tests.hostile import write_table
from tests.plain_avro import encode_framed
from tests.rows import START, at, history_row, message, raw_message, record, submission

WEEK = 7 * 86_400
TOPIC = "transactions"
MILLIS = START // 1000
MONTH, FIRST, SECOND, THIRD = (date(2025, 12, day) for day in (1, 8, 15, 22))

TABLES = {
    "silver_history": [
        *[history_row("a", 0, customer=1, amount=10.0)] * 2,
        history_row("b", 60, customer=1, amount=10.0),
        history_row("c", 121, customer=1, amount=10.0),
        history_row("d", WEEK, customer=1, amount=30.0),
        history_row("d", WEEK + 1, customer=2, amount=20.0, currency=" eur"),
        history_row(None, 2 * WEEK, customer=2, amount=10.0, currency="EUR"),
        ("e", 2, None, "USD", None, None),
        (None,) * 6,
    ],
    # Each non-null message value is 26 bytes.
    "topic_messages": [
        *[message(0, "a", customer=1, amount=5.0)] * 2,
        raw_message(1, None, 10),
        raw_message(2, encode_framed(record("z", customer=3, amount=2.0)), 301),
        message(5, "z", 400, customer=3, amount=2.0),
    ],
    "producer_inbox": [
        submission(1, 0, "a"),
        submission(2, 10, "a", amount=2.0),
        submission(3, 3600, "a"),
        submission(4, 20, "z", amount=None),
        submission(5, 30, "z"),
    ],
    "delivery_reports": [
        ("a", at(0), TOPIC, 0, 0, None),
        ("b", at(5), TOPIC, 0, 1, None),
        ("b", at(9), TOPIC, 0, 1, None),
        ("c", at(6), TOPIC, 0, 2, None),
        ("d", at(7), TOPIC, 0, 3, None),
        ("e", at(1), TOPIC, 0, None, "timed out after 30 s"),
        ("e", at(2), TOPIC, None, None, "timed out after 5 s: broker gone"),
    ],
    "checkpoint_ranges": [
        (1, START, TOPIC, 0, 0, 2, START),
        (2, START, TOPIC, 0, 2, 6, None),
    ],
    "schema_versions": [(1, "transactions-value", 1, "{}", START)],
    "exchange_rates": [
        (1, "EUR", SECOND, 1.1),
        (2, "EUR", SECOND, 1.2),
        (3, "EUR", FIRST, 1.3),
        (4, "EUR", THIRD, math.nan),
        (5, "EUR", date(2025, 12, 23), 1.4),
    ],
}

EXPECTED_RESULTS = {
    "currency_volume_rollup": [
        ("USD", "day", FIRST, 40.0, 4, 1),
        ("USD", "day", SECOND, 30.0, 1, 1),
        *(("USD", *period, 70.0, 5, 1) for period in [("month", MONTH), ("all", None)]),
        *(
            (" eur", *period, 20.0, 1, 1)
            for period in [("day", SECOND), ("month", MONTH), ("all", None)]
        ),
        *(
            ("EUR", *period, 10.0, 0, 1)
            for period in [("day", THIRD), ("month", MONTH), ("all", None)]
        ),
    ],
    "currency_volume_trend": [
        ("USD", FIRST, 40.0, 40 / 7, 40.0, None),
        ("USD", SECOND, 30.0, 30 / 7, 70.0, 40.0),
        (" eur", SECOND, 20.0, 20 / 7, 20.0, None),
        ("EUR", THIRD, 10.0, 10 / 7, 10.0, None),
    ],
    "customer_cohort_retention": [
        (cohort, week, 1, 1, 1.0) for cohort in (FIRST, SECOND) for week in (0, 1)
    ],
    "customer_currency_breakdown": [
        (1, 70.0, 0.0, 0.0, 0, "USD"),
        (2, 0.0, 30.0, 0.0, 0, "EUR"),
    ],
    "duplicate_charge_clusters": [("a", "a", 2), ("b", "a", 2)],
    "spend_concentration": [(1, 70.0, 1, 1, 0.7), (2, 30.0, 2, 6, 1.0)],
    "top_customers_per_currency": [
        (MONTH, "USD", 1, 1, 70.0, 5),
        (MONTH, " eur", 1, 2, 20.0, 1),
        (MONTH, "EUR", 1, 2, 10.0, 0),
    ],
    "conflicting_transaction_ids": [
        ("d", 2, 2, "customer_id,amount,currency,timestamp_ms")
    ],
    "silver_column_profile": [
        ("transaction_id", 9, 2, 5, 7),
        ("customer_id", 9, 1, 2, 0),
        ("amount", 9, 2, 3, 0),
        ("currency", 9, 1, 3, 1),
        ("timestamp_ms", 9, 2, 6, 0),
        ("event_timestamp", 9, 2, 6, 0),
    ],
    "event_time_audit": [
        (FIRST, "on_time", 2, MILLIS, MILLIS + 400_000),
        (FIRST, "within_hour", 1, MILLIS, MILLIS),
    ],
    "gold_duplicate_inflation": [
        ("USD", 70.0, 6, 60.0, 5, 1),
        (" eur", 20.0, 1, None, 0, 1),
        ("EUR", 10.0, 0, 10.0, 0, 0),
        (None, None, 0, None, 0, 0),
    ],
    "gold_sql_top_customers": [(1, 1, 70.0, 5, 5 / 7), (2, 2, 30.0, 2, 2 / 7)],
    "gold_customer_history": [
        (1, FIRST, SECOND, 40.0, 4, 10.0),
        (1, SECOND, None, 70.0, 5, 14.0),
        (2, None, SECOND, None, 1, None),
        (2, SECOND, THIRD, 20.0, 2, 20.0),
        (2, THIRD, None, 30.0, 2, 15.0),
        (None, None, None, None, 0, None),
    ],
    "gold_change_feed": [
        (1, "update", 5, 7, 70.0, 80.0),
        (3, "insert", None, 2, None, 4.0),
    ],
    "gold_base_currency": [
        (1, 70.0, 14.0, 5, 0),
        (2, 12.0, 12.0, 1, 2),
        (None, None, None, 0, 1),
    ],
    "partition_backlog": [(TOPIC, 0, 4, 1.0, 5, 2, 2, 52, at(301))],
    "schema_usage_daily": [
        (FIRST, 1, "transactions-value", 1, 3, 78, 0.75),
        (FIRST, None, None, None, 1, 0, 0.25),
    ],
    "delivery_ack_audit": [
        ("b", TOPIC, 0, 1, "unreadable", at(5)),
        ("c", TOPIC, 0, 2, "other_id", at(6)),
        ("d", TOPIC, 0, 3, "missing", at(7)),
    ],
    "delivery_outcomes_daily": [
        (FIRST, TOPIC, None, 5, 1, at(0), at(9)),
        (FIRST, TOPIC, "timed out after # s", 2, 1, at(1), at(2)),
    ],
    "inbox_topic_reconciliation": [("a", 2, 1, "missing"), ("z", 1, 2, "surplus")],
    "source_system_stats": [(FIRST, "web_pos", 5, 1, 3, 20_000, 3_600_000)],
    "ttl_length_tradeoff": [
        (300, 3, 1, 1, 1),
        (3600, 3, 1, 1, 1),
        (21_600, 2, 2, 0, 1),
        (86_400, 2, 2, 0, 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_results(spark, tmp_path, name):
    for table_name, rows in TABLES.items():
        write_table(tmp_path, table_name, rows)
    assert_same_rows(find_queries()[name](spark, str(tmp_path)), EXPECTED_RESULTS[name])


def test_outliers_are_strictly_outside_3x_iqr_fences_and_require_min_group_size(
    spark, tmp_path
):
    amounts_by_customer = {
        1: [-21, 10, 12, 14, 16, 20, 50, 51],
        2: [1, 1, 1, 1, 1, 1, 999],
    }
    rows = [
        history_row(customer=customer_id, amount=float(amount))
        for customer_id, amounts in amounts_by_customer.items()
        for amount in amounts
    ]
    write_table(tmp_path, "silver_history", rows)
    expected = [
        ("t1", 1, "USD", -21.0, 10.0, 20.0, "low"),
        ("t1", 1, "USD", 51.0, 10.0, 20.0, "high"),
    ]
    assert_same_rows(find_queries()["amount_outliers"](spark, str(tmp_path)), expected)
