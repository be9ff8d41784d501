"""Test every deterministic query against its reference SQL on sample, edge-case and empty tables."""

import pytest

from cupel import crosscheck
from cupel.discovery import find_queries
from tests.compare import assert_matches_sql

QUERIES = find_queries()

# SQL statements that are named after their result rather than the query.
SQL_NAME_BY_QUERY = {
    "medallion_daily_run": "topic_customer_spending",
    "medallion_crash_recovery": "topic_currency_stats",
    "publish_to_gold": "published_customer_spending",
    "source_lines_to_gold": "source_lines_currency_stats",
    "ttl_dedup_stream": "ttl_dedup",
}

# These cannot be expressed in SQL. They are tested against brute force, error bounds or held-out rows instead.
WITHOUT_SQL = {
    "approx_active_customers",
    "approx_amount_quantiles",
    "approx_heavy_customers",
    "approx_seen_id_screen",
    "currency_volume_forecast",
    "customer_erasure",
    "customer_lapse_model",
    "customer_segments",
    "gold_reader_compatibility",
}

# These use a different plan for skewed keys or when a join side is too large to broadcast.
WITH_TWO_PLANS = {
    "amount_outliers",
    "bronze_resume_from_offsets",
    "checkpoint_coverage_audit",
    "delivery_ack_audit",
    "duplicate_charge_clusters",
    "gold_base_currency",
    "inbox_topic_reconciliation",
    "partition_backlog",
    "publish_transactions",
    "republish_failed_deliveries",
    "schema_usage_daily",
    "silver_upsert",
    "source_system_stats",
    "spend_concentration",
    "stream_delivery_matching",
    "stream_silver_dedup",
    "stream_velocity_alerts",
    "ttl_blocked_duplicates",
    "ttl_customer_throttle",
    "ttl_dedup",
    "ttl_dedup_counts",
    "ttl_dedup_stream",
    "ttl_dedup_warm_start",
    "ttl_length_tradeoff",
}

STAGES = {
    "bronze_ingest",
    "gold_currency_stats",
    "gold_customer_spending",
    "gold_sql_top_customers",
    "medallion_daily_run",
    "publish_transactions",
    "silver_transactions",
}

WITH_SQL = QUERIES.keys() - WITHOUT_SQL


def check(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        crosscheck.sql(SQL_NAME_BY_QUERY.get(name, name)),
        data_dir,
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", sorted(WITH_SQL - STAGES))
def test_non_stage_queries_on_sample_tables(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", sorted(WITH_TWO_PLANS))
def test_edge_cases_with_large_table_plan(spark, hostile_dir, at_scale, name):
    check(spark, name, hostile_dir)


@pytest.mark.parametrize("name", sorted(WITH_TWO_PLANS))
def test_edge_cases_with_small_table_plan(spark, hostile_dir, name):
    check(spark, name, hostile_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_tables(spark, empty_dir, name):
    if name in WITH_SQL:
        check(spark, name, empty_dir)
    else:
        expected_counts = {
            "currency_volume_forecast": 3 * 168,
            "gold_reader_compatibility": 2,
            "customer_erasure": 4,
        }
        assert len(QUERIES[name](spark, empty_dir).collect()) == expected_counts.get(
            name, 0
        )
