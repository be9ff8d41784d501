"""Tests for plan properties that drive cost at scale: column pruning, shuffles, Python UDFs and join strategies."""

import re

import pytest

from cupel.bronze import frames
from cupel.gold import aggregates, inflation
from cupel.operators.skew import lookup_join
from cupel.producer import audits, dedup
from cupel.reports import currencies, customers
from cupel.silver import decoding
from cupel.sketches import amount_quantiles
from cupel.sources.table import load


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def messages(spark, sample_dir):
    return load(spark, sample_dir, "topic_messages")


@pytest.fixture
def history(spark, sample_dir):
    return load(spark, sample_dir, "silver_history")


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def columns_read(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_silver_reads_only_value_column_without_shuffle(messages, plan_of):
    plan = plan_of(decoding.silver_rows(messages))
    assert columns_read(plan) == [{"msg_value"}]
    assert "Exchange" not in steps(plan)


def test_filtering_on_decoded_fields_decodes_once(messages, plan_of):
    plan = plan_of(
        decoding.transactions(messages).where("amount > 0 AND currency = 'USD'")
    )
    assert [operator for operator in steps(plan) if "Python" in operator] == [
        "ArrowEvalPython"
    ]


def test_headers_are_split_without_python_udf(messages, plan_of):
    assert set(steps(plan_of(frames.split_frames(messages)))) == {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_gold_prunes_columns_and_partially_aggregates_before_shuffle(history, plan_of):
    plan = plan_of(aggregates.customer_spending(history))
    assert columns_read(plan) == [{"transaction_id", "customer_id", "amount"}]
    assert steps(plan)[:4] == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]


def test_dedup_with_cached_ids_uses_one_shuffle_and_no_join(spark, sample_dir, plan_of):
    inbox_df = load(spark, sample_dir, "producer_inbox")
    cached_ids_df = load(spark, sample_dir, "cached_ids")
    plan = plan_of(dedup.TRANSACTION_DEDUP_RULE.accepted(inbox_df, cached_ids_df))
    assert steps(plan).count("Exchange") == 1
    assert "Join" not in plan and "PushedFilters: [IsNotNull(transaction_id)" in plan


def test_top_customers_applies_window_group_limit_before_shuffle(history, plan_of):
    operators = steps(plan_of(customers.monthly_leaders(history)))
    assert "Exchange" in operators[operators.index("WindowGroupLimit") :]


def test_rollup_scans_once_for_all_grains(history, plan_of):
    rollup_df = currencies.rollup(history)
    rollup_df.collect()
    final_plan = plan_of(rollup_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_lookup_join_broadcasts_only_small_tables(request, history, plan_of):
    totals_df = aggregates.customer_spending(history)
    assert "BroadcastExchange" in steps(
        plan_of(lookup_join(history, totals_df, ["customer_id"]))
    )
    request.getfixturevalue("at_scale")
    assert "BroadcastExchange" not in steps(
        plan_of(lookup_join(history, totals_df, ["customer_id"]))
    )


def test_multiple_ttls_are_evaluated_in_one_shuffle(spark, sample_dir, plan_of):
    operators = steps(
        plan_of(
            dedup.TRANSACTION_DEDUP_RULE.trials(
                load(spark, sample_dir, "producer_inbox"), dedup.TTL_CHOICES
            )
        )
    )
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        operators.count("MapInArrow"),
    ) == (1, 1, 1)


def test_duplicate_inflation_uses_two_scans_and_no_join(history, plan_of):
    plan = plan_of(inflation.duplicate_inflation(history))
    assert steps(plan).count("Scan") == 2 and "Join" not in plan


def test_delivery_ack_audit_deduplicates_without_sort_aggregate(
    spark, sample_dir, plan_of
):
    assert "SortAggregate" not in steps(
        plan_of(audits.delivery_ack_audit(spark, sample_dir))
    )


def test_quantile_sketches_are_merged_in_two_levels(history, plan_of):
    plan = plan_of(amount_quantiles.estimate_quantiles(history))
    assert columns_read(plan) == [{"amount", "currency"}]
    assert steps(plan).count("Exchange") == 2
