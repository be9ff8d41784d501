"""Tests that sketch estimates stay within their documented error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pytest

from cupel import crosscheck
from cupel.operators.bloom import BloomTable
from cupel.sketches import active_customers, amount_quantiles, heavy_customers, seen_ids
from cupel.sources.table import load
from tests.compare import run_sql
from tests.rows import make_df, to_tuples

RECORDS = f"(SELECT * FROM ({crosscheck.sql('decoded_messages')}) WHERE decoded)"

EXACT_CUSTOMERS = """
SELECT currency, grain, CASE grain WHEN 'day' THEN day WHEN 'month' THEN date_trunc('month', day)::DATE END,
       count(*), count(DISTINCT customer_id)
FROM (SELECT *, (event_timestamp AT TIME ZONE 'UTC')::DATE AS day, unnest(['day', 'month', 'all']) AS grain
      FROM silver_history)
WHERE customer_id IS NOT NULL AND currency IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
"""


@pytest.fixture(params=["large_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:3]: row[3:] for row in to_tuples(run_sql(EXACT_CUSTOMERS, data_dir))
    }
    estimates = to_tuples(active_customers.approx_active_customers(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(exact_counts.keys())
    for *group_key, row_count, estimate in estimates:
        exact_row_count, customer_count = exact_counts[tuple(group_key)]
        assert row_count == exact_row_count
        assert estimate >= 1 and abs(estimate - customer_count) <= max(
            2, 0.05 * customer_count
        )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = "SELECT currency, list(amount ORDER BY amount) FROM silver_history WHERE isfinite(amount) GROUP BY ALL"
    sorted_amounts = dict(to_tuples(run_sql(query, data_dir)))
    estimates = to_tuples(amount_quantiles.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == 7 * len(sorted_amounts)
    for currency, percentile, count, estimate in estimates:
        min_rank = bisect_left(sorted_amounts[currency], estimate) + 1
        max_rank = bisect_right(sorted_amounts[currency], estimate)
        tolerance = 0.001 * count + 1
        assert count == len(sorted_amounts[currency]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_quantile_error_bound_holds_after_two_level_merge(spark):
    count = 600_000
    # Each amount equals its rank, and each partition holds a different range of amounts.
    history_df = spark.range(1, count + 1, numPartitions=24).selectExpr(
        "'USD' AS currency", "double(id) AS amount"
    )
    estimates = to_tuples(amount_quantiles.estimate_quantiles(history_df, mergers=5))
    assert sorted(row[1] for row in estimates) == list(amount_quantiles.PERCENTILES)
    for _, percentile, amount_count, estimate in estimates:
        assert (
            amount_count == count
            and abs(estimate - count * percentile / 100) <= 0.001 * count
        )


def test_heavy_hitters_include_all_frequent_customers_and_exclude_rare_ones(
    spark, data_dir
):
    exact_counts = dict(
        to_tuples(
            run_sql(
                f"SELECT customer_id, count(*) FROM {RECORDS} GROUP BY ALL", data_dir
            )
        )
    )
    total = sum(exact_counts.values())
    heavy_hitters = to_tuples(heavy_customers.approx_heavy_customers(spark, data_dir))
    assert {
        customer_id
        for customer_id, count in exact_counts.items()
        if count >= 0.001 * total
    } <= {row[0] for row in heavy_hitters}
    for customer_id, estimate, decoded_count in heavy_hitters:
        assert decoded_count == total
        assert (
            exact_counts[customer_id] >= 0.0005 * total
            and abs(estimate - exact_counts[customer_id]) <= 0.0005 * total
        )


def test_summary_stays_bounded_when_customers_far_outnumber_counters(spark, folder):
    rng, exact_counts, max_counters = random.Random(0), Counter(), 9
    summaries = heavy_customers.summary_table(folder)
    for batch_id in range(3):
        batch_counts = Counter(
            int(rng.paretovariate(0.5)) + batch_id for _ in range(1_000)
        )
        exact_counts += batch_counts
        partition_counts = heavy_customers.count_per_partition(
            make_df(spark, "customer_id int", zip(batch_counts.elements())),
            max_counters,
        )
        summaries.write(
            batch_id,
            heavy_customers.merge_counts(
                summaries.read_batch(spark, batch_id - 1),
                partition_counts,
                max_counters,
            ),
        )
    summary = summaries.read_last(spark).first()
    counters = dict(summary.counters)
    assert (
        summary.decoded_count == 3_000
        and len(counters) <= max_counters < len(exact_counts) / 10
    )
    assert all(
        0 <= count - counters.get(customer_id, 0) <= 3_000 / (max_counters + 1)
        for customer_id, count in exact_counts.items()
    )


def test_seen_id_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    history_ids = {
        txn_id
        for (txn_id,) in to_tuples(
            run_sql("SELECT transaction_id FROM silver_history", data_dir)
        )
    }
    exact_counts = dict(
        to_tuples(
            run_sql(
                f"SELECT transaction_id, count(*) FROM {RECORDS} GROUP BY ALL", data_dir
            )
        )
    )
    results = to_tuples(seen_ids.approx_seen_id_screen(spark, data_dir))
    maybe_seen_ids = {txn_id for txn_id, _, maybe_seen in results if maybe_seen}
    assert sorted(row[:2] for row in results) == sorted(exact_counts.items())
    assert (
        history_ids & exact_counts.keys()
        and history_ids & exact_counts.keys() <= maybe_seen_ids
    )
    assert (
        len(maybe_seen_ids - history_ids)
        <= 0.01 * len(exact_counts.keys() - history_ids) + 10
    )


def test_bloom_table_is_much_smaller_than_raw_ids(spark, large_dir, folder):
    BloomTable.build(load(spark, large_dir, "silver_history"), "transaction_id", folder)
    ((id_bytes,),) = to_tuples(
        run_sql(
            "SELECT sum(strlen(transaction_id))::BIGINT FROM silver_history", large_dir
        )
    )
    assert (
        sum(file.stat().st_size for file in Path(folder).rglob("*.parquet"))
        < id_bytes / 10
    )
