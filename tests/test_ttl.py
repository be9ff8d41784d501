"""Tests for TTL deduplication against a pure-Python reference that tracks expiry times in a dict."""

import random

import pytest
from pyspark.sql.functions import col, lit, pmod, timestamp_micros, xxhash64

from cupel.operators import ttl
from cupel.operators.skew import HOT_KEY_ROWS_CONF, HotKeys
from cupel.operators.ttl import TtlRule
from cupel.operators.ttl_batches import BatchTtlDeduplicator
from cupel.session import scoped_conf
from tests.compare import assert_same_rows
from tests.rows import make_df, to_tuples

ROW_SCHEMA = "name string, at timestamp, number bigint"
STATE_SCHEMA = "name string, expires_at timestamp"
TTL = 3_600
RULE = TtlRule(key="name", time="at", tie_break=("number",), ttl_micros=TTL)


def reference_holders(rows, state=()):
    """Yield each null-free row with the ID of the accepted row whose TTL covers it, or None if a state entry does."""
    holders = {key: (expires_at, None) for key, expires_at in state}
    for key, time, row_id in sorted(
        (row for row in rows if None not in row), key=lambda row: row[1:]
    ):
        if key not in holders or holders[key][0] <= time:
            holders[key] = time + TTL, row_id
        yield key, time, row_id, holders[key][1]


def reference_accepted_rows(rows, state=()):
    return {
        (key, time, row_id)
        for key, time, row_id, holder_id in reference_holders(rows, state)
        if holder_id == row_id
    }


def random_rows(seed):
    """Generate rows with dense and sparse keys, timestamp ties, exact TTL boundaries, duplicates and nulls."""
    rng = random.Random(seed)
    rows = [
        ("dense", rng.randrange(-5 * TTL, 15 * TTL), row_id) for row_id in range(3_000)
    ]
    rows += [
        ("grid", rng.randrange(60) * TTL // 4 + rng.choice([-1, 0, 0, 1]), row_id)
        for row_id in range(400)
    ]
    rows += [("instant", 17, row_id) for row_id in rng.sample(range(200), 200)]
    rows += [
        (f"id{rng.randrange(150)}", rng.randrange(8) * TTL // 2, row_id)
        for row_id in range(600)
    ]
    return (
        rows + [("copy", 5, 1)] * 100 + [(None, 0, 0), ("untimed", None, 0), ("", 0, 0)]
    )


def test_dropped_duplicates_do_not_extend_ttl(spark):
    rows = [
        ("t1", time, row_id)
        for row_id, time in enumerate([0, 1800, 3599, 3600, 5000, 7300])
    ]
    assert sorted(
        time
        for _, time, _ in to_tuples(RULE.accepted(make_df(spark, ROW_SCHEMA, rows)))
    ) == [0, 3600, 7300]


@pytest.mark.parametrize("seed", [0, 1])
def test_rule_matches_reference_implementation(spark, either_plan, seed):
    rows = random_rows(seed)
    state = [
        ("dense", 2 * TTL + 7),
        ("grid", TTL),
        ("id1", TTL),
        ("id2", 99 * TTL),
        ("unseen", TTL),
    ] * seed
    input_df = make_df(spark, ROW_SCHEMA, rows)
    state_df = make_df(spark, STATE_SCHEMA, state)
    assert_same_rows(
        RULE.accepted(input_df, state_df), reference_accepted_rows(rows, state)
    )
    with_holder_df = RULE.with_holder(input_df, state_df).withColumn(
        "holder", col("holder.number")
    )
    assert_same_rows(with_holder_df, reference_holders(rows, state))


def test_hot_key_is_pruned_to_few_candidates_before_final_task(spark, monkeypatch):
    event_time = timestamp_micros(pmod(xxhash64("id"), lit(24 * 10**9)))
    df = spark.range(300_000).select(
        lit("stuck").alias("name"), event_time.alias("at"), col("id").alias("number")
    )
    rule = TtlRule("name", "at", ("number",), ttl_micros=10**9)
    monkeypatch.setattr("cupel.operators.ttl.slice_count", lambda *_: 8)
    assert rule._candidates(*rule._offered(df, store=None)).count() < 3_000


def test_hot_key_spanning_many_ttls_is_split_across_tasks(spark, monkeypatch):
    def with_row_limit(batches, key, original_whole_keys=ttl._whole_keys):
        for batch in original_whole_keys(batches, key):
            if len(batch) > 8_000:
                raise MemoryError(f"{len(batch)} rows of one key in one task")
            yield batch

    rng = random.Random(0)
    rows = [
        ("stuck", rng.randrange(365 * 24 * TTL), row_id) for row_id in range(40_000)
    ]
    monkeypatch.setattr(ttl, "_whole_keys", with_row_limit)
    monkeypatch.setattr("cupel.operators.skew._MAX_SLICE_ROWS", 5_000)
    with scoped_conf(spark, {HOT_KEY_ROWS_CONF: "500"}):
        assert_same_rows(
            RULE.accepted(make_df(spark, ROW_SCHEMA, rows)),
            reference_accepted_rows(rows),
        )


def test_multiple_passes_over_hot_key_preserve_all_accepted_rows(
    spark, at_scale, monkeypatch
):
    original_find = HotKeys.find
    monkeypatch.setattr(
        HotKeys,
        "find",
        lambda df, keys: HotKeys(keys, original_find(df, keys).hashes, 70_000_000),
    )
    rows = random_rows(2)
    assert_same_rows(
        RULE.accepted(make_df(spark, ROW_SCHEMA, rows)), reference_accepted_rows(rows)
    )


def test_batch_state_retains_live_keys_and_evicts_expired_keys(spark, folder):
    batches = [
        [("a", 0, 0), ("b", 10, 1)],
        [],
        [("a", TTL - 1, 2), ("c", TTL, 3)],
        [("a", TTL, 4), ("b", TTL + 9, 5)],
    ]
    deduplicator = BatchTtlDeduplicator(
        RULE, folder, make_df(spark, ROW_SCHEMA, []).schema
    )
    for batch_id in [0, 1, 2, 2, 3]:
        rows = batches[batch_id]
        deduplicator.accept(
            batch_id,
            make_df(spark, ROW_SCHEMA, rows),
            (rows[0][1], rows[-1][1]) if rows else (None, None),
        )
    assert_same_rows(
        deduplicator.accepted.read(spark), reference_accepted_rows(sum(batches, []))
    )
    assert_same_rows(
        deduplicator.live_keys.read_batch(spark, 2), [("b", TTL + 10), ("c", 2 * TTL)]
    )


def test_ttl_must_be_positive():
    with pytest.raises(ValueError):
        TtlRule("name", "at", (), ttl_micros=0)
