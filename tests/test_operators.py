"""Tests for shared operators against brute-force results, covering both small-table and skew-aware plans."""

import math
import random
from collections import defaultdict
from itertools import accumulate, pairwise

from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    least,
    lit,
    md5,
    spark_partition_id,
    when,
)

from cupel.operators import skew
from cupel.operators.bloom import BloomTable
from cupel.operators.components import find_connected_components
from cupel.operators.percentiles import exact_percentiles
from cupel.operators.skew import HotKeys
from cupel.session import scoped_conf
from tests.compare import assert_same_rows
from tests.rows import make_df, to_tuples

ROW_SCHEMA = "name string, place int, value bigint"


def skewed_rows():
    rng = random.Random(0)
    names = ["hot"] * 20 + [None] * 10 + [f"n{i}" for i in range(30)]
    return [
        (rng.choice(names), position, rng.choice([None, *range(-9, 9)]))
        for position in rng.sample(range(600), 600)
    ]


def group_by_name(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


def test_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(600_000).select(
        when(col("id") < 200_000, -1).otherwise(col("id")).alias("key")
    )
    hot_keys = HotKeys.find(df, ["key"])
    assert to_tuples(hot_keys.hot(df).groupBy("key").count()) == [(-1, 200_000)]
    assert hot_keys.ordinary(df).count() == 400_000
    assert not HotKeys.find(spark.range(600_000), ["id"])


def test_large_hot_key_set_stays_a_dataframe(spark):
    df = spark.range(1_500).union(spark.range(2_000))
    with scoped_conf(spark, {skew.HOT_KEY_ROWS_CONF: "1"}):
        hot_keys = HotKeys.find(df, ["id"])
    assert not isinstance(hot_keys.hashes, list)
    assert (hot_keys.hot(df).count(), hot_keys.ordinary(df).count()) == (3_000, 500)


def test_salted_range_repartition_spreads_duplicate_rows(spark):
    duplicates_df = spark.range(8_000, numPartitions=8).select(
        least("id", lit(0)).alias("key")
    )
    partition_sizes_df = (
        skew.repartition_by_salted_range(duplicates_df, 4, "key")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in to_tuples(partition_sizes_df)) <= 4_000


def test_is_broadcastable_checks_measured_size_against_threshold(spark):
    with scoped_conf(spark, {skew.BROADCAST_BYTES_CONF: "1000"}):
        assert skew.is_broadcastable(
            make_df(spark, "text string", [("short",), (None,)])
        )
        assert not skew.is_broadcastable(
            make_df(spark, "text string", [("long" * 300,)])
        )
        assert not skew.is_broadcastable(
            make_df(spark, "texts array<string>", [(["long"] * 300,)])
        )
        assert not skew.is_broadcastable(spark.range(100))


def test_left_lookup_join_preserves_all_rows(spark, either_plan):
    labels = {"hot": "busy", "n1": "quiet", "absent": "unused"}
    rows = skewed_rows()
    lookup_df = make_df(spark, "name string, label string", labels.items())
    joined_df = skew.lookup_join(
        make_df(spark, ROW_SCHEMA, rows), lookup_df, ["name"], "left"
    )
    assert_same_rows(joined_df, [(*row, labels.get(row[0])) for row in rows])


def test_exact_percentiles(spark, either_plan):
    rows = [*skewed_rows(), ("single", 0, 5), ("only nulls", 0, None)]
    percentiles = {"lowest": 1, "median": 50, "high": 95, "highest": 100}
    expected = []
    for name, group in group_by_name(rows).items():
        if values := sorted(value for _, _, value in group if value is not None):
            percentile_values = [
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ]
            expected.append((name, len(values), *percentile_values))
    assert_same_rows(
        exact_percentiles(
            make_df(spark, ROW_SCHEMA, rows), ["name"], "value", percentiles
        ),
        expected,
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, either_plan):
    path_nodes = random.Random(0).sample(range(40), 40)
    star_edges = [(199, leaf) for leaf in range(100, 160)]
    edges = [
        *pairwise(path_nodes),
        *star_edges,
        (200, 201),
        (201, 202),
        (202, 200),
        (202, 200),
        (300, 300),
    ]
    components = [path_nodes, [199, *range(100, 160)], [200, 201, 202]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(
        find_connected_components(make_df(spark, "one bigint, other bigint", edges)),
        expected,
    )


def test_bloom_table_has_no_false_negatives_and_few_false_positives(spark, folder):
    keys_df = spark.range(100_000).select(
        "id", md5(col("id").cast("string")).alias("key")
    )
    BloomTable.build(keys_df.where("id < 50000"), "key", folder)
    membership_df = BloomTable.load(spark, folder).screen(keys_df, "key", "passes")
    true_positives, false_positives = membership_df.agg(
        *(count_if(expr(f"passes AND id {op} 50000")) for op in ("<", ">="))
    ).first()
    assert true_positives == 50_000
    assert false_positives < 250
