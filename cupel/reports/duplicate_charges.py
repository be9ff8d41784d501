"""Detect charges retried under new transaction ids, which deduplication by id cannot catch.

Two ids are linked if they charge the same customer the same amount and currency within a minute. Pairwise edges are
never generated: a burst of such charges is already connected, so each id is only mapped to its burst. Only ids that
occur in multiple bursts need a connected-components search.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    monotonically_increasing_id,
    unix_micros,
    when,
)

from cupel.functions import clock
from cupel.functions.amounts import is_finite
from cupel.operators.components import find_connected_components
from cupel.operators.running import running_totals
from cupel.operators.skew import lookup_join
from cupel.sources.scratch import truncate_lineage
from cupel.sources.table import load

MAX_GAP = clock.MINUTE

_CHARGE_KEY = ["customer_id", "currency", "amount"]


def find_clusters(history: DataFrame) -> DataFrame:
    """Return each linked id with its cluster's minimum id and size. Links are followed transitively to any depth."""
    valid = history.dropna(
        subset=["transaction_id", *_CHARGE_KEY, "event_timestamp"]
    ).where(is_finite("amount"))
    ts = unix_micros("event_timestamp")
    charges = valid.select(
        "transaction_id",
        *_CHARGE_KEY,
        ts.alias("at"),
        clock.floor_div(ts, MAX_GAP).alias("slot")
    )

    burst_charges = lookup_join(
        charges, _find_burst_buckets(charges), [*_CHARGE_KEY, "slot"]
    )
    memberships = truncate_lineage(
        burst_charges.select("transaction_id", "burst").distinct()
    )
    # Connect all bursts that share a transaction id by linking each to the lowest-numbered one.
    edges = running_totals(
        memberships, ["transaction_id"], ["burst"], {"node": (F.min, col("burst"))}
    )
    components = find_connected_components(edges.select("burst", "node"))

    labeled = lookup_join(
        edges.where(col("burst") == col("node")), components, ["node"], "left"
    )
    members = truncate_lineage(
        labeled.select("transaction_id", coalesce("root", "node").alias("root"))
    )
    clusters = members.groupBy("root").agg(
        F.min("transaction_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(
        members, truncate_lineage(clusters.where(col("cluster_size") > 1)), ["root"]
    ).drop("root")


def duplicate_charge_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clusters of transaction ids that are likely duplicates of the same charge."""
    return find_clusters(load(spark, data_dir, "silver_history"))


def _find_burst_buckets(charges: DataFrame) -> DataFrame:
    """Return the one-minute buckets per charge key that belong to a burst of two or more rows, with a burst id.

    All rows in a bucket are within ``MAX_GAP`` of each other, so the window only needs one row per bucket.
    """
    buckets = charges.groupBy(*_CHARGE_KEY, "slot").agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        count("*").alias("rows"),
    )
    bucket_window = Window.partitionBy(*_CHARGE_KEY).orderBy("slot")
    adjacency_flags = {
        "joins_previous": col("first_at") - lag("last_at").over(bucket_window)
        <= MAX_GAP,
        "joins_next": lead("first_at").over(bucket_window) - col("last_at") <= MAX_GAP,
    }
    burst_buckets = (
        buckets.withColumns(adjacency_flags)
        .where((col("rows") > 1) | col("joins_previous") | col("joins_next"))
        .withColumn(
            "opens",
            when(col("joins_previous"), None).otherwise(monotonically_increasing_id()),
        )
        .select(
            *_CHARGE_KEY,
            "slot",
            last("opens", ignorenulls=True).over(bucket_window).alias("burst")
        )
    )
    # Burst ids are nondeterministic, so materialize them before anything depends on them.
    return truncate_lineage(burst_buckets)
