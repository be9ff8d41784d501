"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size, not with its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from cupel.operators.skew import lookup_join
from cupel.sources.scratch import truncate_lineage


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges as two columns of node IDs.

    Root nodes have no row of their own in the result.
    """
    canonical_df = _materialize_canonical_edges(edges_df)
    while not _is_star_forest(canonical_df):
        canonical_df = _materialize_canonical_edges(
            _small_star(_materialize_canonical_edges(_large_star(canonical_df)))
        )
    return canonical_df.withColumnRenamed("neighbour", "root")


def _materialize_canonical_edges(edges_df: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, drop self-loops and duplicates, and truncate lineage."""
    oriented_df = edges_df.select(
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("neighbour"),
    )
    return truncate_lineage(
        oriented_df.where(col("node") != col("neighbour")).distinct()
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``least``) of each ``node`` that has a smaller neighbour.

    Partial aggregation reduces a high-degree node to one row per task.
    """
    return truncate_lineage(
        edges_df.groupBy("node").agg(F.min("neighbour").alias("least"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup_join(
        edges_df,
        _find_min_neighbours(edges_df).toDF("neighbour", "least"),
        ["neighbour"],
        "left",
    )
    return joined_df.select("node", coalesce("least", "neighbour").alias("least"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges_df, _find_min_neighbours(edges_df), ["node"])
    return joined_df.select(explode(array("node", "neighbour")), "least")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("neighbour", "node")).alias("points", "name")
    )
    degrees_df = endpoints_df.groupBy("name").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees_df.where((col("points") == 1) & (col("degree") > 1)).isEmpty()
