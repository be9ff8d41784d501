"""Amount percentiles per currency, which show typical and extreme transactions better than a mean does."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
)

from cupel.functions.amounts import is_finite
from cupel.sources.table import load

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A KLL sketch of this size takes at most 200 KB. The rank error over n amounts is within n / 2,700 at 99% confidence.
_SKETCH_SIZE = 8_192

# Number of salt buckets for merging each currency's sketches, which bounds the fan-in of the final merge.
_MERGE_BUCKETS = 512


def estimate_quantiles(history: DataFrame, mergers: int = _MERGE_BUCKETS) -> DataFrame:
    """Return one row per currency and percentile. Each estimate is one of the currency's finite amounts.

    Each task builds a partial sketch for every currency it reads. These are merged in two stages to avoid skew:
    otherwise a single task would receive all the sketches of a currency that occurs in every partition.
    """
    salt = (spark_partition_id() % mergers).alias("merger")
    sketches_df = (
        history.where(is_finite("amount"))
        .select("currency", "amount", salt)
        .groupBy("currency", "merger")
        .agg(kll_sketch_agg_double("amount", _SKETCH_SIZE).alias("sketch"))
        .groupBy("currency")
        .agg(kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percent / 100 for percent in PERCENTILES])
    )
    by_percentile = map_from_arrays(lit(list(PERCENTILES)), estimates).alias(
        "estimates"
    )
    estimates_df = sketches_df.select(
        "currency",
        kll_sketch_get_n_double("sketch").alias("amount_count"),
        by_percentile,
    )
    exploded_df = estimates_df.select(
        "*", explode("estimates").alias("percentile", "amount_estimate")
    )
    return exploded_df.select(
        "currency", "percentile", "amount_count", "amount_estimate"
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven amount percentiles for each currency."""
    return estimate_quantiles(load(spark, data_dir, "silver_history"))
