"""Detect per-customer amount outliers, which would distort sums and means in the gold layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cupel.functions.amounts import is_finite
from cupel.operators.percentiles import exact_percentiles
from cupel.operators.skew import lookup_join
from cupel.sources.scratch import truncate_lineage
from cupel.sources.table import load

_GROUP_KEY = ["customer_id", "currency"]


def find_outliers(
    history: DataFrame, min_rows: int = 8, spread: float = 3.0
) -> DataFrame:
    """Return rows whose amount is more than ``spread`` interquartile ranges below Q1 or above Q3.

    Exact quartiles are computed per customer and currency. Groups with fewer than ``min_rows`` rows are skipped.
    """
    valid = (
        history.dropna(subset=_GROUP_KEY)
        .where(is_finite("amount"))
        .select("transaction_id", *_GROUP_KEY, "amount")
    )
    quartiles = exact_percentiles(
        valid, _GROUP_KEY, "amount", {"lower_quartile": 25, "upper_quartile": 75}
    )
    eligible_groups = truncate_lineage(
        quartiles.where(col("value_count") >= min_rows).drop("value_count")
    )

    amount = col("amount")
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    margin = spread * (q3 - q1)
    direction = when(amount > q3 + margin, "high").when(amount < q1 - margin, "low")
    outliers = lookup_join(valid, eligible_groups, _GROUP_KEY).where(
        direction.isNotNull()
    )
    return outliers.select(*valid.columns, q1, q3, direction.alias("direction"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions whose amount is an outlier for their customer and currency."""
    return find_outliers(load(spark, data_dir, "silver_history"))
