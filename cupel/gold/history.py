"""Point-in-time history of customer gold (SCD Type 2), which the daily overwrite does not retain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead

from cupel.functions import clock
from cupel.gold import aggregates
from cupel.sources.table import load


def customer_versions(history: DataFrame) -> DataFrame:
    """Return one version of a customer's gold row for each day on which they have an event.

    Each version aggregates all events up to and including ``valid_from``. ``valid_until`` is exclusive, and is null
    for the current version. Rows without an event time form an opening balance: an initial version with a null
    ``valid_from``. The current versions therefore match gold.
    """
    daily_totals = aggregates.totals(
        history, "customer_id", clock.utc_date("event_timestamp").alias("valid_from")
    )
    # Each window partition has one row per calendar day, regardless of the customer's transaction count.
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    running_totals = {
        name: F.sum(name).over(customer_window) for name in aggregates.TOTAL_COLUMNS
    }
    versions = daily_totals.withColumns(
        {**running_totals, "valid_until": lead("valid_from").over(customer_window)}
    )
    return aggregates.as_customer_spending(versions, "valid_from", "valid_until")


def gold_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer's gold row with its validity period."""
    return customer_versions(load(spark, data_dir, "silver_history"))
