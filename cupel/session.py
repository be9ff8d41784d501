"""Spark session setup for the CLI. Library functions work with any session passed to them."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Other query engines can read this timestamp encoding; Spark's default, INT96, is deprecated.
PORTABLE_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

DEFAULT_CONF = {
    **PORTABLE_TIMESTAMPS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DELTA_CONF = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def build_session(
    app_name: str, conf: Mapping[str, str] | None = None, table_format: str = "parquet"
) -> SparkSession:
    """Get or create a session. Master, memory and connector packages are left to ``spark-submit``."""
    format_conf = DELTA_CONF if table_format == "delta" else {}
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**DEFAULT_CONF, **format_conf, **(conf or {})}
    ).getOrCreate()


@contextmanager
def scoped_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings inside a ``with`` block and restore the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
