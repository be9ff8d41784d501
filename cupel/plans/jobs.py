"""Registry of reports and streaming jobs, keyed by CLI name and bound to the lake's tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cupel.bronze import frames, gaps, ingest
from cupel.gold import history, inflation
from cupel.producer import dedup, publish, source_stats
from cupel.reports import currencies, customers, duplicate_charges, outliers
from cupel.settings import Settings
from cupel.silver import fidelity, quality, refine
from cupel.silver.decoding import as_history
from cupel.sketches import amount_quantiles, heavy_customers
from cupel.streaming import (
    currency_windows,
    decode_health,
    sessions,
    spending,
    velocity,
)
from cupel.streaming.dedup import block_repeated_submissions, refine_without_repeats

InputLoader = Callable[[SparkSession, Settings], object]


@dataclass(frozen=True)
class Job:
    """A function and the loaders that read its inputs from the lake."""

    function: Callable[..., DataFrame]
    inputs: list[InputLoader]

    def run(
        self, spark: SparkSession, settings: Settings, *extra_args: object
    ) -> DataFrame:
        """Call the function with the loaded inputs, followed by ``extra_args``."""
        return self.function(
            *(loader(spark, settings) for loader in self.inputs), *extra_args
        )


def _read_inbox(spark: SparkSession, settings: Settings) -> DataFrame:
    return publish.inbox(settings).read(spark)


def _read_inbox_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    return publish.inbox(settings).read_stream(spark)


def _read_topic_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    return settings.topic.read_stream(spark)


def _read_bronze(spark: SparkSession, settings: Settings) -> DataFrame:
    return ingest.table(settings).read(spark)


def _read_silver(spark: SparkSession, settings: Settings) -> DataFrame:
    return as_history(refine.table(settings).read(spark))


def _load_record_schema(_: SparkSession, settings: Settings) -> object:
    return settings.record_schema()


REPORTS: Mapping[str, Job] = {
    "producer-counters": Job(dedup.run_counters, [_read_inbox, _load_record_schema]),
    "blocked-duplicates": Job(dedup.blocked_duplicates, [_read_inbox]),
    "ttl-lengths": Job(dedup.compare_ttl_lengths, [_read_inbox, _load_record_schema]),
    "source-systems": Job(
        source_stats.daily_source_stats, [_read_inbox, _load_record_schema]
    ),
    "frames": Job(frames.split_frames, [_read_bronze]),
    "offset-gaps": Job(gaps.find_gaps, [_read_bronze]),
    "event-times": Job(quality.classify_event_times, [_read_bronze]),
    "round-trips": Job(fidelity.round_trips, [_read_bronze, _load_record_schema]),
    "column-profile": Job(quality.profile, [_read_silver]),
    "conflicting-ids": Job(quality.conflicting_ids, [_read_silver]),
    "duplicate-inflation": Job(inflation.duplicate_inflation, [_read_silver]),
    "duplicate-charges": Job(duplicate_charges.find_clusters, [_read_silver]),
    "amount-outliers": Job(outliers.find_outliers, [_read_silver]),
    "amount-quantiles": Job(amount_quantiles.estimate_quantiles, [_read_silver]),
    "currency-rollup": Job(currencies.rollup, [_read_silver]),
    "currency-trend": Job(currencies.trend, [_read_silver]),
    "customer-currencies": Job(customers.currency_breakdown, [_read_silver]),
    "customer-history": Job(history.customer_versions, [_read_silver]),
    "monthly-leaders": Job(customers.monthly_leaders, [_read_silver]),
    "concentration": Job(customers.concentration, [_read_silver]),
    "cohorts": Job(customers.cohort_retention, [_read_silver]),
}

STREAMING_JOBS: Mapping[str, Job] = {
    "unique-submissions": Job(block_repeated_submissions, [_read_inbox_stream]),
    "sessions": Job(sessions.track_sessions, [_read_inbox_stream]),
    "velocity-alerts": Job(velocity.raise_alerts, [_read_inbox_stream]),
    "unique-silver": Job(refine_without_repeats, [_read_topic_stream]),
    "spending": Job(spending.track_spending, [_read_topic_stream]),
    "currency-windows": Job(
        currency_windows.track_currency_windows, [_read_topic_stream]
    ),
    "decode-health": Job(decode_health.track_decode_health, [_read_topic_stream]),
    "heavy-customers": Job(heavy_customers.track_heavy_customers, [_read_topic_stream]),
}


def report(spark: SparkSession, settings: Settings, name: str) -> DataFrame:
    """Run the named report against the lake's current tables."""
    return REPORTS[name].run(spark, settings)


def run_streaming_job(spark: SparkSession, settings: Settings, name: str) -> DataFrame:
    """Run the named streaming job on data that arrived since its last run, and return its cumulative result."""
    return STREAMING_JOBS[name].run(spark, settings, f"{settings.live_folder}/{name}")
