"""Batch TTL deduplication of a submission backlog. TTLs are based on ``received_at``, so replays are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, row_number, struct, when

from cupel.functions import clock
from cupel.operators.ttl import TtlRule
from cupel.producer.validation import is_valid
from cupel.schemas.record import RecordSchema
from cupel.sources.scratch import new_scratch_path, materialize
from cupel.sources.table import load

# Both rules use the default TTL of 3600 seconds.
TRANSACTION_DEDUP_RULE = TtlRule(
    key="transaction_id", time="received_at", tie_break=("submission_id",)
)
CUSTOMER_THROTTLE_RULE = TtlRule(
    key="customer_id", time="received_at", tie_break=("submission_id",)
)

# How often the producer runs.
RUN_INTERVAL = 5 * clock.MINUTE

# Candidate TTLs in seconds: one run interval, one hour (the current TTL), six hours and one day.
TTL_CHOICES = (300, 3_600, 21_600, 86_400)

_IDENTITY_COLUMNS = ("submission_id", "transaction_id", "received_at")
_PAYLOAD_COLUMNS = ("customer_id", "amount", "currency", "timestamp_ms")
_TRADEOFF_SCHEMA = (
    "ttl_seconds int, accepted_count bigint, blocked_count bigint, "
    "passed_repeat_count bigint, swallowed_change_count bigint"
)


def select_submissions_to_send(
    submissions: DataFrame, schema: RecordSchema
) -> DataFrame:
    """Return the identity columns of the valid, deduplicated submissions. Invalid submissions never block others."""
    return TRANSACTION_DEDUP_RULE.accepted(
        submissions.where(is_valid(schema)).select(*_IDENTITY_COLUMNS)
    )


def blocked_duplicates(submissions: DataFrame) -> DataFrame:
    """Return each blocked duplicate, the submission that blocked it, and whether their payloads differ."""
    df = TRANSACTION_DEDUP_RULE.with_holder(
        submissions.select(*_IDENTITY_COLUMNS, *_PAYLOAD_COLUMNS)
    )
    return df.where(~_is_accepted()).select(
        "submission_id",
        "transaction_id",
        col("holder.submission_id").alias("blocked_by"),
        clock.millis_between("holder.received_at", "received_at").alias("gap_ms"),
        _payload_differs().alias("payload_differs"),
    )


def compare_ttl_lengths(
    inbox: DataFrame, schema: RecordSchema, lengths: Sequence[int] = TTL_CHOICES
) -> DataFrame:
    """Count the deduplication outcomes of the valid submissions for each TTL in ``lengths`` (in seconds).

    A shorter TTL lets more duplicate ids through, while a longer one drops more records with a changed payload.
    """
    valid_df = inbox.where(is_valid(schema)).select(
        *_IDENTITY_COLUMNS, *_PAYLOAD_COLUMNS
    )
    trials_by_ttl = TRANSACTION_DEDUP_RULE.trials(
        valid_df, [seconds * clock.SECOND for seconds in lengths]
    ).groupBy("ttl_micros")
    conditions = (
        _is_accepted(),
        ~_is_accepted(),
        _is_accepted() & col("is_repeat"),
        _payload_differs(),
    )
    counts = {
        ttl // clock.SECOND: totals
        for ttl, *totals in trials_by_ttl.agg(*map(count_if, conditions)).collect()
    }
    report = [
        (seconds, *counts.get(seconds, [0] * len(conditions))) for seconds in lengths
    ]
    return inbox.sparkSession.createDataFrame(report, _TRADEOFF_SCHEMA)


def run_counters(submissions: DataFrame, schema: RecordSchema) -> DataFrame:
    """Count submitted, invalid, sent and blocked records per five-minute run. Deduplication applies across runs."""
    run_start = clock.interval_start("received_at", RUN_INTERVAL).alias("run_start")
    submitted_df = submissions.groupBy(run_start).agg(
        count("*").alias("offered_count"),
        count_if(~is_valid(schema)).alias("invalid_count"),
    )
    sent_df = (
        select_submissions_to_send(submissions, schema)
        .groupBy(run_start)
        .agg(count("*").alias("sent_count"))
    )
    counts_df = submitted_df.join(sent_df, "run_start", "left").fillna(0, "sent_count")
    return counts_df.withColumn(
        "blocked_count", col("offered_count") - col("invalid_count") - col("sent_count")
    )


def throttle_customers(submissions: DataFrame) -> DataFrame:
    """Keep at most one submission per customer per hour, with its sequence number and how many it suppressed."""
    df = CUSTOMER_THROTTLE_RULE.with_holder(
        submissions.select("submission_id", "customer_id", "received_at")
    )
    accepted_df = df.groupBy(
        "customer_id", "holder.received_at", "holder.submission_id"
    ).count()
    # Each window partition has at most one row per hour, even for high-volume customers.
    customer_window = Window.partitionBy("customer_id").orderBy("received_at")
    return accepted_df.select(
        "submission_id",
        "customer_id",
        "received_at",
        row_number().over(customer_window).cast("bigint").alias("accepted_no"),
        (col("count") - 1).alias("suppressed_count"),
    )


def warm_start(
    submissions: DataFrame, cached_ids: DataFrame, output_dir: str
) -> DataFrame:
    """Deduplicate starting from a saved id cache, and return each submission's outcome.

    Writes ``outcomes`` and ``cached_ids`` (the initial cache for the next backlog) under ``output_dir``.
    """
    holder_id = col("holder.submission_id")
    outcome = (
        when(holder_id.isNull(), "blocked_by_cache")
        .when(_is_accepted(), "accepted")
        .otherwise("blocked_in_run")
    )
    classified_df = TRANSACTION_DEDUP_RULE.with_holder(
        submissions.select(*_IDENTITY_COLUMNS), cached_ids
    ).select(
        *_IDENTITY_COLUMNS,
        outcome.alias("outcome"),
        clock.add_micros("holder.received_at", TRANSACTION_DEDUP_RULE.ttl_micros).alias(
            "blocked_until"
        ),
    )
    outcomes_df = materialize(classified_df, f"{output_dir}/outcomes")

    accepted_df = outcomes_df.where(col("outcome") == "accepted")
    next_cache_df = TRANSACTION_DEDUP_RULE.next_store(
        cached_ids, accepted_df, clock.get_max_epoch_micros(submissions, "received_at")
    )
    next_cache_df.write.parquet(f"{output_dir}/cached_ids")
    return outcomes_df.drop("received_at")


def ttl_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate submissions by transaction id, with a one-hour TTL starting at each accepted submission."""
    return TRANSACTION_DEDUP_RULE.accepted(load(spark, data_dir, "producer_inbox"))


def ttl_blocked_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blocked duplicate with the submission that blocked it."""
    return blocked_duplicates(load(spark, data_dir, "producer_inbox"))


def ttl_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer's counters for each five-minute run."""
    return run_counters(load(spark, data_dir, "producer_inbox"), RecordSchema.load())


def ttl_customer_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions that pass a rate limit of one per customer per hour."""
    return throttle_customers(load(spark, data_dir, "producer_inbox"))


def ttl_dedup_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's outcome when deduplication resumes from the saved id cache."""
    submissions = load(spark, data_dir, "producer_inbox")
    cached_ids = load(spark, data_dir, "cached_ids")
    return warm_start(submissions, cached_ids, new_scratch_path(spark, "warm-start"))


def ttl_length_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missed duplicates and dropped payload changes across four TTLs to evaluate the one-hour default."""
    return compare_ttl_lengths(
        load(spark, data_dir, "producer_inbox"), RecordSchema.load()
    )


def _is_accepted() -> Column:
    return col("submission_id") == col("holder.submission_id")


def _payload_differs() -> Column:
    """Check whether the payload differs from ``holder``'s. In a struct comparison, null equals null and NaN equals NaN."""
    return struct(*_PAYLOAD_COLUMNS) != struct(
        *(col("holder")[name].alias(name) for name in _PAYLOAD_COLUMNS)
    )
