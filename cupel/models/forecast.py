"""Forecast a week of hourly transaction counts per main currency, for capacity planning and missing-data detection.

Each hourly forecast is the trend-projected weekly total times a day-of-week share and an hour-of-day share.
All three use robust estimates, so outliers such as promotions, outages or retry storms are not projected forward.
All rows from the year 2000 up to the cutoff are used, with recent and well-populated weeks weighted most heavily.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from cupel.functions import clock
from cupel.schemas.tables import MAIN_CURRENCIES
from cupel.sources import files
from cupel.sources.scratch import truncate_lineage, new_scratch_path
from cupel.sources.table import load

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = datetime(2025, 12, 1, tzinfo=UTC)
WEEK_HOURS = 168

# Pseudocount per week that shrinks each currency's shares towards the pooled shares of all currencies.
_POOLING_ROWS = 200

# Weekly exponential decay factors for the trend and for the seasonal shares, which change far more slowly.
_TREND_DISCOUNT, _SHARE_DISCOUNT = 0.5, 0.98

# Ridge penalty on the trend slope: shrinks it by half with two weeks of history, and by a tenth with a long history.
_SLOPE_PENALTY = 0.4


@dataclass(frozen=True)
class WeeklyForecastModel:
    """One currency's forecast weekly total, with its 7 day-of-week shares and 24 hour-of-day shares."""

    total: float
    day_shares: list[float]
    hour_shares: list[float]

    def forecast(self) -> Column:
        """Return the expected count for the hour of the week in the ``hour`` column."""
        return (
            self.total
            * lit(self.day_shares)[_day_of_week()]
            * lit(self.hour_shares)[_hour_of_day()]
        )


def hourly_counts(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Count transactions per currency and ``hour`` offset from the cutoff.

    Includes all plausible timestamps before the cutoff and in the week after it.
    """
    cutoff_micros = clock.to_epoch_micros(cutoff)
    horizon_end = clock.from_micros(cutoff_micros + WEEK_HOURS * clock.HOUR)
    in_range = clock.is_plausible_timestamp(col("event_timestamp")) & (
        col("event_timestamp") < horizon_end
    )
    transactions = history.where(
        in_range
        & col("transaction_id").isNotNull()
        & col("currency").isin(*MAIN_CURRENCIES)
    )
    hour = (
        clock.floor_div(unix_micros("event_timestamp") - cutoff_micros, clock.HOUR)
        .cast("int")
        .alias("hour")
    )
    return transactions.groupBy("currency", hour).agg(count("*").alias("rows"))


def fit(counts: DataFrame) -> dict[str, WeeklyForecastModel]:
    """Fit one model per main currency on the hourly counts before the cutoff. Return no models if there is no data."""
    ages, by_day, by_hour = _collect_weekly_profiles(counts)
    if not len(ages):
        return {}
    week_weights = by_day.sum(axis=(0, 2)) * _SHARE_DISCOUNT ** (ages - ages.min())
    day_shares = _estimate_seasonal_shares(by_day, week_weights)
    hour_shares = _estimate_seasonal_shares(by_hour, week_weights)
    # Treat days with no rows, such as those before the history begins, as missing rather than zero.
    observed = by_day.any(axis=0)
    totals = _forecast_weekly_totals(
        _weighted_interquartile_mean(by_day / day_shares[:, None], observed, axis=2),
        ages,
        observed.mean(axis=1),
    )
    model_params = zip(totals.tolist(), day_shares.tolist(), hour_shares.tolist())
    return {
        currency: WeeklyForecastModel(*params)
        for currency, params in zip(MAIN_CURRENCIES, model_params)
    }


def backtest(history: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Fit at ``cutoff``, save ``model.json`` and ``measures.json`` in ``folder``, and return the hourly forecast."""
    spark = history.sparkSession
    counts = truncate_lineage(hourly_counts(history, cutoff))
    models = fit(counts)
    files.create_json(
        spark,
        f"{folder}/model.json",
        {currency: asdict(model) for currency, model in models.items()},
    )

    forecast_exprs = [
        when(col("currency") == currency, model.forecast())
        for currency, model in models.items()
    ]
    hourly_forecast = _build_forecast_grid(counts).select(
        "currency",
        timestamp_micros(
            col("hour").cast("bigint") * clock.HOUR + clock.to_epoch_micros(cutoff)
        ).alias("hour_start"),
        "actual_count",
        "prior_week_count",
        coalesce(*forecast_exprs, lit(0.0)).alias("forecast_count"),
    )
    metrics = hourly_forecast.agg(
        avg((col("forecast_count") - col("actual_count")) ** 2).alias("squared_error"),
        avg((col("prior_week_count") - col("actual_count")) ** 2).alias(
            "squared_error_of_prior_week"
        ),
    ).first()
    files.create_json(spark, f"{folder}/measures.json", metrics.asDict())
    log.info("volume forecast at %s: %s", cutoff, metrics)
    return hourly_forecast


def currency_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual counts per main currency and hour for the week starting at the cutoff."""
    return backtest(
        load(spark, data_dir, "silver_history"),
        cutoff,
        new_scratch_path(spark, "volume-forecast"),
    )


def _day_of_week() -> Column:
    return floor(pmod("hour", lit(WEEK_HOURS)) / 24).cast("int")


def _hour_of_day() -> Column:
    return pmod("hour", lit(24))


def _collect_weekly_profiles(
    counts: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the ages of non-empty weeks and their counts by (currency, week, day) and (currency, week, hour).

    The driver holds only 93 counts per calendar week, regardless of the input size.
    """
    age = (-clock.floor_div(col("hour"), WEEK_HOURS)).alias("age")
    bucket = explode(array(_day_of_week(), 7 + _hour_of_day())).alias("part")
    bucketed_counts = counts.where(col("hour") < 0).select(
        "currency", age, bucket, "rows"
    )
    bucket_totals = (
        bucketed_counts.groupBy("currency", "age", "part").agg(F.sum("rows")).collect()
    )
    ages = np.unique([row.age for row in bucket_totals])
    profiles = np.zeros((len(MAIN_CURRENCIES), len(ages), 7 + 24))
    for currency, weeks_ago, bucket_index, row_count in bucket_totals:
        profiles[
            MAIN_CURRENCIES.index(currency),
            np.searchsorted(ages, weeks_ago),
            bucket_index,
        ] = row_count
    return ages, profiles[..., :7], profiles[..., 7:]


def _weighted_interquartile_mean(
    values: np.ndarray, weights: np.ndarray, axis: int
) -> np.ndarray:
    """Compute the weighted mean after trimming the bottom and top 25% of values by weight."""
    order = np.argsort(values, axis)
    weights = np.take_along_axis(np.broadcast_to(weights, values.shape), order, axis)
    cumulative_weights = np.cumsum(weights, axis) / weights.sum(axis, keepdims=True)
    trimmed_weights = np.diff(
        cumulative_weights.clip(0.25, 0.75), axis=axis, prepend=0.25
    )
    return np.average(np.take_along_axis(values, order, axis), axis, trimmed_weights)


def _estimate_seasonal_shares(
    counts: np.ndarray, week_weights: np.ndarray
) -> np.ndarray:
    """Estimate each time bucket's share of a typical week from (currency, week, bucket) counts. Shares are positive."""
    pooled = counts.sum(axis=(0, 1)) + 1
    smoothed = counts + _POOLING_ROWS * pooled / pooled.sum()
    shares = _weighted_interquartile_mean(
        smoothed / smoothed.sum(axis=2, keepdims=True), week_weights[:, None], axis=1
    )
    return shares / shares.sum(axis=1, keepdims=True)


def _forecast_weekly_totals(
    totals: np.ndarray, ages: np.ndarray, coverage: np.ndarray
) -> np.ndarray:
    """Extrapolate each currency's weekly totals to age 0 with a recency-weighted linear regression."""
    weights = coverage * _TREND_DISCOUNT ** (ages - ages.min())
    mean_age = np.average(ages, weights=weights)
    levels = np.average(totals, axis=1, weights=weights)
    slopes = (
        totals
        @ (weights * (ages - mean_age))
        / (weights @ (ages - mean_age) ** 2 + _SLOPE_PENALTY)
    )
    return (levels - slopes * mean_age).clip(min=0)


def _build_forecast_grid(counts: DataFrame) -> DataFrame:
    """Build one row per currency and forecast hour with actual and prior-week counts, filling missing hours with 0."""
    currency = explode(lit(list(MAIN_CURRENCIES))).alias("currency")
    hour_spine = counts.sparkSession.range(WEEK_HOURS, numPartitions=1)
    zero_counts = hour_spine.select(
        currency, col("id").cast("int").alias("hour"), lit(0).alias("rows")
    )
    filled_counts = counts.where(col("hour") >= -WEEK_HOURS).unionByName(zero_counts)
    return filled_counts.groupBy(
        "currency", pmod("hour", lit(WEEK_HOURS)).alias("hour")
    ).agg(
        F.sum(when(col("hour") >= 0, col("rows")).otherwise(0)).alias("actual_count"),
        F.sum(when(col("hour") < 0, col("rows")).otherwise(0)).alias(
            "prior_week_count"
        ),
    )
