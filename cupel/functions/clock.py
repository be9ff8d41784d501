"""UTC date and time interval helpers that use epoch arithmetic to stay independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

# Durations in microseconds, the resolution of Spark's timestamps.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Bounds of years 1 to 9999 and the start of 2000, in epoch milliseconds. A record dated before 2000 has a unit error.
FIRST_MILLIS = -62_135_596_800_000
LAST_MILLIS = 253_402_300_799_999
YEAR_2000_MILLIS = 946_684_800_000

# Minimum and maximum timestamp in epoch microseconds. Both are None if there are no timestamps.
TimeRange = tuple[int | None, int | None]


def to_epoch_micros(dt: datetime) -> int:
    """Convert a timezone-aware Python datetime to epoch microseconds."""
    return (dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def get_max_epoch_micros(df: DataFrame, timestamp_col: str) -> int | None:
    """Return the maximum timestamp in epoch microseconds, or None for empty input. Triggers a Spark job."""
    return df.agg(unix_micros(F.max(timestamp_col))).first()[0]


def get_time_range(df: DataFrame, timestamp_col: str) -> TimeRange:
    """Return the minimum and maximum timestamp in epoch microseconds. Triggers a Spark job."""
    return tuple(
        df.agg(
            unix_micros(F.min(timestamp_col)), unix_micros(F.max(timestamp_col))
        ).first()
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down even for negative values, without converting to double."""
    divisor = lit(divisor).cast("bigint")
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside years 1 to 9999. The unit is never inferred."""
    return when(millis.between(FIRST_MILLIS, LAST_MILLIS), timestamp_millis(millis))


def from_micros(micros: int | None) -> Column:
    """Build a timestamp literal. Unlike epoch arithmetic on a column, it allows Parquet predicate pushdown."""
    return timestamp_micros(lit(micros).cast("bigint"))


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add ``micros`` microseconds, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), MILLISECOND)


def interval_start(timestamp: Column | str, interval_micros: int) -> Column:
    """Truncate a timestamp to the start of its UTC-aligned interval of length ``interval_micros``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def is_plausible_timestamp(timestamp: Column) -> Column:
    """Check whether the timestamp is in the year 2000 or later."""
    return timestamp >= from_micros(YEAR_2000_MILLIS * MILLISECOND)
