"""UTC calendar arithmetic on timestamps, dates and epoch nanoseconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    try_subtract,
    unix_date,
    unix_micros,
)

from tickloom.functions.numbers import floor_div

MINUTE = 60
HOUR = 3_600
DAY = 86_400

US_PER_SECOND = 1_000_000
NS_PER_US = 1_000
NS_PER_MS = 1_000_000
NS_PER_SECOND = 1_000_000_000
NS_PER_DAY = DAY * NS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return date_from_unix_date(period_number(timestamp, DAY))


def utc_date_of_ns(epoch_ns: Column) -> Column:
    """Convert epoch nanoseconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_ns, NS_PER_DAY))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period containing a timestamp."""
    return floor_div(unix_micros(timestamp), period_seconds * US_PER_SECOND)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def period_start_of_ns(epoch_ns: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the epoch-aligned period containing ``epoch_ns``."""
    return timestamp_seconds(
        floor_div(epoch_ns, period_seconds * NS_PER_SECOND) * period_seconds
    )


def to_epoch_ns(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch nanoseconds."""
    return unix_micros(timestamp) * NS_PER_US


def midnight_ns(date: Column | str) -> Column:
    """Return 00:00:00 UTC on ``date`` in epoch nanoseconds."""
    return unix_date(date).cast("long") * NS_PER_DAY


def noon(date: Column | str) -> Column:
    """Return 12:00:00 UTC on ``date`` as a timestamp."""
    return timestamp_seconds(unix_date(date).cast("long") * DAY + 12 * HOUR)


def finish_time(started_at: Column | str, seconds: Column) -> Column:
    """Return ``started_at`` plus ``seconds``, rounded to the nearest microsecond."""
    return timestamp_micros(
        unix_micros(started_at) + floor(seconds * US_PER_SECOND + 0.5)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / US_PER_SECOND


def delay_ms(start_ns: Column, end_ns: Column) -> Column:
    """Return the milliseconds between two epoch-nanosecond timestamps.

    Subtracts before casting, because a double lacks the precision to distinguish adjacent epoch
    nanoseconds. Falls back to floating-point subtraction only on 64-bit overflow.
    """
    exact_diff = try_subtract(end_ns, start_ns).cast("double")
    return (
        coalesce(exact_diff, end_ns.cast("double") - start_ns.cast("double"))
        / NS_PER_MS
    )
