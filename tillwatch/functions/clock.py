"""UTC time arithmetic on epoch values, so results never depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    explode,
    lit,
    month,
    pmod,
    replace,
    sequence,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_micros,
    unix_seconds,
    year,
)

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS = 1_000_000


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward positive infinity."""
    return floor_div(value + (divisor - 1), divisor)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return timestamp_micros(lit(epoch_micros(dt)))


def seconds_before(dt: datetime, seconds: int) -> Column:
    """Return the timestamp ``seconds`` before ``dt``."""
    return timestamp_micros(lit(epoch_micros(dt) - seconds * MICROS))


def truncate_to_second(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to whole seconds."""
    return timestamp_seconds(call_function("div", epoch_ms, lit(1000)))


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` from the Unix epoch to ``timestamp``."""
    return floor_div(unix_seconds(timestamp), seconds)


def period_start(period: Column, seconds: int) -> Column:
    """Return the start timestamp of a period; the inverse of :func:`period_number`."""
    return timestamp_seconds(period * seconds)


def window_ends(period_col: str, step_seconds: int, window_seconds: int) -> Column:
    """Explode into the end timestamps of all sliding windows containing the given period."""
    steps = sequence(
        col(period_col) + 1, col(period_col) + window_seconds // step_seconds
    )
    return explode(transform(steps, lambda step: period_start(step, step_seconds)))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(period_number(timestamp, HOUR), HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def day_number(day: Column) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer, e.g. 20260302."""
    return year(day) * 10000 + month(day) * 100 + F.day(day)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. ``2026-03-02 08:15:00``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_utc_iso(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC as ISO 8601, e.g. ``2026-03-02T08:15:00``."""
    return replace(format_utc(timestamp), lit(" "), lit("T"))
