"""Arithmetic on ``timestamp_ntz`` values interpreted as UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal. ``lit`` alone would interpret it in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def floor_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.lit(MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_ntz_lit(EPOCH), timestamp)


def epoch_millis(timestamp: Column) -> Column:
    """Return milliseconds since the epoch, rounded down even for timestamps before 1970."""
    return floor_div(epoch_micros(timestamp), 1000)


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_ntz_lit(EPOCH) + F.lit(MICROSECOND) * micros


def hour_start(timestamp: Column) -> Column:
    return from_epoch_micros(
        floor_div(epoch_micros(timestamp), to_micros(HOUR)) * to_micros(HOUR)
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(timestamp))


def arrival_delay_ms() -> Column:
    """Return the milliseconds from a reading's device timestamp to its arrival, clamped to the bigint range."""
    timestamp = F.col("timestamp_ms")
    overflow_bound = F.when(timestamp < 0, 2**63 - 1).when(timestamp > 0, -(2**63))
    return F.coalesce(
        F.try_subtract(epoch_millis(F.col("arrival")), timestamp), overflow_bound
    )
