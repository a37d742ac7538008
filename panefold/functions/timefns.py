"""Epoch conversions used by event-time operators.

Times inside records are integer epoch milliseconds; stored arrival times are
timestamps. Window bounds are computed on milliseconds so that batch replays
and stream forms agree to the millisecond.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def epoch_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(ts)


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds to timestamp."""
    return F.timestamp_millis(ms)


def from_epoch_days(days: Column) -> Column:
    """Days since 1970-01-01 to date."""
    return F.date_from_unix_date(days)


def floor_to(ms: Column, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``ms`` (floor, so
    negative times fall in the right window)."""
    return ms - F.pmod(ms, F.lit(size_ms).cast("bigint"))


def utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(floor_to(ms, 86_400_000) / F.lit(86_400_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone
    (``date_trunc`` truncates in the session zone, which differs for zones with
    a fractional-hour offset)."""
    return F.timestamp_millis(floor_to(F.unix_millis(ts), 3_600_000))
