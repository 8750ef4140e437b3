"""Parsing for the timestamp formats in the message logs, and exact timestamp arithmetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999 in epoch milliseconds.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

# Timestamp format used by sensors and attendants.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}\z"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def duration_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    return duration_micros(
        timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
        - datetime.fromtimestamp(0, UTC)
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to floating point."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def epoch_ms_to_timestamp(epoch_ms: Column, before_1970: bool = False) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999.

    Negative values from unknown producers are treated as invalid. On topics written only by CDC
    they are real row timestamps, so ``before_1970`` extends the range back to year 1.
    """
    return F.timestamp_millis(
        F.when(
            epoch_ms.between(MIN_EPOCH_MS if before_1970 else 0, MAX_EPOCH_MS), epoch_ms
        )
    )


def truncate_to_seconds(timestamp: Column | str) -> Column:
    return F.date_trunc("second", timestamp)


def epoch_to_event_time(epoch_ms: Column, before_1970: bool = False) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds, the precision used to compare events."""
    return truncate_to_seconds(epoch_ms_to_timestamp(epoch_ms, before_1970))


def parse_time(text: Column | str, pattern: str = TIMESTAMP_FORMAT) -> Column:
    """Parse ``text`` as a timestamp. Return null unless it is valid and matches ``pattern`` exactly."""
    text = as_column(text)
    if pattern == TIMESTAMP_FORMAT:
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    parsed = F.try_to_timestamp(text, F.lit(pattern))
    return F.when(F.date_format(parsed, pattern) == text, parsed)


def expiry_time(timestamp: Column | str, ttl: timedelta) -> Column:
    return as_column(timestamp) + F.lit(ttl)


def clamp_to_arrival(
    event_time: Column | str, arrival_time: Column | str = "arrived_at"
) -> Column:
    """Cap a message's event time at its arrival time, so it cannot advance time into the future."""
    return F.get(F.sort_array(F.array(event_time, arrival_time)), 0)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def hour_start(timestamp: Column | str) -> Column:
    return F.date_trunc("hour", timestamp)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), duration_micros(width))


def is_weekend(timestamp: Column | str) -> Column:
    return F.weekday(timestamp) >= 5


def dates_in_range(start: Column | str, end: Column | str) -> Column:
    """Return the UTC dates that overlap the non-empty, half-open interval ``[start, end)``."""
    inclusive_end = as_column(end) - F.lit(timedelta(microseconds=1))
    return F.sequence(F.to_date(start), F.to_date(inclusive_end))


def tumbling_window(timestamp: Column | str, size: str = "1 hour") -> Column:
    """Return the window struct ``(start, end)`` containing ``timestamp``; start is inclusive, end exclusive."""
    return F.window(timestamp, size)
