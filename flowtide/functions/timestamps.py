"""Timestamp parsing and formatting as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended ISO-8601 forms accepted for flow event times: a date, optionally
# followed by 'T' or a space, a time with up to nine fraction digits and an
# optional 'Z' or +hh:mm / -hh:mm offset.  Anything else is a bad timestamp.
ISO_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?\z"


def parse_event_time(text: Column) -> Column:
    """ISO text to a UTC timestamp cut (not rounded) to milliseconds; null when invalid.

    The regular expression keeps Spark's lenient parser from accepting forms
    such as ``2026-4-1`` or a bare time; ``try_to_timestamp`` then rejects
    dates and times that do not exist.  Text without a zone is UTC because
    the session zone is UTC.
    """
    gated = F.when(text.rlike(ISO_TS_PATTERN), text)
    return F.date_trunc("millisecond", F.try_to_timestamp(gated))


def to_millis(ts: Column) -> Column:
    return F.date_trunc("millisecond", ts)


def iso_utc_text(ts: Column) -> Column:
    """Timestamp to ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text in UTC."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, the raw table's partition value."""
    return F.to_date(ts)


def floor_time(ts: Column, seconds: int) -> Column:
    """Floor an instant to an epoch-aligned multiple of ``seconds``."""
    micros = F.unix_micros(ts)
    step = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def interval_seconds(interval: str) -> int:
    """Seconds in an interval given as '<n> <unit>' (second, minute, hour, day)."""
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    amount, unit = interval.strip().split()
    unit = unit.lower().rstrip("s")
    if unit not in units:
        raise ValueError(f"unsupported interval unit: {interval!r}")
    n = int(amount)
    if n <= 0:
        raise ValueError(f"interval must be positive: {interval!r}")
    return n * units[unit]
