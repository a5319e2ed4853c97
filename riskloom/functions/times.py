"""Lenient and strict timestamp reading; whole-day differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or space, time with optional seconds and
# fraction, optional 'Z' or numeric offset.
ISO_DATETIME = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
                r"(Z|z|[+-]\d{2}(:?\d{2})?)?$")

MICROS_PER_DAY = 86_400_000_000


def parse_utc(col: Column) -> Column:
    """Timestamp from an ISO-like string, zone-less read as UTC (the session
    zone); null when unreadable. A time without a date is unreadable too."""
    return F.when(F.trim(col).rlike(r"^\d{4}"), F.try_to_timestamp(F.trim(col)))


def parse_iso_datetime(col: Column) -> Column:
    """Strict ISO-8601 date-time, or null."""
    return F.when(col.rlike(ISO_DATETIME), F.try_to_timestamp(col))


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole days from earlier to later, truncated toward zero."""
    diff = micros_between(later, earlier)
    return (F.signum(diff) * F.floor(F.abs(diff) / F.lit(MICROS_PER_DAY))).cast("long")


def floor_days_between(later: Column, earlier: Column) -> Column:
    """Whole days from earlier to later, floored."""
    return F.floor(micros_between(later, earlier) / F.lit(MICROS_PER_DAY)).cast("long")


def older_than_days(ts: Column, as_of: Column, days: int) -> Column:
    """True when ts lies strictly more than ``days`` days before as_of."""
    return micros_between(as_of, ts) > F.lit(days * MICROS_PER_DAY)


def as_of_literal(as_of) -> Column:
    """A timestamp literal for the evaluation time."""
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("timestamp")
