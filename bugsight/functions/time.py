"""Calendar arithmetic on instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the instant's UTC date."""
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_day_number(ts))


def utc_month(ts: Column) -> Column:
    """First day of the instant's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def utc_week_monday(ts: Column) -> Column:
    """Monday starting the ISO week of the instant's UTC date (1970-01-01 was a Thursday)."""
    d = utc_day_number(ts)
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_DAY))


def wall_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00 to a time without zone, with microseconds."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (ts.cast("timestamp_ntz") - start).cast("interval second").cast("decimal(20,6)")
