"""Calendar buckets computed on DATE values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def month_start(d: Column) -> Column:
    """First day of the month of date ``d``."""
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """Monday on or before date ``d`` (ISO weeks start on Monday)."""
    # dayofweek: Sunday=1 .. Saturday=7, so Monday maps to 0 days back.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
