"""Date expressions.  Observation dates arrive as ``yyyyMMdd`` text, some malformed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def observation_day(c: Column) -> Column:
    """The date of a ``yyyyMMdd`` string, or NULL unless it is exactly eight ASCII digits
    forming a real calendar date (so ``2013-01-01``, `` 20130101``, day ``00`` and
    ``20130431`` all give NULL)."""
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def month_day(c: Column) -> Column:
    """``MM-dd`` of a ``yyyyMMdd`` string; NULL when it is not a real date."""
    return F.date_format(observation_day(c), "MM-dd")


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight_seconds(day: Column) -> Column:
    """Seconds since the epoch of a date at 00:00 UTC."""
    return F.unix_date(day).cast("long") * F.lit(SECONDS_PER_DAY)


def seconds_after_midnight(ts: Column, day: Column) -> Column:
    """Exact seconds (with fraction) from a date's 00:00 UTC to a timestamp."""
    return F.unix_micros(ts) / F.lit(1_000_000.0) - utc_midnight_seconds(day)
