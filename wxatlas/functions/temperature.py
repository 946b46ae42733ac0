"""Temperature expressions: the missing-value marker, midpoints and their NULL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker for a missing value in every measure of the feed.
MISSING = -9999


def null_if_missing(c: Column, marker: int = MISSING) -> Column:
    """The value, or NULL when it equals the missing-value marker."""
    return F.when(c != F.lit(marker), c)


def is_valid(c: Column, marker: int = MISSING) -> Column:
    """True when a value is present: neither NULL nor the missing-value marker."""
    return c.isNotNull() & (c != F.lit(marker))


def midpoint(tmax: Column, tmin: Column) -> Column:
    """(tmax + tmin) / 2 in double precision; NULL when either side is NULL."""
    return (tmax.cast("double") + tmin.cast("double")) / F.lit(2.0)


def valid_midpoint(tmax: Column, tmin: Column, marker: int = MISSING) -> Column:
    """Midpoint over present values only: NULL when either side is NULL or the marker."""
    return F.when(is_valid(tmax, marker) & is_valid(tmin, marker), midpoint(tmax, tmin))


def marked(c: Column, marker: int = MISSING) -> Column:
    """A value as double with NULL shown as the marker, as the text reports print it."""
    return F.coalesce(c.cast("double"), F.lit(float(marker)))


def marked_midpoint(tmax: Column, tmin: Column, marker: int = MISSING) -> Column:
    """Midpoint of two marked values, or the marker when either side is the marker."""
    return F.when((tmax == F.lit(float(marker))) | (tmin == F.lit(float(marker))),
                  F.lit(float(marker))).otherwise(midpoint(tmax, tmin))
