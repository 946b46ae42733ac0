"""Spatial cell keys that turn a neighbourhood search into an equi-join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    """True when a coordinate is usable as a number: not NULL, not NaN, not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def degree_cell(c: Column) -> Column:
    """Whole-degree cell: the coordinate truncated toward zero, so cell 0 spans (-1, 1).

    NULL, NaN and values beyond the integer range give NULL, which never matches.
    """
    return c.try_cast("int")


def tenth_cell(c: Column, cells_per_degree: int = 10) -> Column:
    """Floored 0.1-degree cell, ``floor(x * 10)``; NaN gives NULL instead of cell 0."""
    return F.when(~F.isnan(c), F.floor(c * F.lit(float(cells_per_degree))))


def block(c: Column, size: float) -> Column:
    """Index of the block of width ``size`` that holds the coordinate."""
    return F.floor(c / F.lit(size))


def blocks_within(c: Column, reach: float, size: float) -> Column:
    """Indexes of every block of width ``size`` that meets ``[c - reach, c + reach]``.

    With ``size >= 2 * reach`` this is one or two blocks.  A point within ``reach`` of
    ``c`` always lies in one of them, so exploding one side of a join over this array
    and equi-joining on the block finds every close pair exactly once.
    """
    return F.sequence(block(c - F.lit(reach), size), block(c + F.lit(reach), size))
