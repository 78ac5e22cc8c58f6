"""Null-safe arithmetic for rates and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as a double; NULL when whole is 0 or NULL (never an error)."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, multiplied first so that exact halves are met when rounding; NULL when whole is 0."""
    return ratio(F.lit(100.0) * part, whole)


def round_half_up(col: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero, as SQL ROUND does."""
    return F.round(col, digits)


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` holds (0 for none)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_when(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; NULL for none."""
    return F.sum(F.when(cond, value))


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; other values pass."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)
