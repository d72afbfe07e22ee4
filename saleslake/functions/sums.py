"""Aggregate expressions with explicit NULL and NaN rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_poisoned(x: Column) -> Column:
    """SQL sum: skips NULL, NULL when every term is NULL, NaN as soon as one term is NaN."""
    return F.sum(x)


def sum_skipping_nan(x: Column) -> Column:
    """Chart rule sum: NULL and NaN terms skipped, 0.0 when nothing remains."""
    return F.coalesce(F.sum(F.when(~F.isnan(x), x)), F.lit(0.0))


def exact_decimal_sum(x: Column, scale: int = 4, precision: int = 38) -> Column:
    """Sum of terms rounded to `scale` places as exact decimals, returned as DOUBLE.

    NaN and infinite terms count as NULL. The result does not depend on row order.
    """
    dtype = f"decimal({precision},{scale})"
    finite = F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
    return F.sum(finite.try_cast(dtype)).cast("double")
