"""Least-squares lines from sums that merge: no example is read again for another fit.

A set of examples is described by its size, the means and ranges of x and y, and the sums of
squared and mixed deviations from the means. Ranges tell constant values apart from rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELDS = ("n", "x", "y", "xx", "xy", "yy", "x_least", "x_most", "y_least", "y_most")
_TYPE = f"struct<{', '.join(f'{name}: double' for name in _FIELDS)}>"


def _struct(*values: Column) -> Column:
    return F.struct(*(v.alias(name) for v, name in zip(values, _FIELDS))).cast(_TYPE)


def line_sums(x: Column, y: Column) -> Column:
    """Aggregate: the sums of a group's examples. Neither x nor y may be NULL."""
    n = F.count(F.lit(1)).cast("double")
    return _struct(n, F.avg(x), F.avg(y), F.var_pop(x) * n, F.covar_pop(x, y) * n, F.var_pop(y) * n,
                   F.min(x), F.max(x), F.min(y), F.max(y))


def _merged(a: Column, b: Column) -> Column:
    n = a["n"] + b["n"]
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    moved = a["n"] * b["n"] / n
    return _struct(n, a["x"] + dx * b["n"] / n, a["y"] + dy * b["n"] / n, a["xx"] + b["xx"] + dx * dx * moved,
                   a["xy"] + b["xy"] + dx * dy * moved, a["yy"] + b["yy"] + dy * dy * moved,
                   F.least(a["x_least"], b["x_least"]), F.greatest(a["x_most"], b["x_most"]),
                   F.least(a["y_least"], b["y_least"]), F.greatest(a["y_most"], b["y_most"]))


def merge_sums(sums: Column) -> Column:
    """The sums of several sets of examples together; NULL for an empty array."""
    return F.reduce(F.slice(sums, 2, 1 << 30), F.get(sums, F.lit(0)), _merged)


def slope_of(sums: Column) -> Column:
    """Slope of the fitted line; 0 where x is constant."""
    return F.when(sums["x_least"] == sums["x_most"], F.lit(0.0)).otherwise(F.try_divide(sums["xy"], sums["xx"]))


def intercept_of(sums: Column, slope: Column) -> Column:
    return sums["y"] - slope * sums["x"]


def squared_error(sums: Column, slope: Column, intercept: Column) -> Column:
    """Sum of (y - slope x - intercept)^2 over the examples behind `sums`."""
    off = sums["y"] - slope * sums["x"] - intercept
    return sums["yy"] - 2 * slope * sums["xy"] + slope * slope * sums["xx"] + sums["n"] * off * off
