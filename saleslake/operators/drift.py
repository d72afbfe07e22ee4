"""Drift of a served model's input, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import ROWS_PER_BUCKET, cut_points

BINS = 10


def drift_by_month(values: DataFrame, month: str = "month", value: str = "revenue", bins: int = BINS,
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per month: requests, invalid (without a value), and drift, the population stability index
    against the first month with values.

    The first month's values are cut into `bins` parts of equal size, as far as equal values
    allow. drift is 0 for that month and NULL for one without values. `values` is a stored table
    with a row per request: it is read once for the first month, once for its cuts and once for
    all counts."""
    known = values.filter(F.col(value).isNotNull())
    base_month = known.agg(F.min(month)).first()[0]
    cuts = cut_points(known.filter(F.col(month) == F.lit(base_month)).select(value), value, bins, rows_per_bucket)
    place = sum((F.when(F.col(value) > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    in_bin = F.array(*(F.count_if(F.col(value).isNotNull() & (F.col("_bin") == i)) for i in range(bins)))
    monthly = values.withColumn("_bin", place).groupBy(month).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col(value).isNull()).alias("invalid"), in_bin.alias("_counts"))
    # One row per month from here on.
    has_values = F.col("requests") > F.col("invalid")
    every = Window.orderBy(month).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = F.first(F.when(has_values, F.col("_counts")), ignorenulls=True).over(every)

    def shares(counts: Column) -> Column:
        total = F.reduce(counts, F.lit(0).cast("bigint"), lambda a, n: a + n)
        return F.transform(counts, lambda n: (n + 0.5) / (total + bins / 2))

    terms = F.zip_with(shares(F.col("_counts")), shares(F.col("_base")), lambda now, then: (now - then) * F.ln(now / then))
    return monthly.withColumn("_base", base).select(
        month, "requests", "invalid", F.when(has_values, F.reduce(terms, F.lit(0.0), lambda a, x: a + x)).alias("drift"))
