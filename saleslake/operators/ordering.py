"""Order-dependent helpers that stay distributed.

A global running count over a total order is computed in buckets of the order key:
per-bucket totals form a small table (one row per bucket), their prefix sums are
joined back, and each bucket is ranked on its own. No step moves the whole input
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket aimed at; a bucket is one window partition.
ROWS_PER_BUCKET = 1_000_000


def _bucketed(df: DataFrame, order_col: str, rows_per_bucket: int) -> tuple[DataFrame, int]:
    """Add `_bucket`, a range bucket of `order_col` holding about `rows_per_bucket`
    rows. Boundaries are approximate quantiles of the column, so clustered values
    still spread evenly; equal values always share a bucket and buckets follow the
    column's order. The boundary list has one value per bucket, a bounded size."""
    n = df.count()
    buckets = max(1, -(-n // rows_per_bucket))
    if buckets == 1:
        return df.withColumn("_bucket", F.lit(0).cast("bigint")), 1
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10_000)).first()[0]
    splits = [float("-inf")] + sorted(set(float(c) for c in cuts)) + [float("inf")]
    from pyspark.ml.feature import Bucketizer
    keyed = df.withColumn("_order_value", F.col(order_col).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_order_value", outputCol="_bucket_d").transform(keyed)
    return out.withColumn("_bucket", F.col("_bucket_d").cast("bigint")).drop("_order_value", "_bucket_d"), len(splits) - 1


def running_count_before(df: DataFrame, order_col: str, flag_col: str, alias: str,
                         rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add `alias` = number of rows with `flag_col` true and a smaller `order_col`.
    `order_col` must be a unique integer key."""
    b, buckets = _bucketed(df, order_col, rows_per_bucket)
    flag = F.col(flag_col).cast("bigint")
    per_bucket = b.groupBy("_bucket").agg(F.sum(flag).alias("_in_bucket"))
    # One row per bucket: the table is small by construction, so a single window
    # partition over it is bounded.
    offsets = per_bucket.select(
        "_bucket",
        (F.sum("_in_bucket").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_in_bucket")).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(offsets) if buckets <= 100_000 else offsets
    return (b.join(offsets, "_bucket")
             .withColumn(alias, F.col("_offset") + F.coalesce(F.sum(flag).over(within), F.lit(0)))
             .drop("_bucket", "_offset"))


def exact_lowest_fraction(df: DataFrame, hash_col: str, tie_col: str, fraction: float,
                          label_low: str = "test", label_high: str = "train", alias: str = "split",
                          bucket_bits: int = 16, require_high: bool = False) -> DataFrame:
    """Label the ceil(fraction x n) rows lowest in (hash_col, tie_col) `label_low`
    and the rest `label_high`. hash_col is a uniform 32-bit draw; its top
    `bucket_bits` bits form buckets whose counts locate the cut, and only rows are
    ranked inside their own bucket. With `require_high` the job fails when no row
    would get `label_high`."""
    shift = 32 - bucket_bits
    b = df.withColumn("_bucket", F.shiftright(F.col(hash_col), shift))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    total = F.sum("_cnt").over(Window.partitionBy())
    # At most 2^bucket_bits rows: bounded, so the single-partition windows and the
    # broadcast below are safe.
    offsets = counts.select(
        "_bucket",
        (F.sum("_cnt").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_cnt")).alias("_before"),
        F.ceil(total * F.lit(fraction)).alias("_k"), total.alias("_n"))
    within = Window.partitionBy("_bucket").orderBy(hash_col, tie_col)
    ranked = b.join(F.broadcast(offsets), "_bucket").withColumn("_rank", F.col("_before") + F.row_number().over(within))
    label = F.when(F.col("_rank") <= F.col("_k"), F.lit(label_low)).otherwise(F.lit(label_high))
    if require_high:
        label = F.when(F.col("_n") - F.col("_k") < 1,
                       F.raise_error(F.lit(f"no row left for '{label_high}'")).cast("string")).otherwise(label)
    return ranked.withColumn(alias, label).drop("_bucket", "_before", "_k", "_n", "_rank")


def global_row_number(df: DataFrame, lead_col: str, order_cols: list, alias: str,
                      rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add `alias` = 1-based row number in the order `order_cols`, whose first
    column is the numeric (or timestamp) `lead_col`. Rows are bucketed by ranges of
    `lead_col`, so equal lead values share a bucket and the buckets are in order;
    each bucket is numbered on its own and shifted by the rows of earlier buckets."""
    lead = F.col(lead_col)
    if dict(df.dtypes)[lead_col].startswith("timestamp"):
        # From the value's own fields: a local time must not pass through a time zone, in which
        # clock changes would put it out of order.
        seconds = F.hour(lead) * 3600 + F.minute(lead) * 60 + F.extract(F.lit("SECOND"), lead)
        lead = F.datediff(F.to_date(lead), F.lit("1970-01-01").cast("date")) * F.lit(86400.0) + seconds
    keyed = df.withColumn("_lead", lead)
    b, buckets = _bucketed(keyed, "_lead", rows_per_bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_cnt").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_cnt")).alias("_offset"))
    offsets = F.broadcast(offsets) if buckets <= 100_000 else offsets
    within = Window.partitionBy("_bucket").orderBy(*order_cols)
    return (b.join(offsets, "_bucket")
             .withColumn(alias, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
             .drop("_bucket", "_offset", "_lead"))


def cut_points(df: DataFrame, column: str, parts: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> list:
    """The parts - 1 values that cut a numeric column into equal parts: the k-th is the smallest
    value with at least k / parts of all values at or below it. Exact for any size. Equal values
    are counted before they are ordered, so a very frequent one is a single row. NULLs don't
    count; an empty column has no cuts."""
    counted = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    b, _ = _bucketed(counted, column, rows_per_bucket)
    # One row per bucket.
    totals = b.groupBy("_bucket").agg(F.sum("_n").alias("_in_bucket")).select(
        "_bucket", F.sum("_in_bucket").over(Window.partitionBy()).alias("_total"),
        (F.sum("_in_bucket").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_in_bucket")).alias("_before"))
    within = Window.partitionBy("_bucket").orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    upto = b.join(totals, "_bucket").withColumn("_upto", F.col("_before") + F.sum("_n").over(within))
    cut_here = F.filter(F.sequence(F.lit(1), F.lit(parts - 1)), lambda k: (k * F.col("_total") <= parts * F.col("_upto"))
                        & (k * F.col("_total") > parts * (F.col("_upto") - F.col("_n"))))
    return [row[column] for row in upto.select(column, F.explode(cut_here).alias("_k")).orderBy("_k").collect()]
