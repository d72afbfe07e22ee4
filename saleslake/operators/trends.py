"""Daily revenue series and days that depart from their recent past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sums import sum_skipping_nan
from .sales import sale_date

WINDOW_DAYS = 28
Z_LIMIT = 3.0


def daily_series(priced: DataFrame, key: str = "category") -> DataFrame:
    """Revenue per `key` and calendar day from the key's first to its last sale day.

    Days without lines get 0.0: each day with lines is repeated up to the next one, so no
    calendar table is joined. Lines without a real sale day are left out.
    """
    daily = (priced.transform(sale_date).filter("sale_date IS NOT NULL")
             .groupBy(key, "sale_date").agg(sum_skipping_nan(F.col("total_amount")).alias("revenue")))
    following = F.lead("sale_date").over(Window.partitionBy(key).orderBy("sale_date"))
    last = F.coalesce(F.date_sub(following, 1), F.col("sale_date"))
    days = daily.withColumn("_last", last).select(
        key, "revenue", F.posexplode(F.sequence("sale_date", "_last")).alias("_gap", "sale_date"))
    return days.select(key, "sale_date", F.when(F.col("_gap") == 0, F.col("revenue")).otherwise(0.0).alias("revenue"))


def daily_anomalies(priced: DataFrame, key: str = "category", days: int = WINDOW_DAYS,
                    limit: float = Z_LIMIT) -> DataFrame:
    """The daily series with mean (`expected`) and population standard deviation of the `days`
    days before, the distance from that mean in deviations, and whether it exceeds `limit`.

    A key's first `days` days have no expectation; a constant past gives no z_score.
    """
    before = Window.partitionBy(key).orderBy("sale_date").rowsBetween(-days, -1)
    full = F.count("revenue").over(before) == days
    stats = daily_series(priced, key).withColumns({
        "expected": F.when(full, F.avg("revenue").over(before)),
        "deviation": F.when(full, F.stddev_pop("revenue").over(before))})
    scored = stats.withColumn("z_score", F.when(F.col("deviation") != 0,
                                                (F.col("revenue") - F.col("expected")) / F.col("deviation")))
    far = (F.abs("z_score") > limit) & ~F.isnan("z_score")
    return scored.withColumn("anomaly", F.coalesce(far, F.lit(False)))
