"""Incremental loads: landed files are folded into running tables one landing day
at a time, restart-safe.

State layout under a root folder:
  state/v=<n>/   the running table after commit n (Parquet)
  parts/         sums per file of a run that started at commit n, by landing day
  done/          an append log of the units (files or days) merged by commit n;
                 appending it is the commit point.
The current state is the version named by the latest committed log part, so a
stop between writing a state and logging its units leaves the old state current
and the same day is merged again on the next run, once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from ..functions import parse
from ..operators import sales as S
from .state import AppendLog

log = logging.getLogger(__name__)

DONE_SCHEMA = StructType([
    StructField("src_file", StringType()),
    StructField("landing_day", DateType()),
    StructField("version", LongType()),
])


def landed_files(lines: DataFrame) -> DataFrame:
    """One row per landed file: its landing day (day of its first line) and the
    first and last landing times of its lines."""
    return (lines.groupBy("src_file")
                 .agg(F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at"))
                 .withColumn("landing_day", parse.calendar_day(F.col("first_at"))))


def fold_landing_days(spark: SparkSession, lines: DataFrame, root: str, state_schema: StructType,
                      partial: Callable[[DataFrame, str], DataFrame],
                      merge: Callable[[DataFrame, DataFrame], DataFrame],
                      max_days: int | None = None) -> DataFrame:
    """Merge the lines of each pending landing day, oldest first, into the state.

    `partial(lines, "src_file")` aggregates the lines of each file; this happens in one
    pass over all pending files. The small results are stored by landing day, and
    `merge(state, parts)` then returns the new state for one day after another. Returns
    the current state after the last merge."""
    done = AppendLog(spark, f"{root}/done", DONE_SCHEMA)
    recorded = done.read()
    version = recorded.agg(F.max("version")).first()[0] or 0

    def current(version: int) -> DataFrame:
        return (spark.read.schema(state_schema).parquet(f"{root}/state/v={version:010d}") if version
                else spark.createDataFrame([], state_schema))

    pending = landed_files(lines).join(recorded.select("src_file"), "src_file", "left_anti").checkpoint()
    days = [r[0] for r in pending.select("landing_day").distinct().orderBy("landing_day").collect()][:max_days]
    if not days:
        return current(version)
    batch = pending.filter(F.col("landing_day") <= F.lit(days[-1]))
    # The time range of the batch reaches the Parquet scan, which skips what is outside it.
    lo, hi = batch.agg(F.min("first_at"), F.max("last_at")).first()
    parts_path = f"{root}/parts/from={version:010d}"
    (partial(lines.filter(F.col("ingested_at").between(F.lit(lo), F.lit(hi))), "src_file")
     .join(batch.select("src_file", F.col("landing_day").alias("_day")), "src_file").drop("src_file")
     .repartition("_day").write.mode("overwrite").partitionBy("_day").parquet(parts_path))
    parts_schema = StructType([*state_schema.fields, StructField("_day", DateType())])
    parts = spark.read.schema(parts_schema).parquet(parts_path)
    for day in days:
        version += 1
        part = parts.filter(F.col("_day") == F.lit(day)).drop("_day")
        merge(current(version - 1), part).write.mode("overwrite").parquet(f"{root}/state/v={version:010d}")
        done.append(batch.filter(F.col("landing_day") == F.lit(day)).select("src_file", "landing_day")
                    .withColumn("version", F.lit(version).cast("bigint")))
        log.info("merged landing day %s as version %d", day, version)
    return current(version)


CATEGORY_REVENUE_SCHEMA = StructType([
    StructField("category", StringType()),
    StructField("revenue", DoubleType()),
])


def incremental_category_revenue(spark: SparkSession, lines: DataFrame, root: str,
                                 max_days: int | None = None) -> DataFrame:
    """Category revenue kept current by merging landed files day by day. Each
    day's revenue per category is added into the running table; a file is counted
    exactly once however often a day is retried."""
    def partial(landed: DataFrame, file: str) -> DataFrame:
        return S.revenue_by(S.priced_lines(landed), [file, "category"])

    def merge(state: DataFrame, part: DataFrame) -> DataFrame:
        return state.unionByName(part).groupBy("category").agg(F.sum("revenue").alias("revenue"))

    return fold_landing_days(spark, lines, root, CATEGORY_REVENUE_SCHEMA, partial, merge, max_days)


DAILY_REVENUE_SCHEMA = StructType([
    StructField("sale_date", DateType()),
    StructField("category", StringType()),
    StructField("revenue", DoubleType()),
    StructField("lines", LongType()),
    StructField("last_landing_day", DateType()),
])


def daily_revenue_upsert(spark: SparkSession, lines: DataFrame, root: str,
                         max_days: int | None = None) -> DataFrame:
    """Daily category revenue keyed by (sale_date, category), updated by merging
    each landing day's priced lines: existing keys add, new keys are inserted, and
    late lines update old sale days."""
    def partial(landed: DataFrame, file: str) -> DataFrame:
        priced = S.priced_lines(landed).transform(S.sale_date).transform(S.landing_day)
        return priced.groupBy(file, "sale_date", "category").agg(
            F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"),
            F.max("landing_day").alias("last_landing_day"))

    def merge(state: DataFrame, part: DataFrame) -> DataFrame:
        return (state.unionByName(part).groupBy("sale_date", "category")
                .agg(F.sum("revenue").alias("revenue"), F.sum("lines").cast("bigint").alias("lines"),
                     F.max("last_landing_day").alias("last_landing_day")))

    return fold_landing_days(spark, lines, root, DAILY_REVENUE_SCHEMA, partial, merge, max_days)
