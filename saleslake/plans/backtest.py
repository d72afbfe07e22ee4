"""Judging a revenue model over time: trained on all earlier months, measured on the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.regression import intercept_of, line_sums, merge_sums, slope_of
from ..operators import ml
from ..sources.files import read_parquet, write_parquet

def models_by_month(examples: DataFrame, month: str, feature: str, label: str) -> DataFrame:
    """For every month but the first, the line label = slope x feature + intercept fitted by least
    squares on the examples of all earlier months: month, slope, intercept, train_rows.

    The examples are aggregated once, map-side; what follows has one row per month."""
    monthly = examples.groupBy(month).agg(line_sums(F.col(feature).cast("double"), F.col(label).cast("double")).alias("_own"))
    earlier = F.collect_list("_own").over(Window.orderBy(month).rowsBetween(Window.unboundedPreceding, -1))
    fitted = (monthly.withColumn("_earlier", earlier).filter(F.size("_earlier") > 0)
              .withColumn("_all", merge_sums(F.col("_earlier"))).withColumn("slope", slope_of(F.col("_all"))))
    return fitted.select(month, "slope", intercept_of(F.col("_all"), F.col("slope")).alias("intercept"),
                         F.col("_all.n").cast("bigint").alias("train_rows"))


def monthly_backtest(spark: SparkSession, examples: DataFrame, month: str, feature: str, label: str, root: str) -> DataFrame:
    """Train on all earlier months and measure on each month: month, slope, intercept, r2,
    train_rows, test_rows. Examples without a numeric feature or label are left out.

    Under `root` stay the examples, every month's model (`models`) and the runs with the model's
    name and r2 (`runs`). Later months never change an earlier month's row."""
    write_parquet(ml.clean_training_rows(examples, [feature, label]).select(month, feature, label), f"{root}/examples")
    stored = read_parquet(spark, f"{root}/examples")
    write_parquet(models_by_month(stored, month, feature, label), f"{root}/models")
    models = read_parquet(spark, f"{root}/models")
    # One row per month, so the models go to the examples and not the other way round.
    scored = stored.join(F.broadcast(models), month).withColumn(
        "prediction", F.col("slope") * F.col(feature) + F.col("intercept"))
    scores = ml.r2_scores(scored, [month, "slope", "intercept", "train_rows"], label)
    write_parquet(scores.withColumn("model", F.lit(ml.MODEL_NAME)), f"{root}/runs")
    return read_parquet(spark, f"{root}/runs").select(month, "slope", "intercept", "r2", "train_rows", "test_rows")
