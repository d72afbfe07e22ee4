"""Choosing the feature of a one-feature revenue model by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.regression import intercept_of, line_sums, merge_sums, slope_of, squared_error
from ..operators import ml
from ..sources.files import read_parquet, write_parquet


def cross_validated(examples: DataFrame, features: Sequence[str], label: str, fold: Column) -> DataFrame:
    """One row per feature: feature, r2, best, slope, intercept.

    Every fold is predicted by the line fitted on all other folds, and r2 covers all predictions
    together. It is NULL with a single fold or a constant label. `best` marks the highest r2, of
    equal ones the first name. slope and intercept are fitted on all examples.

    The examples are aggregated once per feature and fold. Fits and errors follow from these
    sums, so what comes after has one row per feature and fold."""
    each = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features)))
    long = examples.select(fold.alias("_fold"), F.col(label).cast("double").alias("y"), each.alias("_each"))
    sums = long.groupBy("_each.feature", "_fold").agg(line_sums(F.col("_each.x"), F.col("y")).alias("_own"))
    folds = F.collect_list(F.struct("_fold", "_own")).over(Window.partitionBy("feature"))
    others = F.filter("_folds", lambda other: other["_fold"] != F.col("_fold"))
    fitted = (sums.withColumn("_folds", folds)
              .withColumns({"_rest": merge_sums(F.transform(others, lambda o: o["_own"]))})
              .withColumn("_slope", slope_of(F.col("_rest")))
              .withColumn("_error", squared_error(F.col("_own"), F.col("_slope"), intercept_of(F.col("_rest"), F.col("_slope")))))
    scored = (fitted.groupBy("feature").agg(F.sum("_error").alias("_error"), F.collect_list("_own").alias("_all"))
              .withColumns({"_folds": F.size("_all"), "_all": merge_sums(F.col("_all"))})
              .withColumn("slope", slope_of(F.col("_all")))
              .withColumn("r2", F.when((F.col("_folds") > 1) & (F.col("_all.y_least") < F.col("_all.y_most")),
                                       1 - F.col("_error") / F.col("_all.yy"))))
    # Rounded, so that features with the same values tie whatever the order of their sums.
    place = F.row_number().over(Window.orderBy(F.desc_nulls_last(F.round("r2", 12)), "feature"))
    return scored.select("feature", "r2", ((place == 1) & F.col("r2").isNotNull()).alias("best"), "slope",
                         intercept_of(F.col("_all"), F.col("slope")).alias("intercept"))


def compare_models(spark: SparkSession, examples: DataFrame, features: Sequence[str], label: str, fold: Column,
                   root: str) -> DataFrame:
    """Compare the features (see cross_validated), and keep the best model for scoring.

    Examples with a NULL or NaN feature or label are left out. Under `root` stay the examples,
    every run with the model's name (`runs`) and the best model fitted on all examples (`model`);
    no model is saved when no feature has an r2."""
    write_parquet(ml.clean_training_rows(examples, [*features, label]), f"{root}/examples")
    stored = read_parquet(spark, f"{root}/examples")
    write_parquet(cross_validated(stored, features, label, fold).withColumn("model", F.lit(ml.MODEL_NAME)), f"{root}/runs")
    runs = read_parquet(spark, f"{root}/runs")
    best = runs.filter("best").first()
    if best:
        rows = stored.select(F.col(best["feature"]).cast("double").alias(best["feature"]), label)
        ml.save_model(ml.fit_linear(rows, [best["feature"]], label), f"{root}/model")
    return runs.select("feature", "r2", "best", "slope", "intercept")
