"""Model jobs: train and save a one-feature revenue model, score with a saved one."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import ml
from ..operators.requests import parse_requests
from ..sources.files import write_parquet

log = logging.getLogger(__name__)


def train(spark: SparkSession, table: DataFrame, key: str, feature: str, label: str, model_path: str,
          run_path: str | None = None, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    """Fit label ~ feature on the train split of `table` (unique `key`), save the
    model to `model_path`, and return the run summary: model, slope, intercept,
    held-out r2, train_rows, test_rows. Rows with a NULL or NaN feature or label are
    left out first. With `run_path` the summary is also written there."""
    rows = ml.clean_training_rows(table, {feature, label})
    split = ml.split(rows.select(key, *sorted({feature, label})), key, test_size, seed).checkpoint()
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    train_rows = split.filter(F.col("split") == "train")
    test_rows = split.filter(F.col("split") == "test")
    model = ml.fit_linear(train_rows, [feature], label)
    ml.save_model(model, model_path)
    slope, intercept = ml.coefficients(model)
    score = ml.r2_score(ml.predict(test_rows, model), label)
    summary = score.select(
        F.lit(ml.MODEL_NAME).alias("model"), F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept"),
        "r2", F.lit(counts.get("train", 0)).cast("bigint").alias("train_rows"), "test_rows")
    if run_path:
        write_parquet(summary, run_path)
        summary = spark.read.parquet(run_path)
    log.info("trained %s slope=%s intercept=%s", ml.MODEL_NAME, slope, intercept)
    return summary


def score_requests(spark: SparkSession, requests: DataFrame, model_path: str, out_path: str | None = None,
                   counts: Observation | None = None) -> DataFrame:
    """Score every request body with the saved model. The model is loaded before
    the requests are read, and a missing model raises ModelNotAvailable. Bodies
    without a usable revenue keep NULL revenue and prediction, status 'invalid'.
    `counts` takes the requests (`rows_in`) and those scored (`rows_out`) while they are written."""
    model = ml.load_model(spark, model_path)
    parsed = parse_requests(requests).withColumn("revenue", F.col("revenue").cast("double"))
    scored = ml.predict(parsed, model)
    ok = F.col("status") == "ok"
    result = scored.select("request_id", F.when(ok, F.col("revenue")).alias("revenue"),
                           F.when(ok, F.col("prediction")).alias("prediction"),
                           F.when(ok, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"))
    if counts:
        result = result.observe(counts, F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("status") == "ok").alias("rows_out"))
    if out_path:
        write_parquet(result, out_path)
        return spark.read.parquet(out_path)
    return result
