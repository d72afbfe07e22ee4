"""The whole data flow in one run: landed CSV files to revenue, model, scored requests and chart."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as QC
from ..operators.sales import chart_series
from ..sources.files import read_parquet, write_parquet
from . import models
from .etl import landing_etl

log = logging.getLogger(__name__)

REVENUE_CHECKS = [QC.columns_match(["category", "revenue"]), QC.not_null("category"), QC.not_null("revenue")]
REPORT = "stage string, rows_in bigint, rows_out bigint, success boolean"


def refresh(spark: SparkSession, landing: DataFrame, requests: DataFrame, root: str) -> DataFrame:
    """Run every stage on what the earlier ones wrote under `root`, and report on each.

    `category_revenue`, `quarantine`, `validation`, `model`, `run`, `predictions` and `chart` are
    written there, then the report itself: one row per stage with the rows that went in and came
    out. They are counted while the stage writes. A failed validation is reported and doesn't stop
    the run; any other failure does."""
    report = []

    def done(stage: str, rows_in: int | None, rows_out: int | None, success: bool = True) -> None:
        report.append((stage, rows_in or 0, rows_out or 0, success))
        log.info("%s: %s rows in, %s out, success %s", *report[-1])

    etl_counts = Observation()
    revenue = landing_etl(spark, landing, f"{root}/category_revenue", f"{root}/quarantine", 0, etl_counts)
    done("etl", **etl_counts.get)
    categories = etl_counts.get["rows_out"]

    write_parquet(QC.validate(revenue, REVENUE_CHECKS), f"{root}/validation")
    passed = read_parquet(spark, f"{root}/validation").filter(~F.col("success")).isEmpty()
    whole = revenue.filter(F.col("category").isNotNull() & F.col("revenue").isNotNull() & ~F.isnan("revenue")).count()
    done("validate", categories, whole, passed)

    run = models.train(spark, revenue, "category", "revenue", "revenue", f"{root}/model", f"{root}/run").first()
    done("train", run.train_rows + run.test_rows, run.train_rows)

    score_counts = Observation()
    models.score_requests(spark, requests, f"{root}/model", f"{root}/predictions", score_counts)
    done("score", **score_counts.get)

    chart_counts = Observation()
    write_parquet(chart_series(revenue).observe(chart_counts, F.count(F.lit(1)).alias("rows_out")), f"{root}/chart")
    done("chart", categories, **chart_counts.get)

    write_parquet(spark.createDataFrame(report, REPORT).coalesce(1), f"{root}/report")
    return read_parquet(spark, f"{root}/report")
