"""Dashboard data: the category revenue table as a bar-chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sales import chart_series
from ..sources.files import load_table, read_csv
from .etl import preview


def revenue_chart(spark: SparkSession, table_path: str, key: str = "category", value: str = "revenue") -> DataFrame:
    """Load the written revenue table once (cached), log a five-row preview and
    return the chart series: NULL keys dropped, NULL and NaN skipped, by key. The
    cache is released once the series is worked out."""
    table = load_table(spark, table_path, format="parquet", cache=True)
    preview(table, 5)
    series = chart_series(table, key, value).checkpoint()
    table.unpersist()
    return series


def any_table_chart(spark: SparkSession, path: str, format: str = "parquet", key: str = "category",
                    value: str = "revenue") -> DataFrame:
    """Log a five-row preview of any saved table and return its chart series; a table without
    a `value` column has none. CSV keys stay text, and an empty one counts as NULL."""
    table = read_csv(spark, path, multiline=True) if format == "csv" else load_table(spark, path, format)
    preview(table, 5)
    if format == "csv" and value in table.columns:
        table = table.select(F.nullif(key, F.lit("")).alias(key), F.col(value).try_cast("double").alias(value))
    return chart_series(table, key, value)
