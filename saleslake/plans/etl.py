"""Sales ETL: landed sales lines to discounted revenue per category."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.sales import (cast_numeric, priced_lines, quarantined_lines, require_columns, revenue_by,
                               with_discount, with_net_amount)
from ..sources.files import read_parquet, write_parquet
from ..sources.landing import broken_records, landing_records, marked_records
from ..sources.splitcsv import read_large_csv

log = logging.getLogger(__name__)


def read_sales(spark: SparkSession, src: str, fmt: str = "csv") -> DataFrame:
    """Landed sales as headed text columns: CSV with a header, or Parquet whose
    sales columns are text. A large CSV file is read by many tasks."""
    if fmt == "csv":
        return read_large_csv(spark, src)
    if fmt == "parquet":
        return read_parquet(spark, src)
    raise ValueError(f"unknown sales format: {fmt}")


def preview(df: DataFrame, n: int = 5) -> list:
    """Log and return up to `n` rows, any `n` (no order)."""
    rows = df.limit(n).collect()
    for row in rows:
        log.info("preview: %s", row.asDict())
    return rows


def sales_etl(spark: SparkSession, src: str, dst: str, fmt: str = "csv", strict: bool = False,
              scale: int | None = None, quarantine: str | None = None, preview_rows: int = 5) -> DataFrame:
    """Read landed sales at `src`, price them, sum net revenue per category and
    overwrite `dst` with it as Parquet. Fails before writing anything when
    quantity, unit_price or category is missing. Lines dropped for their quantity
    go to `quarantine` when given. The preview is read back from the written table
    so the result is computed once. Returns the written table."""
    lines = read_sales(spark, src, fmt)
    require_columns(lines)
    if quarantine:
        write_parquet(quarantined_lines(lines), quarantine)
    write_parquet(revenue_by(priced_lines(lines, strict=strict), "category", scale=scale), dst)
    written = read_parquet(spark, dst)
    if preview_rows:
        preview(written, preview_rows)
    return written


def preview_frame(df: DataFrame, n: int = 5, order_by: list | None = None) -> DataFrame:
    """Up to `n` rows: any `n`, or the first `n` in `order_by` order (a top-n that
    keeps n rows per task, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def counted_revenue(records: DataFrame, counts: Observation) -> DataFrame:
    """Revenue per category of landed records (see marked_records). `counts` takes the number of
    records read (`rows_in`) and of categories (`rows_out`) while the result is written.

    The number of records rides along in the same aggregation and is taken behind its shuffle,
    where every row is seen once even if a lost executor makes earlier work run again."""
    kept = F.col("well_formed") & (F.col("quantity") > 0)
    priced = records.transform(cast_numeric).transform(with_discount).transform(with_net_amount)
    return (priced.groupBy("category")
            .agg(F.sum(F.when(kept, F.col("total_amount"))).alias("revenue"), F.count_if(kept).alias("_kept"),
                 F.count(F.lit(1)).alias("_records"))
            .observe(counts, F.sum("_records").alias("rows_in"), F.count_if(F.col("_kept") > 0).alias("rows_out"))
            .filter(F.col("_kept") > 0).select("category", "revenue"))


def landing_etl(spark: SparkSession, landing: DataFrame, dst: str, quarantine: str, preview_rows: int = 5,
                counts: Observation | None = None) -> DataFrame:
    """Landed CSV record text to revenue per category. Every file is read with its
    own header; records that are blank or have the wrong field count go to
    `quarantine` with their file and line; the result overwrites `dst` as Parquet.
    `counts` takes the records read and the categories written (see counted_revenue)."""
    write_parquet(broken_records(landing), quarantine)
    if counts is None:
        revenue = revenue_by(priced_lines(landing_records(landing)), "category")
    else:
        revenue = counted_revenue(marked_records(landing), counts)
    write_parquet(revenue, dst)
    written = read_parquet(spark, dst)
    if preview_rows:
        preview(written, preview_rows)
    return written
