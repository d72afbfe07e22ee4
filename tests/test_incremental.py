"""Restart safety of the day-by-day loads."""

from pyspark.sql import functions as F

from saleslake import queries as Q
from saleslake.plans import incremental as I
from saleslake.sources.files import read_table

from .compare import diff_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_stop_and_rerun_counts_each_file_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    raw = read_table(spark, folder, "raw_sales")
    first = I.incremental_category_revenue(spark, raw, f"{scratch}/inc", max_days=1)
    assert first.count() > 0
    # A stop after writing a state but before logging its files: the half-done
    # version is ignored and the day is merged again, once.
    done = I.AppendLog(spark, f"{scratch}/inc/done", I.DONE_SCHEMA)
    version = done.read().agg(F.max("version")).first()[0]
    first.write.mode("overwrite").parquet(f"{scratch}/inc/state/v={version + 1:010d}")
    final = I.incremental_category_revenue(spark, raw, f"{scratch}/inc")
    again = I.incremental_category_revenue(spark, raw, f"{scratch}/inc")
    want = _rows(Q.sales_etl(spark, folder))
    assert diff_rows(_rows(final), want) == []
    assert diff_rows(_rows(again), want) == []


def test_daily_upsert_equals_daily_revenue(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    raw = read_table(spark, folder, "raw_sales")
    I.daily_revenue_upsert(spark, raw, f"{scratch}/up", max_days=1)
    got = _rows(I.daily_revenue_upsert(spark, raw, f"{scratch}/up").drop("last_landing_day"))
    assert diff_rows(got, _rows(Q.revenue_by_category_day(spark, folder))) == []


def test_many_days_take_one_pass_over_the_prices(spark, scratch):
    """Files of three days, with a Python-side count of how often the lines are aggregated."""
    rows = [(f"f{d}", 1, f"2026-01-0{d}", "c", "1", "2.0") for d in (1, 2, 3)]
    lines = spark.createDataFrame(rows, "src_file string, src_line long, day string, category string, quantity string, "
                                        "unit_price string").withColumn("ingested_at", F.col("day").cast("timestamp_ntz"))
    calls = []

    def partial(landed, file):
        calls.append(file)
        return landed.groupBy(file, "category").agg(F.sum(F.col("unit_price").cast("double")).alias("revenue"))

    def merge(state, part):
        return state.unionByName(part).groupBy("category").agg(F.sum("revenue").alias("revenue"))

    fold = lambda days=None: _rows(I.fold_landing_days(spark, lines, f"{scratch}/f", I.CATEGORY_REVENUE_SCHEMA, partial, merge, days))
    assert fold(2) == [("c", 4.0)] and calls == ["src_file"]
    assert fold() == [("c", 6.0)] and fold() == [("c", 6.0)]
    assert len(calls) == 2
