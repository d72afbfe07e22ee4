"""Loading saved tables: inferred column types, previews and released caches."""

import datetime as dt

from pyspark.sql import functions as F

from saleslake import queries as Q
from saleslake.operators.ordering import global_row_number
from saleslake.plans.dashboard import revenue_chart
from saleslake.sources.files import load_table


def test_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text('n,price,day,name,mixed\n1,2.5,2026-01-01,"a\nb",1\n,3,2026-01-02,"",x\n')
    table = load_table(spark, str(tmp_path / "t.csv"))
    assert dict(table.dtypes) == {"n": "int", "price": "double", "day": "date", "name": "string", "mixed": "string"}
    assert [tuple(r) for r in table.collect()] == [(1, 2.5, dt.date(2026, 1, 1), "a\nb", "1"), (None, 3.0, dt.date(2026, 1, 2), "", "x")]


def test_preview_shows_rows_of_the_result(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    shown = Q.etl_result_preview(spark, folder).collect()
    revenue = {r.category: r.revenue for r in Q.sales_etl(spark, folder).collect()}
    assert len(shown) == 5 and all(abs(revenue[r.category] - r.revenue) < 1e-3 for r in shown)


def test_chart_releases_its_cache(spark, scratch):
    spark.createDataFrame([("b", 1.0), ("a", None), (None, 2.0), ("b", 2.0)], "category string, revenue double").write.parquet(f"{scratch}/t")
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = cached()
    assert [tuple(r) for r in revenue_chart(spark, f"{scratch}/t").collect()] == [("a", 0.0), ("b", 3.0)]
    assert cached() == before


def test_local_times_keep_their_order_across_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        start = dt.datetime(2026, 3, 29, 0, 30)  # 02:00 to 03:00 does not exist there on this day
        times = [start + dt.timedelta(minutes=10 * i, microseconds=i) for i in range(40)]
        df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        ranked = global_row_number(df, "t", [F.col("t")], "n", rows_per_bucket=3).orderBy("n").collect()
        assert [r.t for r in ranked] == times and [r.n for r in ranked] == list(range(1, 41))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
