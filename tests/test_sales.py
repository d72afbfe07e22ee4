"""Pricing, sums and the ETL job on hand-made sales lines."""

import math

import pytest
from pyspark.sql import functions as F

from saleslake import queries as Q
from saleslake.operators import sales as S
from saleslake.plans import etl
from saleslake.sources.files import write_csv

# Made-up dirty lines: text as landed, each with a stale incoming total of 999.
DIRTY = [
    ("A", "9", "10"), ("A", "10", "10"), ("A", "10.0", "10"), ("A", "2.7", "50"),
    ("B", "2", "abc"), ("B", "10", None),
    ("C", "0", "10"), ("C", "-1", "10"), ("C", "abc", "10"), ("C", None, "10"),
    ("D", "1", "-1"), ("D", "1", "-0.5"), (None, "3", "5"),
]


@pytest.fixture()
def dirty(spark):
    return spark.createDataFrame([(c, q, p, "999") for c, q, p in DIRTY],
                                 "category string, quantity string, unit_price string, total_amount string")


def test_priced_lines(dirty):
    rows = {(r.category, r.quantity, r.unit_price): r for r in S.priced_lines(dirty).collect()}
    assert len(rows) == 8
    r = rows[("A", 10, 10.0)]
    assert (r.discount, r.total_amount) == (1.0, 90.0)
    assert math.isclose(r.log_revenue, 4.510860, rel_tol=1e-6)
    assert rows[("A", 2, 50.0)].total_amount == 100.0
    assert rows[("B", 2, None)].total_amount is None
    assert rows[("B", 10, None)].discount is None
    assert rows[("D", 1, -1.0)].log_revenue is None
    assert math.isclose(rows[("D", 1, -0.5)].log_revenue, -0.693147, rel_tol=1e-6)
    assert rows[(None, 3, 5.0)].total_amount == 15.0


def test_quarantine_and_priced_cover_all_rows(dirty):
    q = {(r.category, r.quantity): r.reason for r in S.quarantined_lines(dirty).collect()}
    assert q == {("C", "0"): "non_positive_quantity", ("C", "-1"): "non_positive_quantity",
                 ("C", "abc"): "unparseable_quantity", ("C", None): "unparseable_quantity"}
    assert S.priced_lines(dirty).count() + len(q) == dirty.count()


def test_total_amount_mismatch(spark, scratch):
    # Made-up texts, each with whether its total counts as wrong.
    lines = [("2", "5", "10", False), ("2", "5", "10.004", False), ("2", "5", "10.01", True), ("2", "5", "10.01", True),
             ("2", "5", None, True), ("2", "5", "abc", True), ("2", "5", "", True), ("2", "5", "NaN", True), ("2", "NaN", "10", True),
             ("2", "inf", "inf", True), ("x", "5", "10", False), ("x", "5", None, False), ("2", None, "10", False), (None, "", None, False)]
    rows = [("f", i // 2, *texts) for i, (*texts, _) in enumerate(lines)]
    spark.createDataFrame(rows, "src_file string, src_line long, quantity string, unit_price string, total_amount string"
                          ).write.parquet(f"{scratch}/raw_sales.parquet")
    found = Q.total_amount_mismatch(spark, scratch)
    want = [(i // 2, t) for i, (_, _, t, wrong) in enumerate(lines) if wrong]
    assert sorted(((r.src_line, r.incoming_total) for r in found.collect()), key=str) == sorted(want, key=str)
    condition = next(x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x)
    assert condition.count("nan") == 2  # price and total are each looked at for NaN once


def test_revenue_by_category(dirty):
    got = {r.category: r.revenue for r in S.revenue_by(S.priced_lines(dirty)).collect()}
    assert got == {"A": 370.0, "B": None, "D": -1.5, None: 15.0}


def test_sum_rules_differ_for_nan_and_null(spark):
    df = spark.createDataFrame([("a", None), ("b", float("nan")), ("b", 1.0), (None, 2.0)], "category string, revenue double")
    plain = {r.category: r.revenue for r in S.revenue_by(df, value="revenue").collect()}
    assert plain["a"] is None and math.isnan(plain["b"]) and plain[None] == 2.0
    chart = [tuple(r) for r in S.chart_series(df).collect()]
    assert chart == [("a", 0.0), ("b", 1.0)]


def test_decimal_sum_ignores_row_order(spark, dirty):
    priced = S.priced_lines(dirty)
    a = {r.category: r.revenue for r in S.revenue_by(priced, scale=4).collect()}
    b = {r.category: r.revenue for r in S.revenue_by(priced.repartition(7), scale=4).collect()}
    assert a == b


def test_strict_cast_fails(dirty):
    with pytest.raises(Exception):
        S.priced_lines(dirty, strict=True).collect()


def test_etl_csv_to_parquet(spark, scratch):
    src, dst = f"{scratch}/in", f"{scratch}/out"
    one = spark.createDataFrame([("2025-01-01", "P0001", "Test", "Electronics", "1", "100.0")],
                                "date string, product_id string, product_name string, category string, quantity string, unit_price string")
    write_csv(one, src)
    out = etl.sales_etl(spark, src, dst)
    assert [tuple(r) for r in out.collect()] == [("Electronics", 100.0)]
    assert [tuple(r) for r in spark.read.parquet(dst).collect()] == [("Electronics", 100.0)]


def test_etl_missing_columns_writes_nothing(spark, scratch):
    src, dst = f"{scratch}/in", f"{scratch}/out"
    write_csv(spark.createDataFrame([("2025-01-01", "P0001")], "date string, product_id string"), src)
    with pytest.raises(ValueError, match=r"\['quantity', 'unit_price', 'category'\]"):
        etl.sales_etl(spark, src, dst)
    import os
    assert not os.path.exists(dst)


def test_results_survive_repartitioning(spark, dirty):
    a = sorted(map(tuple, S.revenue_by(S.priced_lines(dirty)).fillna(-1.0, ["revenue"]).collect()), key=str)
    b = sorted(map(tuple, S.revenue_by(S.priced_lines(dirty.repartition(5))).fillna(-1.0, ["revenue"]).collect()), key=str)
    assert a == b


def test_price_outliers(spark, scratch):
    import datetime as dt
    from saleslake import queries as Q
    # Made-up landed lines: product A has prices 100..139 plus two far-off ones; B has too few prices to judge.
    t = dt.datetime(2026, 1, 1)
    rows = [("f", i, t, "2026-01-01", "A", "n", "c", "1", str(100 + i), None) for i in range(40)]
    rows += [("f", 100, t, "2026-01-01", "A", "n", "c", "1", "1e3", None), ("f", 101, t, "2026-01-01", "A", "n", "c", "1", "-50", None)]
    rows += [("g", i, t, "2026-01-01", "B", "n", "c", "1", str(5000 * i), None) for i in range(5)]
    schema = ("src_file string, src_line long, ingested_at timestamp_ntz, date string, product_id string, "
              "product_name string, category string, quantity string, unit_price string, total_amount string")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/raw_sales.parquet")
    got = sorted((r.src_line, r.unit_price) for r in Q.price_outliers_by_product(spark, scratch).collect())
    assert got == [(100, "1e3"), (101, "-50")]


def test_clean_table_fills_the_usual_category(spark):
    """Made-up lines: one delivered twice, ids and categories written in several ways."""
    rows = [("f", 1, "p1 ", "Audio", "1"), ("f", 1, "p1 ", "Audio", "1"), ("f", 2, "P1", "toys\u00a0", "1"),
            ("f", 3, "\u00a0P1", " TOYS", "2"), ("f", 4, "p1", " \t", "10"), ("f", 5, None, None, "1"),
            ("f", 6, "P2", "", "1"), ("f", 7, "P3", "b", "1"), ("f", 8, "P3", "a", "1"), ("f", 9, "p3", None, "1"),
            ("f", 10, "P1", "Audio", "0")]
    df = spark.createDataFrame(rows, "src_file string, src_line long, product_id string, category string, quantity string")
    df = df.withColumns({"date": F.lit("2026-02-30"), "product_name": F.lit("n"), "unit_price": F.lit("2.0")})
    got = {r.src_line: (r.product_id, r.category, r.category_filled) for r in S.fill_category(S.clean_lines(df)).collect()}
    assert got == {1: ("P1", "audio", False), 2: ("P1", "toys", False), 3: ("P1", "toys", False), 4: ("P1", "toys", True),
                   5: (None, None, False), 6: ("P2", None, False), 7: ("P3", "b", False), 8: ("P3", "a", False),
                   9: ("P3", "a", True)}


def sorted_before_exchange(df) -> bool:
    """Whether the plan sorts rows that have not been shuffled."""
    return "Sort [" in df._jdf.queryExecution().executedPlan().toString().partition("Exchange")[2]


def test_repeated_deliveries_are_counted_after_the_shuffle_alone(spark, scratch):
    from saleslake import queries as Q
    # Made-up landed lines, one of them delivered three times.
    rows = [("f", 1, "toys", "1", "2.0"), ("f", 2, None, "2", "1.0"), ("f", 1, "toys", "1", "2.0"), ("f", 1, "toys", "1", "2.0")]
    spark.createDataFrame(rows, "src_file string, src_line long, category string, quantity string, unit_price string"
                          ).write.parquet(f"{scratch}/raw_sales.parquet")
    got = Q.dedup_landed_lines(spark, scratch)
    assert not sorted_before_exchange(got)
    assert sorted((r.src_line, r.category, r.copies) for r in got.collect()) == [(1, "toys", 3), (2, None, 1)]


def test_clean_lines_sorts_shuffled_rows_only(spark, scratch):
    # A made-up line, delivered twice.
    df = spark.createDataFrame([("f", 1, "2026-01-02", "p1", "n", "Toys", "1", "2.0")] * 2,
                               "src_file string, src_line long, date string, product_id string, product_name string, "
                               "category string, quantity string, unit_price string")
    df.write.parquet(f"{scratch}/lines")
    got = S.clean_lines(spark.read.parquet(f"{scratch}/lines"))
    assert not sorted_before_exchange(got)
    assert [(r.src_line, r.category) for r in got.collect()] == [(1, "toys")]
