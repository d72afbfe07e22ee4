"""Forecasts, drift, burndown and the product master on made-up rows with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from saleslake.operators import ml
from saleslake.operators.drift import drift_by_month
from saleslake.operators.forecast import demand_forecast, expected_totals, landed_by_delay
from saleslake.operators.ordering import cut_points
from saleslake.operators.worklog import burndown
from saleslake.plans.comparison import compare_models
from saleslake.plans.products import build_product_master, landed_texts

from .compare import diff_rows

day = dt.date.fromisoformat


def test_weeks_without_lines_count_as_zero(spark):
    lines = spark.createDataFrame([
        ("a", 4, day("2026-03-31")), ("a", 8, day("2026-03-10")), ("a", 4, day("2026-03-11")),  # weekly 8, 4, 0, 4
        ("b", 5, day("2026-03-25")), (None, 9, day("2026-03-31"))], "product_id string, quantity int, landing_day date")
    got = {r["product_id"]: r for r in demand_forecast(lines, day("2026-03-31")).collect()}

    def best(u):
        tries = []
        for rate in (i / 10 for i in range(1, 10)):
            level, error = sum(u) / len(u), 0.0
            for x in u:
                error, level = error + (x - level) ** 2, rate * x + (1 - rate) * level
            tries.append((error, rate, level))
        return min(tries)[2]

    assert (got["a"]["weeks"], got["a"]["units"], got["a"]["forecast"]) == (4, 16, pytest.approx(best([8, 4, 0, 4])))
    assert (got["b"]["weeks"], got["b"]["forecast"]) == (1, 5.0) and set(got) == {"a", "b"}
    assert demand_forecast(lines.limit(0), None).count() == 0


def test_recent_months_grow_as_earlier_ones_did(spark, scratch):
    rows = [("x", 100.0, "2026-01-05", "2026-01-06"), ("x", 50.0, "2026-01-05", "2026-02-06"), ("x", 30.0, "2026-01-05", "2026-03-06"),
            ("x", 200.0, "2026-02-05", "2026-02-06"), ("y", 40.0, "2026-02-05", "2026-03-06"),
            (None, 10.0, "2026-03-05", "2026-03-06"), ("x", float("inf"), "2026-03-05", "2026-03-06"), ("x", 5.0, "2025-12-05", "2026-01-06")]
    lines = spark.createDataFrame([(c, v, day(s), day(i)) for c, v, s, i in rows],
                                  "category string, total_amount double, sale_date date, landing_day date")
    landed_by_delay(lines, day("2026-01-06"), day("2026-03-06")).write.parquet(f"{scratch}/landed")
    got = expected_totals(spark.read.parquet(f"{scratch}/landed")).collect()
    first, second = (150 + 240) / (100 + 200), 180 / 150  # growth in the first and in the second month after
    assert diff_rows([tuple(r) for r in got], [
        (day("2026-01-01"), "x", 180.0, 180.0), (day("2026-02-01"), "x", 200.0, 200 * second),
        (day("2026-02-01"), "y", 40.0, 40 * second), (day("2026-03-01"), None, 10.0, 10 * first * second)]) == []


@pytest.mark.parametrize("rows_per_bucket", [3, 1000])
def test_cut_points_are_exact_with_many_buckets(spark, scratch, rows_per_bucket):
    values = [float(i % 17) for i in range(100)] + [5.0] * 60 + [None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    known = sorted(v for v in values if v is not None)
    want = [next(v for v in known if 10 * sum(x <= v for x in known) >= k * len(known)) for k in range(1, 10)]
    assert cut_points(df, "v", 10, rows_per_bucket) == want
    assert cut_points(df.filter("v IS NULL"), "v", 10) == []


def test_drift_starts_with_the_first_month_that_has_values(spark, scratch):
    month = lambda m: dt.date(2026, m, 1)
    rows = [(month(1), None)] + [(month(2), float(i)) for i in range(20)] + [(month(3), float(i)) for i in range(20)] + \
           [(month(4), 1000.0)] * 20 + [(month(4), None)]
    got = drift_by_month(spark.createDataFrame(rows, "month date, revenue double")).orderBy("month").collect()
    assert [tuple(r)[1:3] for r in got] == [(1, 1), (20, 0), (20, 0), (21, 1)]
    assert got[0]["drift"] is None and got[1]["drift"] == got[2]["drift"] == 0 and got[3]["drift"] > 1


def test_burndown_fills_every_day_of_every_route(spark):
    at = dt.datetime.fromisoformat
    items = spark.createDataFrame([
        ("1", 1, "api", at("2026-01-02 10:00:00")), ("1", 5, "etl", at("2026-01-01 23:00:00")),  # listed again, filed earlier
        (" 1", 2, "etl", at("2026-01-03 00:00:00")), ("2", 3, "etl", at("2026-01-04 00:00:00"))],
        "item_id string, position long, type string, created_at timestamp_ntz")
    ledger = spark.createDataFrame([("1", at("2026-01-03 01:00:00")), ("1", at("2026-01-05 01:00:00")), (None, at("2026-01-09 00:00:00")),
                                    ("2", at("2025-12-31 00:00:00")), ("7", at("2026-01-08 00:00:00"))],
                                   "item_id string, completed_at timestamp_ntz")
    got = {(r["route"], r["day"].day): tuple(r)[2:] for r in burndown(items, ledger).collect()}
    assert got == {("api", 1): (1, 0, 1), ("api", 2): (0, 0, 1), ("api", 3): (0, 1, 0), ("api", 4): (0, 0, 0),
                   ("etl", 1): (0, 0, 0), ("etl", 2): (0, 0, 0), ("etl", 3): (1, 0, 1), ("etl", 4): (1, 1, 1)}
    assert burndown(items.limit(0), ledger).count() == 0


def test_best_model_is_saved_and_a_single_fold_has_none(spark, scratch):
    rows = [(f"p{i}", float(i), 3.0, 2.0 * i + 1 + i % 2) for i in range(12)]
    examples = spark.createDataFrame(rows, "id string, units double, fixed double, revenue double")
    fold = F.substring("id", -1, 1)
    got = {r["feature"]: r for r in compare_models(spark, examples, ["units", "fixed"], "revenue", fold, f"{scratch}/a").collect()}
    assert got["units"]["best"] and not got["fixed"]["best"] and got["fixed"]["slope"] == 0
    saved = ml.coefficients(ml.load_model(spark, f"{scratch}/a/model"))
    assert saved == pytest.approx((got["units"]["slope"], got["units"]["intercept"]))
    one = compare_models(spark, examples, ["units"], "revenue", F.lit("all"), f"{scratch}/b").collect()
    assert one[0]["r2"] is None and not one[0]["best"]
    with pytest.raises(ml.ModelNotAvailable):
        ml.load_model(spark, f"{scratch}/b/model")


def test_ids_written_differently_are_one_product(spark, scratch):
    line = lambda n, pid, name, category="Audio", date="2026-01-02": ("f", n, pid, name, category, date)
    rows = [line(1, "P00042", "Lamp"), line(1, "P00042", "Lamp"), line(2, "p-42", " Desk"), line(3, " P0042 ", "Desk", " AUDIO", "2026-02-30"),
            line(4, "P123456", "", None, None), line(5, "P", "b"), line(6, "P", "a"), line(7, " - ", "x"), line(8, None, "x")]
    lines = spark.createDataFrame(rows, "src_file string, src_line long, product_id string, product_name string, category string, date string")
    got = build_product_master(spark, lines, scratch).select("product_key", "product_name", "category", "written_ids", "lines", "first_sale").collect()
    assert diff_rows([tuple(r) for r in got], [("P00042", "Desk", "audio", 3, 3, day("2026-01-02")), ("P123456", None, None, 1, 1, None),
                                               ("P", "a", "audio", 1, 2, day("2026-01-02"))]) == []
    assert spark.read.parquet(f"{scratch}/product_ids").count() == 5


def test_texts_are_cleaned_after_their_lines_are_counted(spark):
    columns = "src_file string, src_line long, product_id string, product_name string, category string, date string"
    plan = landed_texts(spark.createDataFrame([], columns))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan
    assert "cast(date" in plan.split("RepartitionByExpression")[1]  # days are shuffled as dates, not as text
