"""Models judged over time against fits from scratch on made-up months."""

import datetime as dt
import math

import numpy as np

from saleslake.plans.backtest import monthly_backtest

from .compare import diff_rows


def _by_hand(rows):
    out = []
    months = sorted({m for m, *_ in rows})
    for month in months[1:]:
        x, y = np.array([r[1:] for r in rows if r[0] < month]).T
        slope = 0.0 if np.ptp(x) == 0 else np.polyfit(x, y, 1)[0]
        intercept = y.mean() - slope * x.mean()
        tx, ty = np.array([r[1:] for r in rows if r[0] == month]).T
        res, tot = ((ty - slope * tx - intercept) ** 2).sum(), ((ty - ty.mean()) ** 2).sum()
        r2 = math.nan if len(ty) < 2 else (1 - res / tot if tot else float(res == 0))
        out.append((month, slope, intercept, r2, len(x), len(tx)))
    return out


def test_each_month_equals_a_fit_from_scratch(spark, scratch):
    draw = np.random.default_rng(6)
    month = lambda i: dt.date(2026 + i // 12, i % 12 + 1, 1)
    rows = [(month(0), 4, 10.0), (month(0), 4, 20.0),  # constant units
            (month(2), 3, 15.0), (month(2), 9, 15.0),  # constant revenue, predicted exactly
            (month(3), 7, 1.0)]                        # a single example
    rows += [(month(i), int(x), float(3e6 + 250.0 * x + draw.normal(0, 400))) for i in (4, 5, 6, 13) for x in draw.integers(1, 5000, 40)]
    odd = [(month(5), 5, None), (month(5), 5, math.nan), (month(9), None, 5.0)]
    table = lambda r: spark.createDataFrame(r, "month date, units long, revenue double").repartition(5)
    got = [tuple(r) for r in monthly_backtest(spark, table(rows + odd), "month", "units", "revenue", f"{scratch}/all").collect()]
    assert diff_rows(got, _by_hand(rows)) == []
    early = [r for r in rows if r[0] < month(5)]
    before = monthly_backtest(spark, table(early), "month", "units", "revenue", f"{scratch}/early").collect()
    assert diff_rows(before, [r for r in got if r[0] < month(5)]) == []
    runs = spark.read.parquet(f"{scratch}/all/runs").select("model", "r2").collect()
    assert len(runs) == len(got) and spark.read.parquet(f"{scratch}/all/models").count() == len(got)


def test_one_month_gives_no_rows(spark, scratch):
    table = spark.createDataFrame([(dt.date(2026, 1, 1), 1, 2.0)], "month date, units long, revenue double")
    assert monthly_backtest(spark, table, "month", "units", "revenue", scratch).count() == 0
