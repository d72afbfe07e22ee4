"""Forecasts: next week's units of every product, and what recent sale months will finally bring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK = 7
# Weights of the latest week that are tried for each product.
RATES = tuple(i / 10 for i in range(1, 10))


def _smoothed(history: Column, start: Column, rate: Column) -> Column:
    """Squared error of all one-week forecasts, the rate, and the level after the last week."""
    first = F.struct(F.lit(0.0).alias("error"), start.alias("level"))

    def step(state: Column, units: Column) -> Column:
        off = units - state["level"]
        return F.struct((state["error"] + off * off).alias("error"), (rate * units + (1 - rate) * state["level"]).alias("level"))

    return F.reduce(history, first, step, lambda end: F.struct(end["error"].alias("error"), rate.alias("rate"), end["level"].alias("level")))


def demand_forecast(lines: DataFrame, last_day: dt.date | None, key: str = "product_id", units: str = "quantity",
                    day: str = "landing_day") -> DataFrame:
    """Per key: weeks, units, and the forecast for the week after `last_day`.

    Weeks are counted back from `last_day`. A history runs from the key's first week with lines to
    the last week; weeks without lines count as 0. It is smoothed exponentially, from its mean on,
    with the one of RATES that would have forecast the key's own past best. Lines without a key
    are left out, and a very frequent key is summed up before the shuffle."""
    age = F.floor(F.datediff(F.lit(last_day).cast("date"), day) / WEEK).cast("int")
    weekly = lines.filter(F.col(key).isNotNull()).groupBy(key, age.alias("_age")).agg(F.sum(units).alias("_units"))
    known = F.map_from_entries(F.collect_list(F.struct("_age", F.col("_units").cast("double"))))
    products = weekly.groupBy(key).agg(F.max("_age").alias("_oldest"), F.sum("_units").alias("units"), known.alias("_known"))
    history = F.transform(F.sequence("_oldest", F.lit(0)),
                          lambda week: F.coalesce(F.try_element_at("_known", week), F.lit(0.0)))
    rates = F.array(*map(F.lit, RATES))
    return (products.withColumns({"weeks": (F.col("_oldest") + 1).cast("bigint"), "_history": history})
            .withColumn("_mean", F.col("units") / F.col("weeks"))
            .withColumn("_best", F.array_min(F.transform(rates, lambda rate: _smoothed(F.col("_history"), F.col("_mean"), rate))))
            .select(key, "weeks", "units", F.col("_best.level").alias("forecast")))


def _months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def landed_by_delay(lines: DataFrame, first_day: dt.date | None, last_day: dt.date | None, key: str = "category",
                    value: str = "total_amount") -> DataFrame:
    """Sum of `value` per sale_month, key and delay, the months from sale to landing_day (0 for
    lines that landed before their sale month). `age` is the number of months from the sale month
    to that of `last_day`. Only sale months from first_day's to last_day's count, and only finite
    values."""
    last, first = (_months(F.lit(d).cast("date")) for d in (last_day, first_day))
    age = last - _months(F.col("sale_date"))
    finite = ~F.isnan(value) & (F.abs(value) < float("inf"))
    return (lines.filter(finite & age.between(F.lit(0), last - first))
            .withColumns({"sale_month": F.trunc("sale_date", "month"), "age": age,
                          "delay": F.greatest(F.lit(0), _months(F.col("landing_day")) - _months(F.col("sale_date")))})
            .groupBy("sale_month", key, "age", "delay").agg(F.sum(value).alias(value)))


def expected_totals(landed: DataFrame, key: str = "category", value: str = "total_amount") -> DataFrame:
    """Per sale_month and key: what has landed, and what is expected once all late lines are in.

    `landed` is a stored table of landed_by_delay. For every delay d, growth is what the months
    old enough had after d + 1 months over what the same months had after d. A month is expected to
    go through all growth still ahead of it. Everything here has a row per month, key and delay."""
    delay, d = F.col("delay"), F.col("_d")
    steps = (landed.filter("age > 0").withColumn("_d", F.explode(F.sequence(F.greatest(delay - 1, F.lit(0)), F.col("age") - 1)))
             .groupBy("_d").agg(F.sum(value).alias("_after"), F.coalesce(F.sum(F.when(delay <= d, F.col(value))), F.lit(0.0)).alias("_before"))
             .select("_d", F.when(F.col("_before") == 0, 1.0).otherwise(F.try_divide("_after", "_before")).alias("growth")))
    all_steps = steps.agg(F.collect_list(F.struct("_d", "growth"))).scalar()
    ahead = F.reduce(F.filter("_steps", lambda s: s["_d"] >= F.col("age")), F.lit(1.0), lambda done, s: done * s["growth"])
    return (landed.groupBy("sale_month", key, "age").agg(F.sum(value).alias("landed"))
            .withColumn("_steps", all_steps)
            .select("sale_month", key, "landed", (F.col("landed") * ahead).alias("expected")))
