"""Exact split, least squares, R² rules and model save/load."""

import math

import pytest
from pyspark.sql import functions as F

from saleslake.operators import ml


def test_r2_rules(spark):
    def r2(pairs):
        df = spark.createDataFrame(pairs, "y double, prediction double")
        return ml.r2_score(df, "y").first().r2

    assert r2([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)]) == pytest.approx(-6.0)
    assert r2([(5.0, 5.0), (5.0, 5.0)]) == 1.0
    assert r2([(5.0, 5.0), (5.0, 4.0)]) == 0.0
    assert math.isnan(r2([(5.0, 1.0)]))


def test_split_is_exact_disjoint_and_stable(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(101)], "key string")
    a = ml.split(keys, "key")
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == {"test": 21, "train": 80}
    b = ml.split(keys.repartition(7), "key")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    lowest = sorted((r.h, r.key) for r in a.collect())[:21]
    assert {k for _, k in lowest} == {r.key for r in a.filter(F.col("split") == "test").collect()}


def test_split_of_one_row_fails(spark):
    with pytest.raises(Exception, match="no row left for 'train'"):
        ml.split(spark.createDataFrame([("only",)], "key string"), "key").collect()


def test_identity_fit_on_eight_categories(spark, scratch):
    from saleslake.plans.models import train
    df = spark.createDataFrame([(f"c{i}", 100.0 * i) for i in range(1, 9)], "category string, revenue double")
    row = train(spark, df, "category", "revenue", "revenue", f"{scratch}/model").first()
    assert (row.train_rows, row.test_rows) == (6, 2)
    assert row.slope == pytest.approx(1.0) and row.intercept == pytest.approx(0.0, abs=1e-6)
    assert row.r2 == pytest.approx(1.0)


def test_constant_feature_gives_mean(spark):
    df = spark.createDataFrame([(1.0, float(y)) for y in range(4)], "x double, y double")
    slope, intercept = ml.coefficients(ml.fit_linear(df, ["x"], "y"))
    assert slope == pytest.approx(0.0) and intercept == pytest.approx(1.5)


def test_save_load_scores_the_same(spark, scratch):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1) for x in range(10)], "x double, y double")
    model = ml.fit_linear(df, ["x"], "y")
    ml.save_model(model, f"{scratch}/m")
    loaded = ml.load_model(spark, f"{scratch}/m")
    probe = spark.createDataFrame([(3.0,), (None,)], "x double")
    a = [r.prediction for r in ml.predict(probe, model).collect()]
    b = [r.prediction for r in ml.predict(probe, loaded).collect()]
    assert a == b and a[0] == pytest.approx(7.0) and a[1] is None


def test_missing_model_is_reported(spark, scratch):
    with pytest.raises(ml.ModelNotAvailable):
        ml.load_model(spark, f"{scratch}/nothing-here")
    with pytest.raises(ml.ModelNotAvailable):
        ml.predict(spark.createDataFrame([(1.0,)], "revenue double"), None)


def test_approximate_split_needs_no_shuffle(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(2000)], "key string")
    fast = ml.split(keys, "key", exact=False)
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    share = fast.filter(F.col("split") == "test").count() / 2000
    assert 0.15 < share < 0.25


def test_assemble(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "units double, revenue double")
    row = ml.assemble(df, ["units"], "revenue").first()
    assert list(row.features) == [1.0] and row.label == 2.0


def test_any_transformer_can_score(spark):
    from pyspark.ml import Transformer

    class Doubler(Transformer):
        """Stand-in model for the test: predicts twice its input."""

        def _transform(self, df):
            return df.withColumn("prediction", F.col("revenue") * 2)

    row = ml.predict(spark.createDataFrame([(10.0,)], "revenue double"), Doubler()).first()
    assert row.prediction == 20.0
