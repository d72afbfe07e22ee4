"""Joins with a hot key, and ranks over many ranges."""

from pyspark.sql import functions as F

from saleslake import queries as Q
from saleslake.operators.skew import join_per_key


def test_hot_key_is_spread_and_nothing_lost(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 2000)).alias("k"))
    per_key = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top"))
    joined = join_per_key(rows, per_key, "k", "n", ["id"])
    plain = rows.join(per_key, "k")
    assert sorted(map(tuple, joined.select("id", "k", "n", "top").collect())) == sorted(map(tuple, plain.select("id", "k", "n", "top").collect()))
    slices = join_per_key(rows, per_key, "k", "n", ["id"]).filter("k = 'hot'").count()
    assert slices == rows.filter("k = 'hot'").count()


def test_ranks_are_whole_with_many_ranges(spark, data_dir):
    ranked = Q.product_revenue_predictions(spark, f"{data_dir}/sf0.001", rows_per_bucket=40).orderBy("shortfall_rank").collect()
    assert [r.shortfall_rank for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) > 200
    keys = [(round(r.residual, 6), r.product_id) for r in ranked]
    assert keys == sorted(keys)
