"""Joins whose left side has a few very frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of all rows, so there are at most 1000 of them.
HOT_SHARE = 0.001
# Tasks over which the rows of a hot key are spread.
SPREAD = 64


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count: str, spread_by: list[str],
                 hot_share: float = HOT_SHARE, spread: int = SPREAD) -> DataFrame:
    """`rows` joined with `per_key`, which has one row per key and in `count` the key's number of
    rows. Store `per_key` first: it is read three times.

    Rows of a hot key are dealt over `spread` slices by a hash of `spread_by`, and the key's one
    row is repeated for each slice. All other keys have a single slice."""
    total = per_key.agg(F.sum(count)).scalar()
    hot = F.col(count) > total * F.lit(hot_share)
    # At most 1 / hot_share keys, whatever the data.
    hot_keys = per_key.filter(hot).select(key, F.lit(spread).alias("_slices"))
    sliced = (rows.join(F.broadcast(hot_keys), key, "left")
              .withColumn("_slice", F.pmod(F.xxhash64(*spread_by), F.coalesce("_slices", F.lit(1))).cast("int")).drop("_slices"))
    repeated = per_key.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.when(hot, spread - 1).otherwise(0))))
    return sliced.join(repeated, [key, "_slice"]).drop("_slice")
