"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import run_dir

# Links that one task can follow: some 300 MB while it does.
ONE_TASK_LINKS = 1_000_000


def _stars(links: DataFrame, by: str, to: str) -> DataFrame:
    """`links` with the smallest neighbour of `by`, or `by` itself if that is smaller."""
    least = links.groupBy(by).agg(F.least(F.min(to), F.first(by)).alias("least"))
    return links.join(least, by)


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, component) of every node of all links, by following each to its smallest node."""
    parent = {}

    def smallest(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    kind = None
    for batch in batches:
        kind = batch.column(0).type
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            a, b = smallest(a), smallest(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    for i in range(0, len(nodes), 100_000):
        part = nodes[i:i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, kind), pa.array(map(smallest, part), kind)], ["node", "component"])


def connected_components(links: DataFrame, one_task: int = ONE_TASK_LINKS) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its smallest node.

    Up to `one_task` links are followed in a single task. Beyond that, large-star and small-star
    steps alternate: each node's larger neighbours, then its smaller ones, are linked to the
    smallest node around. The links shrink towards one star for each component, after a number
    of steps that grows with the logarithm of the largest component. Each pair of steps is
    written to the shared folder, so a lost executor costs one step, and only a count and a
    checksum reach the driver.
    """
    spark = links.sparkSession
    base = run_dir(spark, "components")
    (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
     .write.parquet(f"{base}/links"))
    links = spark.read.parquet(f"{base}/links")
    if links.count() <= one_task:
        kind = links.schema["a"].dataType.simpleString()
        return links.coalesce(1).mapInArrow(_followed, f"node {kind}, component {kind}")
    state, step = None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_stars(both, "a", "b").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = _stars(large, "a", "b")
        small = (small.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(small.select("a", F.col("least").alias("b"))).distinct())
        path = f"{base}/step-{step}"
        small.write.parquet(path)
        links = spark.read.parquet(path)
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state, step = seen, step + 1
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
