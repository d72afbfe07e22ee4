"""Exact search for the greatest inner products.

All vectors are turned by an orthogonal rotation that gathers most of their length in the
first coordinates. Candidates are visited by descending length. The first coordinates give a
partial product, and by the Cauchy-Schwarz inequality the rest can add at most the product
of the two remaining lengths: a candidate whose bound stays below a query's k-th best score
so far is passed over. What is left of a chunk of candidates is scored exactly, as one matrix
product.

Queries and candidates meet in blocks of bounded size, each pair of blocks in a task, and
only the k best of each query leave a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import run_dir

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 32_768
CHUNK = 1024
HEAD_SHARE = 0.25  # of the coordinates, for the partial products
SCALE = 256


def quantized(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and q, floor(SCALE * x) of every component. Vectors that are NULL or hold a NULL,
    NaN or infinite component are left out."""
    parts = F.col(vector).cast("array<double>")
    fine = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(vector).isNotNull() & fine).select(
        "vec_id", F.transform(parts, lambda x: F.floor(x * SCALE).cast("long")).alias("q"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    ends = column.offsets.to_numpy()
    sizes = np.diff(ends)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - (ends[:-1] - ends[0])[row]] = column.values.to_numpy()[ends[0]:ends[-1]]
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Singular directions of all vectors, the longest first, from the width x width sum of
    their outer products, to which each task adds one matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            m = _matrix(pa.chunked_array([batch.column(0)]), width).astype(float)
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["i", "x"])

    sums = vectors.select("q").mapInArrow(run, "i long, x double").groupBy("i").agg(F.sum("x").alias("x"))
    matrix = np.zeros(width * width)
    for row in sums.collect():
        matrix[row["i"]] = row["x"]
    return np.linalg.svd(matrix.reshape(width, width))[0]


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of the k best candidates of each query, ties to smaller ids."""
    order = np.argsort(-np.einsum("ij,ij->i", rows.astype(float), rows.astype(float)), kind="stable")
    rows, ids = rows[order], ids[order]
    head = max(1, int(queries.shape[1] * HEAD_SHARE))
    q, c = queries @ turn, rows @ turn
    # The length of the rest stands beside the first coordinates, so that a bound is one product.
    bound_q, bound_c = (np.column_stack([m[:, :head], np.linalg.norm(m[:, head:], axis=1)]) for m in (q, c))
    slack = 1e-9 * (np.linalg.norm(q, axis=1) * max(np.linalg.norm(c[0]), 1)) + 1e-6
    # Products are exact in floating point as long as they stay below 2^53.
    small = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1] < 2.0 ** 53
    exact_q, exact_c = (queries.astype(float), rows.astype(float)) if small else (queries, rows)
    kept = [np.empty(0, np.int64)] * 3
    least = np.full(len(queries), -np.inf)
    # The first chunk is short: every pair in it is sorted, as no query has a k-th best score yet.
    for start, end in pairwise([0, *range(CHUNK // 16, len(rows), CHUNK), len(rows)]):
        limit = (least - slack)[:, None]
        hopeful = bound_q @ bound_c[start:end].T >= limit
        asking, wanted = hopeful.any(axis=1), hopeful.any(axis=0)
        near = ids[start:end][wanted]
        product = exact_q[asking] @ exact_c[start:end][wanted].T
        better = hopeful[asking][:, wanted] & (product >= limit[asking]) & (near != query_ids[asking, None])
        qi, ci = np.nonzero(better)
        score = product[better].astype(np.int64)
        qi, ci = np.flatnonzero(asking)[qi], near[ci]
        qi, vec, score = (np.concatenate(x) for x in zip(kept, (qi, ci, score)))
        order = np.lexsort((vec, -score, qi))
        qi, vec, score = qi[order], vec[order], score[order]
        first = np.searchsorted(qi, qi)
        top = np.arange(len(qi)) - first < k
        kept = [qi[top], vec[top], score[top]]
        full = np.flatnonzero((np.arange(len(qi)) - first)[top] == k - 1)
        least[kept[0][full]] = kept[2][full]
    return tuple(kept)


def exact_top_k(vectors: DataFrame, is_query, k: int = 5, vector: str = "embedding") -> DataFrame:
    """The k greatest integer inner products of each query with all other vectors: query_id,
    rank (from 1), vec_id, score.

    `is_query` is a condition on vec_id. A query with fewer than k other vectors returns all of
    them; ties go to the smaller vec_id. Shorter vectors count as filled up with zeros. Rows
    that share a query's vec_id are no candidates for it, and repeated rows count once.
    """
    spark = vectors.sparkSession
    path = f"{run_dir(spark, 'vectors')}/quantized"
    quantized(vectors, vector).filter("vec_id IS NOT NULL").distinct().write.parquet(path)
    stored = spark.read.parquet(path)
    schema = "query_id long, vec_id long, score long"
    size = stored.agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries"), F.max(F.size("q")).alias("width")).first()
    width = max(size["width"] or 1, 1)
    turn = rotation(stored, width)
    query_blocks, blocks = (-(-n // per) or 1 for n, per in ((size["queries"], QUERY_BLOCK), (size["n"], CANDIDATE_BLOCK)))

    block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = stored.filter(is_query).withColumns({"qb": block(query_blocks, 1)}).withColumn("cb", every(blocks))
    candidates = stored.withColumns({"cb": block(blocks, 2)}).withColumn("qb", every(query_blocks))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        if not asked.num_rows or not rows.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        query_ids = asked["vec_id"].to_numpy()
        qi, ids, score = best_of_block(_matrix(asked["q"], width), query_ids, _matrix(rows["q"], width),
                                       rows["vec_id"].to_numpy(), turn, k)
        return pa.table({"query_id": query_ids[qi], "vec_id": ids, "score": score})

    found = (queries.groupBy("qb", "cb").cogroup(candidates.groupBy("qb", "cb")).applyInArrow(search, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))
