"""Packing tokenized documents into training sequences by the sum-of-squares rule.

A document longer than a sequence is cut into full pieces behind a shorter first one, so at
most one piece of a document needs a place beside others. Those pieces go, longest first,
into the open sequence that leaves the smallest sum of squared counts of open sequences per
free length; that keeps free lengths varied, so that later pieces find an exact fit. A new
sequence is opened only when no open one has room.

Documents are dealt into groups of bounded size and each group is packed by one task. A
group leaves a handful of sequences partly filled, a share that doesn't depend on the number
of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import run_dir
from .bpe import load_bpe
from .textcells import text_slices

GROUP_DOCS = 8192


def sum_of_squares_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each item; every length must be from 1 to capacity."""
    open_count = np.zeros(capacity + 1, np.int64)
    holders: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        room = open_count[size:]
        # Change of the sum of squares when a sequence with this much room takes the item;
        # full sequences no longer count.
        change = 2 * (open_count[:capacity + 1 - size] - room) + 2
        change[0] = 1 - 2 * room[0]
        fits = np.flatnonzero(room)
        if len(fits):
            left = int(fits[np.argmin(change[fits])])
            open_count[left + size] -= 1
            place = holders[left + size].pop()
        else:
            left, place, opened = capacity - size, opened, opened + 1
        if left:
            open_count[left] += 1
            holders[left].append(place)
        sequence[i], offset[i] = place, capacity - left - size
    return sequence, offset


def _checksums(ids: memoryview, capacity: int) -> list[int]:
    """CRC-32 of each piece of a document's ids."""
    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    return [zlib.crc32(ids[a:b]) for a, b in pairwise(cuts)]


def tokenized_lengths(docs: DataFrame, vocabulary: str, capacity: int, end_id: int,
                      text: str = "text") -> DataFrame:
    """doc_id, n_ids (token ids of the text and end_id) and checksums: the CRC-32 of each
    piece's ids as little-endian 32-bit integers. NULL texts count as empty."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary, speculate=False)
        for part, texts in text_slices(batches, text):
            ids, ends = bpe.encode(texts)
            closed = memoryview(np.insert(ids, ends, end_id))
            cuts = np.append(0, ends + np.arange(1, len(ends) + 1))
            sums = [_checksums(closed[a:b], capacity) for a, b in pairwise(cuts.tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column(part.schema.get_field_index("doc_id")),
                 pa.array(np.diff(cuts), pa.int64()), pa.array(sums, pa.list_(pa.int64()))],
                ["doc_id", "n_ids", "checksums"])

    return docs.select("doc_id", text).mapInArrow(
        run, f"doc_id {doc_type}, n_ids long, checksums array<long>")


def _pack_group(table: pa.Table, capacity: int) -> pa.Table:
    """Places of all pieces of the documents of one group."""
    n = table["n_ids"].to_numpy()
    first = np.where(n % capacity, n % capacity, capacity)
    pieces = (n - first) // capacity + 1
    doc = np.repeat(np.arange(len(n)), pieces)
    heads = np.cumsum(pieces) - pieces
    piece = np.arange(len(doc)) - heads[doc]
    start = np.where(piece, first[doc] + (piece - 1) * capacity, 0)
    length = np.where(piece, capacity, first[doc])
    sequence, offset = np.empty(len(doc), np.int64), np.zeros(len(doc), np.int64)
    short = length < capacity
    sequence[short], offset[short] = sum_of_squares_packing(length[short], capacity)
    opened = int(sequence[short].max(initial=-1)) + 1
    sequence[~short] = opened + np.arange(int((~short).sum()))
    group = table["packing_group"][0].as_py()
    return pa.table({
        "doc_id": table["doc_id"].take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
        "start": start, "length": length, "ids_crc32": table["checksums"].combine_chunks().flatten(),
        "sequence_id": (group << 40) + sequence, "offset": offset})


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024,
                   text: str = "text", group_docs: int = GROUP_DOCS) -> DataFrame:
    """One row per piece of a document: doc_id, piece (from 0), start (its document's ids
    before it), length, ids_crc32, sequence_id and offset (ids before it in the sequence).

    Every row of `docs` is packed, also NULL or empty texts (just `end_id`), NULL ids and
    repeated rows; other columns are ignored. The tokenized lengths are written to the shared
    folder once, which also gives the number of groups.
    """
    path = f"{run_dir(docs.sparkSession, 'packing')}/lengths"
    (tokenized_lengths(docs, vocabulary, capacity, end_id, text)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    lengths = docs.sparkSession.read.parquet(path)
    groups = -(-lengths.count() // group_docs) or 1
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return (lengths.withColumn("packing_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
                   .drop("_row").groupBy("packing_group")
                   .applyInArrow(lambda table: _pack_group(table, capacity),
                                 f"doc_id {doc_type}, piece int, start long, length long, ids_crc32 long, "
                                 "sequence_id long, offset long"))
