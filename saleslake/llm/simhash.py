"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint holds, for each of 64 bits, whether more than half of the hashes of the text's
word shingles have the bit set. Fingerprints that differ in at most four bits are linked, and
linked documents form groups.

To find the links, a fingerprint is cut into three segments of at most 23 bits. Four
differing bits leave either one segment without any and another with at most two, or at most
two in every segment. Segments with at most two differing bits share a near index of the
Golay code (see golay.py), so linked fingerprints share a key made of one exact segment and a
near index of another, or of near indices of all three. Keys of 34 bits and more keep chance
meetings rare, and every meeting is verified.

All fingerprints of a key meet in one task, sorted. There each one that was reached is compared
with those not reached yet, so many near copies of a text cost about as many comparisons as they
are, and only the links that first reach a fingerprint are kept. Keys with more than KEY_MEMBERS
fingerprints are settled by joins instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import run_dir
from . import golay
from .components import connected_components
from .textcells import text_slices

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # lowest bit and length
MAX_BITS = 4
HASH_SEED = 42
KEYS_AT_A_TIME = 4096

# Fingerprints of one key that a task holds (8 bytes each).
KEY_MEMBERS = 1_000_000


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles, repeats included. A text with
    fewer words is one shingle; one without words has fingerprint zero."""
    words = text.encode("utf-8", "replace").lower().split()  # splits at ASCII white space
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """doc_id and simhash (its 64 bits as a signed long) of every row of `docs`."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text):
            values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column(part.schema.get_field_index("doc_id")), pa.array(values.view(np.int64))],
                ["doc_id", "simhash"])

    return docs.select("doc_id", text).mapInArrow(run, f"doc_id {doc_type}, simhash long")


def fuzzy_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints: (row of the fingerprint, key). Two fingerprints within MAX_BITS
    bits share at least one key."""
    parts = [(values >> low & (1 << bits) - 1).astype(np.int64) for low, bits in SEGMENTS]
    near = [golay.near_indices(p, bits) for p, (_, bits) in zip(parts, SEGMENTS)]
    rows, keys = [], []
    for kind, (i, j) in enumerate(permutations(range(3), 2)):
        row, column = np.nonzero(near[j] >= 0)
        rows.append(row)
        keys.append(kind << 36 | parts[i][row] << 12 | near[j][row, column])
    row, a, b, c = np.nonzero((near[0] >= 0)[:, :, None, None] & (near[1] >= 0)[:, None, :, None]
                              & (near[2] >= 0)[:, None, None, :])
    rows.append(row)
    keys.append(6 << 36 | near[0][row, a] << 24 | near[1][row, b] << 12 | near[2][row, c])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(distinct: DataFrame) -> DataFrame:
    """(key, simhash) for all keys of distinct fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, KEYS_AT_A_TIME):
                values = batch.column(0).slice(i, KEYS_AT_A_TIME).to_numpy(zero_copy_only=False)
                rows, keys = fuzzy_keys(values.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "simhash"])

    return distinct.select("simhash").mapInArrow(run, "key long, simhash long")


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _reach(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (a, b) that join all of `members` that are within `max_bits` bits, directly or through
    others: for each member reached, one link to a member reached before."""
    left = members
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            member = reached.pop()
            near = np.bitwise_count(left ^ member) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), member), found
                reached.extend(found)


def _links_by_key(keyed: DataFrame, max_bits: int, most: int) -> DataFrame:
    """Links (a, b) between the fingerprints of each key; for a key with more than `most`, one row
    with `key` alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, waiting = None, []  # the last key so far may go on in the next batch

        def settle(key: int, members: np.ndarray) -> None:
            if len(members) > most:
                large.append(key)
            else:
                for a, b in _reach(members, max_bits):
                    links[0].append(a)
                    links[1].append(b)

        def links_batch() -> pa.RecordBatch:
            a, b = (np.concatenate([np.empty(0, np.uint64), *side]).view(np.int64) for side in links)
            empty = np.zeros(len(large), np.int64)
            missing = np.arange(len(a) + len(large)) >= len(a)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([a, empty]), mask=missing), pa.array(np.concatenate([b, empty]), mask=missing),
                 pa.array(np.concatenate([np.zeros(len(a), np.int64), np.array(large, np.int64)]), mask=~missing)],
                ["a", "b", "key"])

        for batch in batches:
            if not batch.num_rows:
                continue
            links, large = ([], []), []
            keys, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            values = values.view(np.uint64)
            starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
            ends = np.append(starts[1:], len(keys))
            if open_key == keys[0]:
                # A key beyond the limit needs no more members to be known as such.
                if sum(map(len, waiting)) <= most:
                    waiting.append(values[:ends[0]])
                starts, ends = starts[1:], ends[1:]
            if len(starts):
                if waiting:
                    settle(open_key, np.concatenate(waiting))
                open_key, waiting = int(keys[-1]), [values[starts[-1]:]]
                starts, ends = starts[:-1], ends[:-1]
                two = starts[ends - starts == 2]
                two = two[np.bitwise_count(values[two] ^ values[two + 1]) <= max_bits]
                links[0].append(values[two])
                links[1].append(values[two + 1])
                for i in np.flatnonzero(ends - starts > 2).tolist():
                    settle(int(keys[starts[i]]), values[starts[i]:ends[i]])
            yield links_batch()
        if waiting:
            links, large = ([], []), []
            settle(open_key, np.concatenate(waiting))
            yield links_batch()

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long, key long")


def _links_of_large_keys(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Links between the fingerprints of keys too large for one task. The smallest and largest
    fingerprint of a key are compared with the rest first; only fingerprints that are then still in
    another component than the key's main one are compared with the others."""
    spark = keyed.sparkSession
    base = run_dir(spark, "simhash")
    ends_of = keyed.groupBy("key").agg(F.min("simhash").alias("low"), F.max("simhash").alias("high"))
    keyed.join(ends_of, "key").write.parquet(f"{base}/members")
    members = spark.read.parquet(f"{base}/members")
    ends = [members.filter((F.col("simhash") != F.col(end)) & (_differing("simhash", end) <= max_bits))
            .select(F.col("simhash").alias("a"), F.col(end).alias("b")) for end in ("low", "high")]
    ends[0].unionByName(ends[1]).distinct().write.parquet(f"{base}/links")
    links = spark.read.parquet(f"{base}/links")

    found = connected_components(links).withColumnRenamed("node", "simhash")
    placed = (members.select("key", "simhash").join(found, "simhash", "left")
              .withColumn("component", F.coalesce("component", "simhash")))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("main"), F.max("component").alias("last"))
             .filter("main < last").select("key", "main"))
    placed = placed.join(mixed, "key")
    others = placed.filter("component <> main").select("key", F.col("simhash").alias("a"), F.col("component").alias("a_in"))
    rest = placed.select("key", F.col("simhash").alias("b"), F.col("component").alias("b_in"))
    late = others.join(rest, (others["key"] == rest["key"]) & (F.col("a_in") != F.col("b_in"))
                       & (_differing("a", "b") <= max_bits)).select("a", "b").distinct()
    return links.unionByName(late)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, key_members: int = KEY_MEMBERS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join exactly those within `max_bits`
    differing bits, directly or through others."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"keys are made for up to {MAX_BITS} differing bits")
    path = f"{run_dir(distinct.sparkSession, 'simhash')}/links"
    _links_by_key(_keyed(distinct), max_bits, key_members).distinct().write.parquet(path)
    found = distinct.sparkSession.read.parquet(path)
    links, large = found.filter("key IS NULL").select("a", "b"), found.filter("key IS NOT NULL").select("key")
    if large.isEmpty():
        return links
    return links.unionByName(_links_of_large_keys(_keyed(distinct).join(large, "key"), max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS,
                    text: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, simhash and component_id, the smallest doc_id that
    can be reached over links (its own included).

    NULL and empty texts have fingerprint zero and are linked like any other. Repeated rows
    keep a row each; NULL doc_ids have no part in the smallest id. Other columns are ignored.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "simhash")
    fingerprints(docs, shingle_words, text).write.parquet(f"{base}/fingerprints")
    prints = spark.read.parquet(f"{base}/fingerprints")
    prints.groupBy("simhash").agg(F.min("doc_id").alias("least")).write.parquet(f"{base}/distinct")
    distinct = spark.read.parquet(f"{base}/distinct")

    groups = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "simhash")
    members = groups.join(distinct, "simhash")
    reached = members.groupBy("component").agg(F.min("least").alias("reached"))
    ids = (distinct.join(members.join(reached, "component").select("simhash", "reached"), "simhash", "left")
           .select("simhash", F.coalesce("reached", "least").alias("component_id")))
    return prints.join(ids, "simhash").select("doc_id", "simhash", "component_id")
