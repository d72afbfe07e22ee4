"""CSV files with line feeds inside quoted fields, each read by many tasks.

Whether a line begins a record depends on all quotes before it. Every task therefore first works
out what its chunk of a file does to an open quote, for both ways in which the chunk may begin. The
chunks' results are small, and followed in order they tell how each chunk really begins, which
number its first record has, and which lines of the next chunks end its last record. With that
the chunks are cut into records side by side, and no line is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.csvtext import field_values, strip_cr
from .files import CSV_READ_OPTIONS

# Text up to a closing quote, and a field that begins and ends on the same line. Text behind a
# closing quote belongs to the field.
_TO_QUOTE = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_TO_QUOTE}"[^,]*+|(?!")[^,]*+)'
# Lines that end inside a quoted field, if they begin outside or inside of one.
OPENS = rf'^(?:{_FIELD},)*+"{_TO_QUOTE}\z'
STAYS_OPEN = rf'^{_TO_QUOTE}(?:"[^,]*+,(?:{_FIELD},)*+"{_TO_QUOTE})?\z'

_CHUNK = "src_file string, block long, opens boolean, stays_open boolean, records long, records_if_open long, head string"
_BEGIN = "src_file string, block long, open boolean, first long, tail string"


def open_before(opens: np.ndarray, stays_open: np.ndarray, start: bool) -> np.ndarray:
    """Whether a quoted field is open before each line, and at last behind the final one."""
    n = len(opens)
    fixed = np.maximum.accumulate(np.concatenate([[-1], np.where(opens == stays_open, np.arange(n), -1)]))
    turns = np.concatenate([[0], np.cumsum(opens & ~stays_open)])
    known = fixed >= 0  # some earlier line ends the same way however it begins
    base = np.where(known, opens[fixed] if n else False, start)
    return base ^ ((turns - np.where(known, turns[fixed + 1], 0)) % 2 == 1)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """Parts of a batch that stem from one chunk of a file."""
    files, blocks = batch.column("src_file"), batch.column("block")
    n = len(batch)
    if not n:
        return
    new = pc.or_(pc.not_equal(files.slice(1), files.slice(0, n - 1)), pc.not_equal(blocks.slice(1), blocks.slice(0, n - 1)))
    cuts = [0, *(np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1).tolist(), n]
    for a, b in zip(cuts, cuts[1:]):
        yield files[a].as_py(), blocks[a].as_py(), batch.slice(a, b - a)


def _flags(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(part.column(name).to_numpy(zero_copy_only=False) for name in ("opens", "stays_open"))


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk: how it ends and how many records it begins, for both ways to begin, and
    its head, the lines that end a record of an earlier chunk."""
    chunks: dict[tuple[str, int], dict] = {}
    for batch in batches:
        for file, block, part in _runs(batch):
            chunk = chunks.setdefault((file, block), {"ends": [False, True], "records": [0, 0], "head": [], "in_head": True})
            for i in (0, 1):
                state = open_before(*_flags(part), chunk["ends"][i])
                chunk["ends"][i] = bool(state[-1])
                chunk["records"][i] += int((~state[:-1]).sum())
            if chunk["in_head"]:
                begins = np.flatnonzero(~state[:-1])
                chunk["in_head"] = not len(begins)
                chunk["head"] += part.column("value").slice(0, begins[0] if len(begins) else len(part)).to_pylist()
    rows = [(*key, *c["ends"], *c["records"], "\n".join(c["head"])) for key, c in chunks.items()]
    names = ["src_file", "block", "opens", "stays_open", "records", "records_if_open", "head"]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=names)


def _follow(chunks: pd.DataFrame) -> pd.DataFrame:
    """How each chunk of one file begins, the number of its first record, and the text that ends
    its last record."""
    chunks = chunks.sort_values("block", ignore_index=True)
    begins, is_open, first = [], False, 0
    for c in chunks.itertuples():
        begins.append((is_open, first))
        first += c.records_if_open if is_open else c.records
        is_open = c.stays_open if is_open else c.opens
    tails, tail = [], None
    for c, (is_open, _) in zip(reversed(list(chunks.itertuples())), reversed(begins)):
        tails.append(tail)
        if not is_open:
            tail = None
        else:  # a chunk without a record of its own passes on what follows it
            tail = c.head if c.records_if_open or tail is None else f"{c.head}\n{tail}"
    out = chunks[["src_file", "block"]].copy()
    out["open"], out["first"] = zip(*begins)
    out["tail"] = pd.Series(tails[::-1], dtype=object)
    return out


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records that begin in each chunk. The last one of a batch waits for the next lines."""
    def batch_of(file: str, first: int, texts: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([file] * len(texts)), pa.array(np.arange(first, first + len(texts))), texts.cast(pa.string())],
            names=["src_file", "line_no", "line"])

    chunk, waiting, number, state, tail = None, None, 0, False, None

    def finished() -> Iterator[pa.RecordBatch]:
        if waiting is not None:
            rest = [tail] if state and tail is not None else []
            yield batch_of(chunk[0], number, pa.array(["\n".join(waiting + rest)]))

    for batch in batches:
        for file, block, part in _runs(batch):
            if (file, block) != chunk:
                yield from finished()
                chunk, waiting = (file, block), None
                number, state, tail = (part.column(name)[0].as_py() for name in ("first", "open", "tail"))
            lines = part.column("value")
            before = open_before(*_flags(part), state)
            state = bool(before[-1])
            begins = np.flatnonzero(~before[:-1])
            head = lines.slice(0, begins[0] if len(begins) else len(lines)).to_pylist()
            if waiting is not None:
                waiting += head
            if not len(begins):
                continue
            if waiting is not None:
                yield batch_of(file, number, pa.array(["\n".join(waiting)]))
                number += 1
            ends = np.append(begins[1:], len(lines))
            waiting = lines.slice(begins[-1]).to_pylist()
            if len(begins) > 1:
                texts, longer = lines.take(pa.array(begins[:-1])), (ends - begins)[:-1] > 1
                if longer.any():
                    joined = ["\n".join(lines.slice(a, b - a).to_pylist()) for a, b in zip(begins[:-1][longer], ends[:-1][longer])]
                    texts = pc.replace_with_mask(texts, pa.array(longer), pa.array(joined, texts.type))
                yield batch_of(file, number, texts)
                number += len(texts)
    yield from finished()


def csv_file_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files at `path` as text: src_file, line_no (0 for the header) and line.

    A large file is read by as many tasks as Spark cuts it into. Line feeds inside quoted fields
    stay in their record. A quote that is never closed takes in the rest of its file. An empty
    file has no records."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_block_start").alias("block"), "value",
        F.regexp_replace("value", "\r\\z", "").alias("_text"))
    lines = lines.select("src_file", "block", "value", F.col("_text").rlike(OPENS).alias("opens"),
                         F.col("_text").rlike(STAYS_OPEN).alias("stays_open"))
    chunks = lines.mapInArrow(_summaries, _CHUNK).groupBy("src_file").applyInPandas(_follow, _BEGIN)
    # One row per chunk of `spark.sql.files.maxPartitionBytes`, and a broadcast keeps the lines' order.
    begun = lines.join(F.broadcast(chunks), ["src_file", "block"])
    return begun.mapInArrow(_records, "src_file string, line_no long, line string")


def read_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV as text columns, like files.read_csv, but with large files read by many tasks.

    Files in a folder must share their header, or the job fails. Blank records are left out;
    fields that a record lacks are NULL."""
    names = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true").csv(path).columns
    records = csv_file_records(spark, path).select("src_file", "line_no", strip_cr(F.col("line")).alias("_text"))
    records = records.filter("_text <> ''").withColumn("_values", field_values(F.col("_text")))
    other = F.concat(F.lit("header differs from other files: "), F.col("src_file"))
    data = F.when(F.col("line_no") > 0, F.lit(True)).when(
        F.col("_values") != F.array(*map(F.lit, names)), F.raise_error(other).cast("boolean")).otherwise(F.lit(False))
    return records.filter(data).select(*[F.try_element_at("_values", F.lit(i)).alias(name) for i, name in enumerate(names, 1)])
