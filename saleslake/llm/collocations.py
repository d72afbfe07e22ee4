"""Collocations: phrases whose words stand together more often than apart.

Phrases of one to four words are counted per language, in two passes over the texts. The first
counts short hash keys of all phrases, a few bytes each. The second counts the phrases themselves,
but only those whose key is frequent: every shard of texts is indexed and gives its own counts,
which Spark sums. So the rare phrases that fill a corpus are never shuffled as text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import run_dir
from .phrase_index import PhraseIndex, frequent_runs, phrase_keys, phrase_texts
from .textcells import text_slices

MIN_COUNT = 30
# A phrase goes when a longer one around it has at least this share of its occurrences.
COVERED_PERCENT = 80
TOP = 2000
SCORE_SCALE = 2_000_000

# Words that one index holds; more are indexed apart. Bounds a task's memory.
SHARD_WORDS = 1_000_000

# Bytes of text that count as a word at least, for texts of very long words.
_WORD_BYTES = 16

# Keys are summed in this many groups by their highest bits; KEY_BITS more tell them apart.
KEY_GROUPS = 1 << 12
KEY_BITS = 32

# Bits of the filter that tells frequent phrases, at least and at most (32 MB). A filter too small
# for its phrases lets more rare ones through to the exact counts, and changes no result.
FILTER_BITS = (1 << 20, 1 << 28)

# Parts of a language whose best phrases are found apart, before they are ranked together.
RANK_SLICES = 64

_COUNTS = "lang string, phrase string, words int, n long"
_OUT_ROWS = 50_000

# Lower case for A-Z, one mark for all characters that end a piece, and a space for a tab.
_MARK = b"."
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")


def _word_ids(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Ids of the words and marks of a text that starts with a mark, and what they stand for. Marks have id 0."""
    chars = np.frombuffer(text, np.uint8)
    mark = chars == _MARK[0]
    kept = chars != ord(" ")
    begins = mark.copy()
    begins[1:] |= kept[1:] & (mark | ~kept)[:-1]
    offsets = np.append(np.flatnonzero(begins[kept]), np.count_nonzero(kept)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(chars[kept])])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


class _Shard:
    """Texts in several languages that are indexed together."""

    def __init__(self):
        self.texts: dict[str, list[bytes]] = defaultdict(lambda: [b""])
        self.size = 0

    def add(self, lang: str, text: str) -> None:
        text = text.encode().translate(_BYTES)
        self.texts[lang].append(text)
        self.size += max(text.count(b" ") + text.count(_MARK) + 1, len(text) // _WORD_BYTES)

    def number(self) -> None:
        """Give every word of every language an id from 1: `ids` are the texts' words, with a 0
        between pieces; `hashes`, `vocabulary` and `langs` tell what an id stands for."""
        runs, hashes, words, langs, self.totals = [], [0], [pa.array([""])], [""], {}
        for lang, texts in self.texts.items():
            ids, found = _word_ids(_MARK.join(texts) + _MARK)
            seed = xxhash.xxh64_intdigest(lang.encode())
            runs.append(np.where(ids > 0, ids + (len(hashes) - 1), 0))
            hashes.extend(xxhash.xxh64_intdigest(word, seed) for word in found[1:].to_numpy(zero_copy_only=False))
            words.append(found[1:].cast(pa.string()))
            langs.extend([lang] * (len(found) - 1))
            self.totals[lang] = np.count_nonzero(ids)
        self.texts.clear()
        self.ids, self.hashes = np.concatenate(runs), np.array(hashes, np.uint64)
        self.vocabulary, self.langs = pa.concat_arrays(words), pa.array(langs)

    def count_keys(self, most: int) -> pa.RecordBatch:
        """Keys of the shard's phrases and their counts, no higher than `most`, one row per group of keys."""
        keys = np.sort(np.concatenate([_short(keys[whole]) for keys, whole in phrase_keys(self.ids, self.hashes)]))
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
        counts = np.minimum(np.diff(starts, append=len(keys)), most).astype(np.min_scalar_type(most))
        keys = keys[starts]
        groups, first = np.unique(keys >> np.uint64(KEY_BITS), return_index=True)
        cuts = np.append(first, len(keys))
        return pa.RecordBatch.from_arrays([pa.array(groups.astype(np.int32)), _cells(keys.astype(np.uint32), cuts),
                                           _cells(counts, cuts)], names=["part", "keys", "counts"])

    def count_phrases(self, frequent) -> Iterator[pa.RecordBatch]:
        """Counts of the shard's phrases whose keys are `frequent`, and each language's number of
        words as the count of the empty phrase."""
        yield _batch(pa.array(self.totals.keys(), pa.string()), pa.array([""] * len(self.totals), pa.string()), 0,
                     np.fromiter(self.totals.values(), np.int64))
        counts = np.bincount(self.ids, minlength=len(self.hashes))
        words = np.flatnonzero(frequent(self.hashes))
        words = words[words > 0]
        index = PhraseIndex(frequent_runs(self.ids, self.hashes, frequent))
        for found, n in [(words[:, None], counts[words]), *index.phrases(self.hashes, frequent)]:
            for i in range(0, len(found), _OUT_ROWS):
                part = found[i:i + _OUT_ROWS]
                yield _batch(self.langs.take(pa.array(part[:, 0])), phrase_texts(part, self.vocabulary), part.shape[1],
                             n[i:i + _OUT_ROWS])


def _short(keys: np.ndarray) -> np.ndarray:
    """The highest bits of 64-bit keys, as many as are counted."""
    return keys >> np.uint64(64 - KEY_BITS - (KEY_GROUPS - 1).bit_length())


def _cells(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of `values`, cut into one cell from each of `cuts` to the next."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _batch(langs: pa.Array, phrases: pa.Array, words: int, counts: np.ndarray) -> pa.RecordBatch:
    lengths = pa.array(np.full(len(counts), words, np.int32))
    return pa.RecordBatch.from_arrays([langs, phrases, lengths, pa.array(counts.astype(np.int64))],
                                      names=["lang", "phrase", "words", "n"])


def _shards(batches: Iterable[pa.RecordBatch], most_words: int) -> Iterator[_Shard]:
    """The texts of a task in shards of about `most_words` words."""
    shard = _Shard()
    for part, bodies in text_slices(batches, "text"):
        for lang, body in zip(part.column(part.schema.get_field_index("lang")).to_pylist(), bodies):
            shard.add(lang, body)
            if shard.size >= most_words:
                shard.number()
                yield shard
                shard = _Shard()
    if shard.size:
        shard.number()
        yield shard


def _frequent_keys(texts: DataFrame, min_count: int) -> DataFrame:
    """Keys that phrases of up to four words have `min_count` times or more in all. Rare phrases
    with the same key may get there together."""
    most_words, width = SHARD_WORDS, np.min_scalar_type(min_count)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, most_words):
            yield shard.count_keys(min_count)

    def total(part: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
                        for name, kind in (("keys", np.uint32), ("counts", width)))
        both = np.sort(keys.astype(np.uint64) << np.uint64(32) | counts)
        keys = both >> np.uint64(32)
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
        frequent = np.add.reduceat(both & np.uint64(0xFFFFFFFF), starts) >= min_count
        return pa.table({"key": keys[starts[frequent]].astype(np.int64) | part[0].as_py() << KEY_BITS})

    counts = texts.mapInArrow(count, "part int, keys binary, counts binary")
    return counts.groupBy("part").applyInArrow(total, "key long")


def _key_filter(keys: DataFrame):
    """Broadcast a bit table with the bits of all `keys` set, sized by their number."""
    spark, low, high = keys.sparkSession, *FILTER_BITS
    bits = min(max(low, 1 << (16 * keys.count()).bit_length()), high)
    place = F.col("key").bitwiseAND(F.lit(bits - 1)) + 1
    cells = (keys.select(place.alias("place"))
             .select(F.bitmap_bucket_number("place").alias("cell"), F.bitmap_bit_position("place").alias("bit"))
             .groupBy("cell").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    table = bytearray(bits // 8)
    for row in cells:
        table[(row.cell - 1) * len(row.bits):row.cell * len(row.bits)] = row.bits
    return spark.sparkContext.broadcast(bytes(table))


def _shard_counts(texts: DataFrame, bits) -> DataFrame:
    """Phrase counts of every shard. `bits` is the broadcast filter of frequent keys."""
    most_words = SHARD_WORDS

    def frequent(keys: np.ndarray) -> np.ndarray:
        table = np.frombuffer(bits.value, np.uint8)
        place = _short(keys) & np.uint64(8 * len(table) - 1)
        return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, most_words):
            yield from shard.count_phrases(frequent)

    return texts.mapInArrow(run, _COUNTS)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Exact counts (lang, phrase, words, n) of all phrases of up to four words that occur
    `min_count` times or more in a language, from a stored table. The empty phrase, with 0 words,
    counts all words of its language."""
    spark: SparkSession = docs.sparkSession
    base = run_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    _frequent_keys(texts, min_count).write.parquet(f"{base}/keys")
    bits = _key_filter(spark.read.parquet(f"{base}/keys"))
    (_shard_counts(texts, bits).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
     .filter((F.col("n") >= min_count) | (F.col("words") == 0)).write.parquet(f"{base}/counts"))
    return spark.read.parquet(f"{base}/counts")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Candidates of two or more words with `a`, their count, and `l`, `r` and `score` of the cut
    that holds them together least: 2 000 000 a / (l + r), rounded down, where l and r count the
    two sides. Equal cuts go to the shorter left side."""
    known = counts.filter("words > 0").select("lang", F.col("phrase").alias("_part"), F.col("n").alias("_n"))
    cuts = (counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"),
                                             F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)")))
    for side, name in (("left", "l"), ("right", "r")):
        part = known.withColumnsRenamed({"_part": side, "_n": name})
        cuts = cuts.join(part, ["lang", side])
    score = F.expr(f"(CAST(a AS DECIMAL(19, 0)) * {SCORE_SCALE}) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("_cut")
    return (cuts.groupBy("lang", "phrase", "words", "a").agg(weakest)
            .select("lang", "phrase", "words", "a", "_cut.l", "_cut.r", "_cut.score"))


def drop_covered(scored: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """Phrases without a longer candidate around them that has `percent` of their occurrences.

    Extensions by one word, to the left or the right, are enough: a still longer phrase with so
    many occurrences has such an extension inside it."""
    longer = scored.filter("words > 2").select("lang", F.col("a").alias("_longer"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    most = longer.groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    covered = 100 * F.coalesce("_longer", F.lit(0)) >= percent * F.col("a")
    return scored.join(most, ["lang", "phrase"], "left").filter(~covered).drop("_longer")


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT) -> DataFrame:
    """The `top` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    `docs` has text and lang and may have other columns. A NULL text counts as empty, a NULL
    language as `und`; repeated rows count each time. A language without frequent phrases has no
    rows. Equal scores go to the more frequent phrase, then to the one first in byte order.
    """
    counts = phrase_counts(docs, min_count)
    totals = counts.filter("words = 0").select("lang", "n")
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    in_slice = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_SLICES))).orderBy(*order)
    leading = (score_phrases(counts).transform(drop_covered).withColumn("_place", F.row_number().over(in_slice))
               .filter(F.col("_place") <= top))
    return (leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
