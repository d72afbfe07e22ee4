"""How filters of a corpus interact: what each removes in every order of applying them.

A document is described by the filters that it fails, as bits of a mask. Documents with equal
masks behave alike, so each part of the corpus shrinks to at most 32 counted cells. A recursive
query extends filter orders by one unused filter at a time, carries the bits applied so far and
emits what that step does to each mask; joined with the cells this gives every order's figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import run_dir
from .quality import words_of

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = r"[#$%&*|]"

# The filters in the order of their bits; COPY_FILTER fails copies of a document with a smaller id.
LETTERS = "ABCDE"
COPY_FILTER = "E"

_STEPS = """
WITH RECURSIVE steps (filter_order, applied, bit, mask, kept, removed, redundant, unique_fail) AS (
    SELECT '', 0, 0, mask, true, false, false, false FROM {masks}
  UNION ALL
    SELECT concat(filter_order, f.letter), applied | f.bit, f.bit, mask,
           mask & (applied | f.bit) = 0,
           mask & f.bit <> 0 AND mask & applied = 0,
           mask & f.bit <> 0 AND mask & applied <> 0,
           mask = f.bit
    FROM steps LATERAL VIEW explode(filter({filters}, x -> applied & x.bit = 0)) AS f
)
SELECT * FROM steps WHERE filter_order <> ''
"""


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails each filter that looks at the text alone. NULL counts
    as empty, which only fails the least number of words."""
    words, body = words_of(text), F.coalesce(text, F.lit(""))
    capitals = F.octet_length(F.regexp_replace(body, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals.cast("long") > MAX_CAPITAL_PERCENT * F.char_length(body),
        "D": body.rlike(SYMBOLS),
    }


def failed_filters(docs: DataFrame, part: str = "source") -> DataFrame:
    """One row (doc_id, part, mask) per document, with a bit for every filter that it fails.

    Each text is read once; what follows needs only its digest. Copies look up the smallest id
    of their text by their own id, so a text with very many copies stays spread over all tasks.
    A document without an id neither counts as a copy nor makes others copies.
    """
    bits = [F.when(fails, F.lit(1 << LETTERS.index(letter))).otherwise(F.lit(0))
            for letter, fails in text_failures(F.col("text")).items()]
    path = f"{run_dir(docs.sparkSession, 'filter_audit')}/judged"
    (docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                 sum(bits[1:], bits[0]).alias("mask"),
                 F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
         .write.parquet(path))
    judged = docs.sparkSession.read.parquet(path)
    originals = (judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
                 .select("doc_id", "digest", F.lit(True).alias("original")))
    copy = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return judged.join(originals, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.when(copy, F.col("mask") + F.lit(1 << LETTERS.index(COPY_FILTER)))
        .otherwise(F.col("mask")).alias("mask"))


def mask_cells(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per part and mask. `labels` has doc_id, quality and
    toxic; several rows of one document count once."""
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return failed.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def order_steps(docs: DataFrame) -> DataFrame:
    """What every step of every filter order does to every mask: 325 beginnings of orders times
    32 masks, whatever the corpus holds."""
    spark = docs.sparkSession
    filters = ", ".join(f"named_struct('letter', '{c}', 'bit', {1 << i})" for i, c in enumerate(LETTERS))
    masks = spark.range(1 << len(LETTERS)).select(F.col("id").cast("int").alias("mask"))
    return spark.sql(_STEPS.replace("{filters}", f"array({filters})"), masks=masks).checkpoint()


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Figures of every step of all 120 filter orders, for each part of the corpus.

    `kept`, `removed` and `redundant` (failing this filter, but gone already) describe the step;
    `unique_fails` counts documents that fail only its filter, `good_lost` and `toxic_lost` the
    labelled ones that it removes, and `shapley` what its filter removes over all orders. An
    empty table has no parts and so no rows. Other columns of `docs` are ignored.
    """
    steps = order_steps(docs)
    cells = mask_cells(failed_filters(docs, part), labels)

    def total(flag: str, count: str = "docs") -> Column:
        return F.sum(F.when(F.col(flag), F.col(count)).otherwise(F.lit(0)))

    figures = cells.join(F.broadcast(steps), "mask").groupBy("part", F.col("filter_order").alias("begun")).agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("unique_fail").alias("unique_fails"), total("removed", "good").alias("good_lost"),
        total("removed", "toxic").alias("toxic_lost"))
    orders = (steps.filter(F.length("filter_order") == len(LETTERS)).select("filter_order").distinct()
              .select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))).alias("step"))
              .withColumn("begun", F.expr("left(filter_order, step)")))
    rows = figures.join(F.broadcast(orders), "begun").withColumn("filter", F.right("begun", F.lit(1)))
    shapley = rows.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return rows.join(shapley, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")
