"""License notices found by diagonal voting.

Every adjacent word pair of a document is hashed and joined with the word pairs of a small
table of license templates. A hit at document word p for template word t votes for the
diagonal p - t: a notice that stands in the text unchanged puts all its votes on one
diagonal, an edited one on a few neighbouring diagonals. Votes are counted per diagonal,
neighbouring diagonals are merged, and a span counts if enough of its template is covered.

The templates are a constant of this module, so their broadcast is bounded. Hits are
checked word by word inside the join, and only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that count only where all their words stand consecutively: phrase, label.
PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

# Notices that may be edited: text, label.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("you may not use this file except in compliance with the license", "apache"),
    ("licensed under the gnu general public license version 3", "gpl"),
    ("free software you can redistribute it and or modify it under the terms of the gnu", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by", "cc"),
    ("licensed under a creative commons attribution", "cc"),
)

# Share of a notice's word pairs that a span must cover, and how far diagonals may lie
# apart to be merged (words inserted into or dropped from the notice).
MIN_COVERAGE = 0.6
MAX_SHIFT = 2

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A pair that no text holds: every document carries it once, which keeps documents without
# any hit in the result.
_ANCHOR = 0


def template_pairs(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per word pair of every template: template, exact, label, n_pairs,
    place t in the template and its bit, w1, w2, and the hash `pair`."""
    rows = [(-1, True, None, 0, 0, 0, None, None)]
    for k, (text, label, exact) in enumerate([(*p, True) for p in phrases] + [(*n, False) for n in notices]):
        words = text.split()
        if not 2 <= len(words) <= 63:
            raise ValueError(f"a template needs 2 to 63 words: {text!r}")
        rows += [(k, exact, label, len(words) - 1, t, 1 << t, a, b) for t, (a, b) in enumerate(zip(words, words[1:]))]
    kinds = {"template": "int", "exact": "boolean", "label": "string", "n_pairs": "int", "t": "int",
             "bit": "long", "w1": "string", "w2": "string"}
    structs = [F.struct(*(F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip(row, kinds.items())))
               for row in rows]
    pairs = spark.range(1).select(F.inline(F.array(*structs)))
    return pairs.withColumn("pair", F.when(F.col("template") < 0, F.lit(_ANCHOR).cast("long"))
                            .otherwise(F.xxhash64("w1", "w2")))


def license_scan(docs: DataFrame, text: str = "text", phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, n_base (places of a phrase), first_word and
    last_word (smallest and greatest start of those places, else NULL), base_labels, labels
    (comma-joined, sorted) and score (greatest share of a template that is covered).

    Words are runs of digits, letters a-z after lower-casing, and non-ASCII characters. A NULL
    text has no words. Repeated rows and NULL ids keep a row each; other columns are ignored.
    """
    spark = docs.sparkSession
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_WORD), "")
    w = F.col("_words")
    pairs = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))
    docs = (docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", words.alias("_words"))
                .select("_row", "doc_id", "_words", F.size(w).cast("long").alias("n_words"),
                        F.concat(F.array(F.lit(_ANCHOR).cast("long")), pairs).alias("_pairs")))
    placed = docs.select("_row", "doc_id", "n_words", "_words", F.posexplode_outer("_pairs").alias("_at", "pair"))
    at = F.col("_at") - 1
    right_words = F.col("w1").isNull() | ((F.get(w, at) == F.col("w1")) & (F.get(w, at + 1) == F.col("w2")))
    hits = (placed.join(F.broadcast(template_pairs(spark, phrases, notices)), "pair")
                  .filter(right_words)
                  .select("_row", "doc_id", "n_words", "template", "exact", "label", "n_pairs", "bit",
                          at.alias("p"), (at - F.col("t")).alias("diagonal"))
                  .repartition("_row"))

    template = ["_row", "doc_id", "n_words", "template", "exact", "label", "n_pairs"]
    votes = hits.groupBy(*template, "diagonal").agg(
        F.bit_or("bit").alias("covered"),
        F.min("p").alias("first"), F.max("p").alias("last"))

    # Diagonals merge while they are close and their votes lie within one template's length.
    along = Window.partitionBy("_row", "template").orderBy("diagonal")
    apart = (F.col("exact")
             | (F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT)
             | (F.abs(F.col("first") - F.lag("last").over(along)) > F.col("n_pairs")))
    spans = (votes.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
                  .withColumn("_span", F.sum("_new").over(along))
                  .groupBy(*template, "_span")
                  .agg(F.bit_count(F.bit_or("covered")).alias("covered"), F.min("first").alias("first")))
    share = F.when(F.col("n_pairs") > 0, F.col("covered") / F.col("n_pairs")).otherwise(0.0)
    spans = spans.withColumn("share", share)

    place = F.col("exact") & (F.col("n_pairs") > 0) & (F.col("share") == 1)
    found = place | (~F.col("exact") & (F.col("share") >= MIN_COVERAGE))
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return (spans.groupBy("_row", "doc_id", "n_words")
                 .agg(F.count_if(place).alias("n_base"),
                      F.min(F.when(place, F.col("first"))).cast("long").alias("first_word"),
                      F.max(F.when(place, F.col("first"))).cast("long").alias("last_word"),
                      joined(place).alias("base_labels"),
                      joined(found).alias("labels"),
                      F.max(F.when(found, F.col("share")).otherwise(0.0)).alias("score"))
                 .drop("_row"))
