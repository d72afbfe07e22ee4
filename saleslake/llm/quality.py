"""Document quality rules as one projection of built-in expressions.

Every measure counts over the whole text; the thresholds stand in RULES, a table of
(measure, lowest allowed, highest allowed) that `quality_flags` compiles into columns.
Nothing shuffles, so the cost is one pass over the text column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Function words of English, German, French and Spanish prose.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "with", "on",
              "der", "die", "und", "das", "den", "von", "mit", "nicht", "ein", "zu",
              "le", "la", "les", "des", "et", "une", "que", "pour", "dans", "sur",
              "el", "los", "las", "de", "en", "por", "una", "con", "un", "del")

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# measure, lowest and highest value of an acceptable text (None: no bound)
RULES = (
    ("mean_word_chars", 2.5, 14.0),
    ("symbols_per_word", None, 0.1),
    ("exclamations_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
)

SPACE = r"[ \t-\r]"


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def _with_repeat_words(df: DataFrame, words: str) -> DataFrame:
    """Add n_repeat_words: words covered by a three-word window found twice or more.

    Windows are compared by a 64-bit hash of their words. Only texts in which a hash
    repeats sort their windows, to find the places of the repeated ones. Each step is a
    projection of its own so that an array is built once and then read by position.
    """
    w = F.col(words)
    df = df.withColumn("_h", F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))),
        1, F.greatest(F.size(w) - 2, F.lit(0))))
    h = F.col("_h")
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct(h)) < F.size(h),
        F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
    s = F.col("_sorted")
    same = lambda x, k: F.coalesce(x["h"] == F.get(s, k)["h"], F.lit(False))
    df = df.withColumn("_starts", F.sort_array(F.transform(
        F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])))
    st = F.col("_starts")
    covered = F.aggregate(
        F.transform(st, lambda v, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), v - F.get(st, k - 1)))),
        F.lit(0), lambda a, b: a + b)
    return (df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
              .drop("_h", "_sorted", "_starts"))


def quality_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the counts n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    and the ratios that RULES names. A NULL text counts as empty: zero words, and ratios
    of zero. Columns of `docs` with the name of an added column are replaced."""
    words, body = F.col("_words"), F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    df = docs.withColumn("_words", words_of(F.col(text))).withColumn("_lines", lines)
    df = _with_repeat_words(df, "_words")
    # The always true condition on a row number keeps the optimizer from copying these measures
    # into a later filter on the verdict, where arrays would be built anew for each element.
    row = F.monotonically_increasing_id()
    df = df.withColumns({
        "n_words": F.when(row >= 0, F.size(words).cast("long")),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_lines": F.size("_lines"),
        "_stops": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
        "_shouts": F.regexp_count(body, F.lit("!")),
    })
    n = F.greatest(F.col("n_words"), F.lit(1))
    return df.withColumns({
        "mean_word_chars": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "exclamations_per_word": F.col("_shouts") / n,
        "stop_word_share": F.col("_stops") / n,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("_lines"), F.lit(1)),
    }).drop("_words", "_lines", "_stops", "_shouts")


def quality_flags(measured: DataFrame, rules=RULES) -> DataFrame:
    """Add base_failed (too short, or mostly repeated wording) and kept."""
    bad = ((F.col("n_words") < MIN_WORDS)
           | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    bounds = [c for name, low, high in rules
              for c in ([F.col(name) >= low] if low is not None else [])
              + ([F.col(name) <= high] if high is not None else [])]
    return (measured.withColumn("base_failed", bad)
                    .withColumn("kept", ~F.col("base_failed") & reduce(Column.__and__, bounds, F.lit(True))))


def quality_rules(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """Measure and judge every row of `docs`; one row out per row in, all columns kept."""
    return quality_flags(quality_measures(docs, text), rules)
