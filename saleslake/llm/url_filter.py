"""URL filter: fixed rules first, then a classifier of the words in host and path.

Host names often run words together. A unigram model splits them: of all ways to cut a name
into words, the Viterbi search takes the most probable one. Word counts come from paths and
hyphenated hosts, whose words stand apart; a host written as one run of letters is no word. The
counts stay in a table, joined with all pieces of each host. Multinomial naive Bayes then scores
the words of host and path. The words of GIVEN say from the start how much they speak for an
unwanted page. All URLs of the table then teach the classifier which other words go along with
those pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import run_dir

# host suffix, start of the path, verdict
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# What single words say about unwanted pages (gambling, drugs sold by mail, adult content,
# advertising, piracy), as logarithms of how much likelier they are there. Clear words are enough
# alone; doubtful ones also stand on ordinary pages and need another word beside them.
CLEAR = frozenset("""casino poker gambling jackpot roulette viagra cialis porn xxx ads adserver malware phishing
    warez torrent keygen""".split())
DOUBTFUL = frozenset("bet bets betting slots lottery pills pharmacy steroids adult sex nude escort spam".split())
FAINT = frozenset("""track tracker banner popup crack free win cheap best online shop deal deals money loan loans
    game games play live x rated""".split())
GIVEN = {**dict.fromkeys(CLEAR, 6.0), **dict.fromkeys(DOUBTFUL, 2.5), **dict.fromkeys(FAINT, 1.0)}
# How much likelier a page is wanted than not, as a logarithm, before its words are seen; more
# where fewer of the table's pages are unwanted.
PRIOR = 3.0
# Words that may stand in host names although no path shows them.
COMMON_WORDS = frozenset("""store news blog mail web site farm home the and for with my your world field""".split())

TOKENS = r"[^a-z]+"
MAX_WORD = 20
# Occurrences that a word needs, over all URLs, to count as much as its class does.
SMOOTHING = 50.0
# A word is hot above this share of all occurrences, so there are at most 1000 of them.
HOT_SHARE = 0.001


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without `://`."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def rule_of(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule, written as host and path start, and its verdict; else NULL."""
    name = verdict = F.lit(None).cast("string")
    for suffix, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == suffix) | host.endswith("." + suffix)) & path.startswith(start)
        name, verdict = F.when(fits, suffix + start).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words of a run of letters. Unknown words get rarer with each letter, by so
    little that a short known word isn't cut out of a longer unknown one."""
    def cost(word: str) -> float:
        n = counts.get(word, 0)
        return math.log(total / n) if n else math.log(total) + 1.0 * len(word)

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + cost(name[start:end]), start) for start in range(max(0, end - MAX_WORD), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def word_counts(urls: DataFrame) -> DataFrame:
    """How often each word stands apart in the (host, path) rows."""
    apart = F.filter(F.split("host", r"\."), lambda label: label.contains("-"))
    return (urls.select(F.explode(F.split(F.lower(F.concat_ws("/", apart, "path")), TOKENS)).alias("word"))
                .filter(F.length("word").between(2, MAX_WORD)).groupBy("word").agg(F.count("*").alias("n")))


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each distinct host its words, split where they run together."""
    usual, total = counts.agg(F.coalesce(F.max("n"), F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    given = GIVEN.keys() | COMMON_WORDS
    total += usual * len(given)

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, found: pd.Series, ns: pd.Series) -> pd.Series:
        out = []
        for host, words, numbers in zip(names, found, ns):
            known = Counter(dict.fromkeys(given, usual))
            known.update(dict(zip(words, map(int, numbers))))
            out.append([w for name in re.split(TOKENS, host) if name for w in split_name(name, known, total)])
        return pd.Series(out)

    pieces = F.expr(f"""array_distinct(flatten(transform(filter(split(host, '{TOKENS}'), name -> length(name) > 1), name ->
        flatten(transform(sequence(1, length(name) - 1), i ->
            transform(sequence(2, greatest(2, least({MAX_WORD}, length(name) - i + 1))), n -> substring(name, i, n)))))))""")
    found = (hosts.select("host", F.explode(pieces).alias("word")).join(counts, "word")
                  .groupBy("host").agg(F.collect_list(F.struct("word", "n")).alias("found")))
    known = F.coalesce("found", F.expr("array()").cast("array<struct<word:string,n:bigint>>"))
    return (hosts.join(found, "host", "left").withColumn("found", known)
                 .select("host", split("host", "found.word", "found.n").alias("host_words")))


def url_words(urls: DataFrame) -> DataFrame:
    """The distinct (host, path) rows with the distinct words of both."""
    base = run_dir(urls.sparkSession, "url_words")
    word_counts(urls).write.parquet(f"{base}/counts")
    distinct = urls.distinct()
    hosts = host_words(distinct.select("host").distinct(), urls.sparkSession.read.parquet(f"{base}/counts"))
    apart = F.filter(F.split(F.lower("path"), TOKENS), lambda word: word != "")
    distinct.join(hosts, "host").select("host", "path", F.array_union("host_words", apart).alias("words")) \
            .write.parquet(f"{base}/urls")
    return urls.sparkSession.read.parquet(f"{base}/urls")


def _evidence(words: Column) -> Column:
    """Sum of what the words of GIVEN say."""
    given = F.create_map(*(F.lit(x) for pair in GIVEN.items() for x in pair))
    return F.reduce(words, F.lit(0.0), lambda total, word: total + F.coalesce(F.try_element_at(given, word), F.lit(0.0)))


def _log_odds(share: float) -> float:
    return math.log(share / (1 - share))


def word_weights(occurrences: DataFrame, bad_share: float) -> DataFrame:
    """For each word: its number `n` of occurrences, and as `weight` how much likelier it is on
    unwanted pages, as a logarithm, from rows of `word` and `bad`. Both classes are smoothed in
    proportion to their size, so an unseen word would weigh nothing."""
    usual = SMOOTHING * bad_share
    odds = (F.col("_bad") + usual) / (F.col("n") - F.col("_bad") + SMOOTHING - usual)
    return (occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("_bad"))
            .select("word", "n", (F.ln(odds) - _log_odds(bad_share)).alias("weight")))


def blocked_urls(urls: DataFrame) -> DataFrame:
    """The (host, path) rows whose words speak for an unwanted page.

    URLs that the words of GIVEN speak against are blocked, and teach the classifier what the other
    words of such pages are. All distinct URLs are counted. Of the words' weights only the hot
    ones are broadcast, so that no task gets all URLs of a frequent word."""
    spark, base = urls.sparkSession, run_dir(urls.sparkSession, "url_weights")
    marked = url_words(urls).withColumn("_given", _evidence(F.col("words")))
    marked = marked.withColumn("bad", F.col("_given") > PRIOR)
    occurrences = (marked.select("host", "path", "bad", F.explode("words").alias("word"))
                   .filter(~F.col("word").isin(sorted(GIVEN))))
    total, bad = occurrences.agg(F.count(F.lit(1)), F.count_if("bad")).first()
    share = (bad + 1) / (total + 2)
    word_weights(occurrences, share).write.parquet(f"{base}/weights")
    weights = spark.read.parquet(f"{base}/weights")
    hot = weights.filter(F.col("n") > HOT_SHARE * total).select("word", F.col("weight").alias("_hot"))
    spread = occurrences.join(F.broadcast(hot), "word", "left")
    weighed = (spread.filter("_hot IS NOT NULL").select("host", "path", F.col("_hot").alias("weight"))
               .union(spread.filter("_hot IS NULL").join(weights, "word").select("host", "path", "weight")))
    learned = weighed.groupBy("host", "path").agg(F.sum("weight").alias("_learned"))
    score = F.col("_given") + F.coalesce("_learned", F.lit(0.0)) + min(-PRIOR, _log_odds(share))
    return (marked.join(learned, ["host", "path"], "left").filter(F.col("bad") | (score > 0)).select("host", "path"))


def filter_urls(pages: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every row, replacing columns of
    those names. NULL and malformed URLs have an empty host and path, which no word speaks
    against."""
    host, path = url_parts(F.col(url))
    parts = pages.drop(*({"host", "path", "rule", "verdict"} - {url})).withColumns({"host": host, "path": path})
    flag = "_blocks"
    while flag in parts.columns:
        flag = f"_{flag}"
    blocked = blocked_urls(parts.select("host", "path")).withColumn(flag, F.lit(True))
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    return (parts.join(blocked, ["host", "path"], "left")
                 .select(*(F.col(f"`{c}`") for c in parts.columns), rule.alias("rule"),
                         F.coalesce(verdict, F.when(F.col(flag), "block").otherwise("allow")).alias("verdict")))
