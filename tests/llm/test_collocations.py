"""Collocations against phrase counts taken word by word."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from saleslake.llm import collocations as C


def _by_hand(docs, top, min_count):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_words", [C.SHARD_WORDS, 300])
def test_equals_counting_word_by_word(spark, monkeypatch, shard_words):
    monkeypatch.setattr(C, "SHARD_WORDS", shard_words)
    draw = np.random.default_rng(4)
    words = ["New", "york", "the", "Éa", "ça", "\x1cx", "a", "b\xa0c", "zz", "of", "of", "the", "\x00"]
    joins = [" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "!?"]
    docs = []
    for i in range(160):
        text = "".join(w + j for w, j in zip(draw.choice(words, 40), draw.choice(joins, 40)))
        docs.append((text + "in the long run of it" * (i % 3), ("en", "fr", None, "und")[i % 4]))
    docs += docs[:20] + [(None, "en"), ("", "de"), (" \t.", None), ("rare words here", "it"), ("u v " * 50, "es")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, n int, phrase string")
    got = sorted(map(tuple, C.collocations(table, top=60, min_count=12).collect()))
    assert got == _by_hand(docs, 60, 12) and len({r[0] for r in got}) == 4


def test_rare_phrases_of_frequent_words_are_not_shuffled_as_text(spark, monkeypatch):
    words = [f"w{i}" for i in range(40)]
    table = spark.createDataFrame([(" ".join((a, b)), "en") for a in words for b in words], "text string, lang string")
    shuffled, shard_counts = [], C._shard_counts
    monkeypatch.setattr(C, "_shard_counts", lambda *args: shuffled.append(shard_counts(*args)) or shuffled[-1])
    counts = {r.phrase: r.n for r in C.phrase_counts(table, min_count=30).collect()}
    assert counts == {"": 3200, **dict.fromkeys(words, 80)}
    # A few of the 1600 pairs may share a place in the filter with a word.
    assert sum(part.filter("words = 2").count() for part in shuffled) < 20


@pytest.mark.parametrize("min_count", [3, 300])
def test_few_best_phrases_of_many(spark, min_count):
    draw = np.random.default_rng(5)
    docs = [(" ".join(draw.choice(list("abcdefgh"), 400, p=[.3, .2, .1, .1, .1, .1, .05, .05])), "en") for _ in range(30)]
    table = spark.createDataFrame(docs, "text string, lang string")
    got = sorted(map(tuple, C.collocations(table, top=2, min_count=min_count).collect()))
    assert got == _by_hand(docs, 2, min_count) and len(got) == 2


def test_no_documents_give_no_rows(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3_000_000_000_000_000
    counts = spark.createDataFrame([("en", "a b", 2, big - 1), ("en", "a", 1, big), ("en", "b", 1, big + 1)],
                                   "lang string, phrase string, words int, n long")
    assert [r.score for r in C.score_phrases(counts).collect()] == [2_000_000 * (big - 1) // (2 * big + 1)]
