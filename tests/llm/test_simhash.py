"""Near-duplicate groups against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from corpus_pipeline import keep_one_of_group
from saleslake.llm import simhash
from saleslake.llm.components import connected_components


def test_fingerprints_within_four_bits_share_a_key():
    draw = random.Random(3)
    left = [draw.getrandbits(64) for _ in range(3000)]
    right = [x ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for x in left]
    pairs = [set(zip(*(a.tolist() for a in simhash.fuzzy_keys(np.array(side, np.uint64))))) for side in (left, right)]
    assert {row for row, _ in pairs[0] & pairs[1]} == set(range(len(left)))


@pytest.mark.parametrize("one_task", [1000, 0])
def test_components(spark, one_task):
    links = [(1, 2), (2, 3), (9, 8), (7, 8), (5, 5), *((i, i + 1) for i in range(20, 60))]
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), one_task).collect()
    assert {r.node: r.component for r in rows} == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7, **{i: 20 for i in range(20, 61)}}


@pytest.mark.parametrize("key_members", [simhash.KEY_MEMBERS, 5])
def test_links_join_what_all_pairs_join(spark, key_members):
    draw = random.Random(5)
    flip = lambda x, n: x ^ sum(1 << b for b in draw.sample(range(64), n))
    # Two crowds of near copies a few bits apart, a chain, and strangers.
    centre = draw.getrandbits(64)
    values = {flip(c, draw.randint(0, 3)) for c in (centre, flip(centre, 9)) for _ in range(150)}
    chain = [draw.getrandbits(64)]
    for _ in range(30):
        chain.append(flip(chain[-1], 4))
    values = sorted(values | set(chain) | {draw.getrandbits(64) for _ in range(200)})
    group = {v: v for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= 4:
            a, b = sorted((top(a), top(b)))
            group[b] = a
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(v,) for v in signed], "simhash long")
    links = simhash.fingerprint_links(table, key_members=key_members).select("a", "b").collect()
    found = {v: v for v in values}
    for a, b in links:
        a, b = a % 2 ** 64, b % 2 ** 64
        assert (a ^ b).bit_count() <= 4
        old, new = found[a], found[b]
        found = {v: new if g == old else g for v, g in found.items()}
    pairs = {(top(v), found[v]) for v in values}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_groups_equal_all_pairs(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(5))
    base = [word() for _ in range(400)]
    texts = [None, "", "  ", "One", "one", "a b c", "A  B\nC", "x y z w v"]
    for _ in range(60):  # near copies of one text, each with a few words changed
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(30)) for _ in range(40)]
    prints = [simhash.fingerprint(t or "", 4) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    rows = {r.doc_id: (r.simhash % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert rows == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}


def test_one_document_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(80)) for w in ("red", "blue", "green"))
    rows = [(1, one), (1, two), (2, one), (None, two), (None, three), (None, three)]
    kept = keep_one_of_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, one), (1, two), (0, three)])
