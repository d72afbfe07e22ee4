"""Packing, page text, vector search, URL filter and toxicity on small made-up rows."""

import os
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake.llm import toxicity
from saleslake.llm.html_text import extract_text, main_text
from saleslake.llm.packing import pack_documents, sum_of_squares_packing
from saleslake.llm.url_filter import filter_urls
from saleslake.llm.vector_search import best_of_block, exact_top_k


def test_packing_places_every_token_once(spark):
    texts = [None, "", "a b c", "a b c", "word " * 5000, *(f"text {i} " * (i % 90) for i in range(200))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2, 256).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for places in (*sequences.values(), *([(s, n) for _, s, n in sorted(p)] for p in pieces.values())):
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist()
    assert all(sum(n for _, n in p) <= 256 for p in sequences.values()) and len(pieces) == len(texts)


def test_packing_is_tight():
    lengths = np.random.default_rng(1).integers(1, 1025, 5000)
    sequence, _ = sum_of_squares_packing(lengths, 1024)
    assert len(set(sequence.tolist())) <= 1.02 * lengths.sum() / 1024 + 1


def test_page_text(spark):
    article = "<article><h1>Title</h1><p>One, two &amp; three.<p>Four\n  five</article>"
    pages = [(1, f"<body><nav><a href='/'>Home</a></nav>{article}<footer>&copy; x</footer></body>", "One"),
             (2, None, None), (3, "", None), (4, "<p>cut <b>sho", None),
             (5, "<div><p>Long, long, long text of it.</p></div><div class='comments'><p>me too, yes</p></div>", None)]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, html string, text string")).collect()
    assert {r.page_id: r.text for r in rows} == {
        1: "Title One, two & three. Four five", 2: "", 3: "", 4: "cut sho", 5: "Long, long, long text of it."}


def test_page_text_keeps_all_parts_of_an_article():
    long = "Many words, and more of them, in a row. " * 60
    assert main_text(f"<article><h1>T</h1><section><p>{long}</p></section><section><p>The end.</p></section>"
                     "</article>") == f"T {long}The end."
    assert main_text(f"<main><header><h1>T</h1></header><div><div><p>{long}</p></div></div><ul><li>One</ul>"
                     "<table><tr><td>Two</table></main><div>Elsewhere</div>") == f"T {long}One Two"
    assert main_text(f"<div><a href='/'>Home</a></div><div><div><h1>T</h1></div><div><div><p>{long}</p></div></div>"
                     "<div><div>Bare text</div></div></div>") == f"T {long}Bare text"
    assert main_text(f"<article><p>{long}</p></article><article><p>Second.</p></article>") == f"{long}Second."


def test_page_text_of_wrapped_articles():
    text = "<h1>T</h1><p>Some words, and more.</p><div class='table-responsive'><table><tr><td>One</table></div>"
    want = "T Some words, and more. One"
    menu = "<div class='menu'>Menu</div><form>Search</form><div class='post-comments'><p>Nice, very nice, I think so.</div>"
    for page in (f"<head><title>x</title><meta charset=utf-8><body>{text}{menu}", f"<form id=f>{text}{menu}</form>",
                 f"<div class='no-sidebar responsive'>{text}{menu}</div>", f"<div class='sidebar'>{text}</div>{menu}",
                 f"<form><article>{text}</article>{menu}</form>", f"<main><form>{text}</form>{menu}</main>",
                 f"<div style='overflow:hidden' data-id='menu'>{text}</div>{menu}"):
        assert main_text(page) == want, page
    assert main_text(f"<div class='ad'><p>Buy this, and that, now.</p></div><article><p>Hi</article>{menu}") == "Hi"


def test_vector_search_equals_full_comparison(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.integers(-3, 4, 8).astype(float).tolist()) for i in range(120)]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, []), (204, [5.0])]
    found = exact_top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    wide = {i: np.floor(256 * np.array(v + [0.0] * (8 - len(v)))).astype(int) for i, v in rows + odd[3:]}
    want = []
    for q in (0, 50, 100):
        best = sorted((-int(wide[q] @ v), i) for i, v in wide.items() if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == want


@pytest.mark.parametrize("unit", [1, 2**22])  # products within and beyond the exact range of floating point
def test_vector_search_never_copies_vectors_for_each_pair(unit):
    rows = np.random.default_rng(3).integers(-60, 60, (3000, 64)) * unit
    rows[::7] = rows[0]  # many equal scores
    ids = np.arange(3000) // 2
    tracemalloc.start()
    query, near, score = best_of_block(rows[:500], ids[:500], rows, ids, np.eye(64), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6  # a vector for each of 500 x 1024 pairs would take 262 MB
    want = [(i, ids[j], products[j]) for i, products in enumerate(rows[:500] @ rows.T)
            for j in [j for j in np.lexsort((ids, -products)) if ids[j] != ids[i]][:5]]
    assert list(zip(query, near, score)) == want


def test_url_rules_and_words(spark):
    urls = ["http://a.example.org/es/1", "http://example.org/en/12?x", "https://B.org/x#y", "http://x.com/de/", None,
            "no url", "https://casinowin.example.net/a", "https://gardening.example.net/en/1", "http://x.org",
            "https://alphabet.example.net/"]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(r.host, r.rule, r.verdict) for r in rows] == [
        ("a.example.org", "example.org/es/", "block"), ("example.org", "example.org/en/1", "block"),
        ("b.org", "org/", "allow"), ("x.com", "com/de/", "block"), ("", None, "allow"), ("", None, "allow"),
        ("casinowin.example.net", None, "block"), ("gardening.example.net", None, "allow"), ("x.org", None, "allow"),
        ("alphabet.example.net", None, "allow")]


def test_doubtful_words_need_company(spark):
    allowed = ["sex-education-for-parents", "crack-repair-in-concrete", "banner-history"]
    urls = [(f"http://a.example.net/{p}", "allow") for p in allowed] + [
        ("http://trackandfield.example.net/", "allow"), ("http://a.example.net/cheap-pills", "block"),
        ("http://a.example.net/jackpot", "block")]
    # Made-up words: "zorvex" stands beside clear words in many URLs, "plimty" on ordinary pages too.
    urls += [(f"http://h{chr(97 + i)}.example.net/zorvex-plimty-casino/{i}", "block") for i in range(25)] * 8
    urls += [(f"http://a.example.net/plimty/{i}", "allow") for i in range(200)]
    table = spark.createDataFrame([(u, v, 7) for u, v in urls], "url string, want string, _blocks int")
    rows = filter_urls(table).collect()
    assert len(rows) == len(urls) and all(r._blocks == 7 for r in rows)
    assert [(r.url, r.verdict) for r in rows if r.verdict != r.want] == []
    assert filter_urls(table.limit(0)).count() == 0


def test_rare_words_split_hosts_of_large_tables(spark):
    # More distinct words than one machine would want to hold, each more frequent than the word of the host.
    letters = F.translate(F.lpad(F.col("id").cast("string"), 6, "0"), "0123456789", "bcdfghjklm")
    many = spark.range(100_100).select(F.concat(F.lit("http://x.org/en/"), letters, F.lit("/"), letters).alias("url"))
    rare = spark.createDataFrame([("http://x.org/quilting",), ("http://quiltingads.example.net/",)], "url string")
    rows = filter_urls(many.union(rare)).filter("host LIKE 'quilting%'").collect()
    assert [r.verdict for r in rows] == ["block"]


def test_toxicity_learns_stems(spark):
    draw = np.random.default_rng(5)
    plain = lambda n: " ".join("".join(draw.choice(list("abcdeilnorst"), 5)) for _ in range(n))
    rude = lambda: "vexum" + "".join(draw.choice(list("aeiou"), 2))  # an invented insult with many endings
    rows = [(i, plain(40) + (f" {rude()} {rude()}" if i % 2 else ""), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.drop("text"))
    new = [(i, plain(60) + (f" {rude()}xx {rude()}" if i % 2 else "")) for i in range(100)] + [(100, None), (102, "")]
    scored = toxicity.toxicity_scores(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in scored) >= 98
    assert all(0 <= r.score <= 1 for r in scored)
