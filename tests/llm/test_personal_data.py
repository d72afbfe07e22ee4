"""Personal data: the patterns against their plain statement, and what the model adds. All
addresses and numbers are made up for the test."""

import re

import numpy as np

from saleslake.llm.personal_data import KINDS, learn, pattern_spans, personal_data


def _plain_spans(text):
    """The four patterns as they are written, checked after each match."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    )
    return [(kind, *m.span()) for kind, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text) if fits(m[0])]


def test_patterns_equal_their_plain_statement():
    draw = np.random.default_rng(3)
    parts = ["@", ".", "a", "b-c", "12", "255", "256", "007", " ", "-", "+1", "+", "(", ")", "é", "4111 1111 1111 1111",
             "x@y.zz", "1.2.3.4", "+1 (017) 555-7713", "\n", "%", "5", "٣", "😀"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts, 12))
        assert pattern_spans(text) == _plain_spans(text), text


def test_long_runs_take_linear_time():
    for run in ("a" * 2_000_000, "1" * 2_000_000, "1." * 500_000, "a@" * 500_000, "+1(" * 300_000, "@a.b" * 300_000):
        pattern_spans(run + " end")


def test_model_finds_what_the_patterns_miss(spark):
    draw = np.random.default_rng(8)
    number = lambda: f"({draw.integers(100, 999)}) 555-{draw.integers(1000, 9999)}"
    texts = [f"call +1 {number()} or write to user{i}@mail{i % 7}.example.com by {draw.integers(1900, 2100)}" for i in range(400)]
    texts += ["ring (431) 555-9876, soon", "in 1987, 40 of 50 came", None, "", "no digits at all", "555-1234 again 555-1234"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in personal_data(docs, learn(docs)).collect()}
    for i, text in enumerate(texts):
        base = [(KINDS.index(s.kind), s.start, s.end) for s in rows[i].spans if s.base]
        assert base == _plain_spans(text or "") and rows[i].spans == sorted(rows[i].spans, key=lambda s: (KINDS.index(s.kind), s.start))
    assert [(s.kind, texts[400][s.start:s.end]) for s in rows[400].spans] == [("phone", "(431) 555-9876")]
    assert not any(rows[i].spans for i in range(401, 405)) and all(len(rows[i].spans) == 2 for i in range(400))
    assert {s.kind for s in rows[405].spans} == {"phone"}


def test_repeated_tokens_share_their_label(spark):
    # A plain number after a phone number is usually no phone number, but here it repeats one.
    texts = [f"+1 555 {1000000 + i} is known, {1000000 + i} again, year {2000000 + i}" for i in range(200)]
    texts += [f"part {3000000 + i}" for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = learn(docs)
    same, other = model.links[1, 4, 4] + model.links[1, 4, 0], model.links[1, 4, 1]
    assert same > other


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data(docs, learn(docs)).count() == 0
