"""The filter audit against a step-by-step run of every order on small made-up rows."""

import itertools
import re

from saleslake.llm.filter_audit import audit_filters

LABELS = "doc_id long, quality int, toxic int"


def _audit_by_hand(docs, labels):
    """Apply the filters one after another, in every order, to whole documents."""
    fails, first = {}, {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for row, (doc_id, text, _) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[row] = {letter for letter, bad in (
            ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", re.search(r"[#$%&*|]", text)),
            ("E", doc_id is not None and first[text] < doc_id)) if bad}
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, mark in labels if mark == 1}
    out = {}
    for part in {source or "" for *_, source in docs}:
        rows = [r for r, d in enumerate(docs) if (d[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            kept = list(rows)
            for step, letter in enumerate(order, 1):
                gone = [r for r in kept if letter in fails[r]]
                redundant = sum(letter in fails[r] for r in rows) - len(gone)
                kept = [r for r in kept if letter not in fails[r]]
                removed_by[letter] += len(gone)
                out[part, order, step] = (len(kept), len(gone), redundant, sum(fails[r] == {letter} for r in rows),
                                          sum(docs[r][0] in good for r in gone), sum(docs[r][0] in toxic for r in gone))
        for key in [k for k in out if k[0] == part]:
            out[key] += (removed_by[key[1][key[2] - 1]],)
    return out


def test_every_order_equals_filtering_step_by_step(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [prose, prose, prose.upper(), prose + " #", "a b", "a b", "", None, "x " * 80, "X# " * 70, "é " * 60,
             "a\x1cb " * 49 + "\x0b", prose + " " + "Q" * 40, " \n\t"]
    docs = [(i, t, (None, "", "web", "books")[i % 4]) for i, t in enumerate(texts * 2)]
    docs += [(None, prose, "web"), (5, "a b", "web"), (3, prose + " #", "web")]
    labels = [(0, 1, 0), (1, 1, 1), (4, 0, 1), (4, 0, 1), (5, None, None), (9, 1, None), (999, 1, 1), (None, 1, 1)]
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, source string, mask int")
    got = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in
           audit_filters(table, spark.createDataFrame(labels, LABELS)).collect()}
    assert got == _audit_by_hand(docs, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], LABELS)).count() == 0
