"""License phrases against a plain search, and edited notices."""

import re

from saleslake.llm.licenses import PHRASES, license_scan

NOTICE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
TEXTS = [None, "", "MIT", "MIT License", "mit-license. The MIT\nLICENSE!", "mit a license", "permit license",
         "GNU General Public License, version 3", "general public", "Apache License " * 500, "ÉMIT license",
         "word " * 30_000 + "mit license", NOTICE, "no such thing here"]


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def scan(spark, rows):
    return license_scan(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()


def test_phrases_equal_plain_search(spark):
    rows = {r.doc_id: r for r in scan(spark, [(i, t, "x") for i, t in enumerate(TEXTS)])}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in rows.items()} \
        == {i: places(t) for i, t in enumerate(TEXTS)}
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
               for r in rows.values())


def test_edited_notice_is_found(spark):
    edited = NOTICE.replace("hereby granted", "hereby freely granted").replace("obtaining", "getting")
    [row] = scan(spark, [(1, edited, None)])
    assert (row.base_labels, row.labels) == ("", "mit") and 0.6 <= row.score < 1


def test_repeated_rows_null_ids_and_no_rows(spark):
    assert len(scan(spark, [(None, "mit license", None), (None, "mit license", None), (3, None, None)])) == 3
    assert scan(spark, []) == []
