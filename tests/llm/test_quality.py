"""Quality measures against a plain count of the same things."""

import re
from collections import Counter

from saleslake.llm.quality import quality_rules

PROSE = " ".join(f"the word{i} of text{i} and more{i}" for i in range(20))
TEXTS = [None, "", " \n\t", "one", "a b", "a b c a b c", "x\x0by\x1cz w", "a b c d " * 30, PROSE,
         PROSE + "\n" + PROSE, "line\nline\n\nline\r\n", "# $ % & | < > *", "été \U0001f600 ok " * 40,
         "INSERT!! THIS!! " * 40, " ".join(f"w{i}" for i in range(30_000)), "q" * 200_000]


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(spark):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    rows = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = rows[i]
        want = counted(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)
    assert rows[TEXTS.index(PROSE)].kept


def test_rules_run_without_python_and_on_no_rows(spark):
    out = quality_rules(spark.createDataFrame([], "doc_id long, text string"))
    assert out.count() == 0
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
