"""Generated text against a plain-Python statement of the parse rules."""

import math
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from saleslake.functions import parse

WS = "[ \t\n\x0b\f\r]"
_QTY = re.compile(rf"{WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)){WS}*")
_NUM = re.compile(rf"{WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WS}*")


def quantity_rule(text):
    if text is None:
        return None
    m = _QTY.fullmatch(text)
    if not m:
        return None
    whole = m.group(1).split(".")[0]
    value = int(whole) if whole not in ("", "+", "-") else 0
    return value if -2**31 <= value <= 2**31 - 1 else None


def number_rule(text):
    if text is None:
        return None
    m = _NUM.fullmatch(text)
    if m:
        return float(m.group(1))
    t = re.sub(rf"^{WS}+|{WS}+$", "", text).lower()
    if t.lstrip("+-") == "nan" and len(t) - len(t.lstrip("+-")) <= 1:
        return math.nan
    if t.lstrip("+-") in ("inf", "infinity") and len(t) - len(t.lstrip("+-")) <= 1:
        return -math.inf if t.startswith("-") else math.inf
    return None


# Made-up field text: digits, signs, points, exponents, white space of several
# kinds (including a no-break space and a line separator), letters and commas.
PIECES = st.sampled_from(["0", "1", "2", "5", "9", "00", "10", "2147483647", "2147483648", "99999999999",
                          ".", "+", "-", "e", "E", "e5", " ", "\t", "\n", "\xa0", " ", "\r", ",", "$", "a",
                          "nan", "NaN", "inf", "Infinity", "1e2", "2.7", "-0.5"])
TEXT = st.one_of(st.none(), st.lists(PIECES, min_size=0, max_size=6).map("".join))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_parsers_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse.parse_quantity(F.col("t")).alias("q"), parse.parse_price(F.col("t")).alias("p")).collect()
    for r in rows:
        assert r.q == quantity_rule(r.t), r.t
        assert _same(number_rule(r.t), r.p), r.t
