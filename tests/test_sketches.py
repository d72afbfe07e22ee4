"""Approximate reports stay within their stated error bounds of exact answers."""

import math

import duckdb
import pytest

from saleslake import queries as Q

PRICE = r"""CASE WHEN regexp_matches(unit_price, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
  THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _con(folder):
    con = duckdb.connect()
    for t in ("raw_sales", "score_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_distinct_products(spark, folder):
    exact = dict(_con(folder).execute(
        "SELECT category, count(DISTINCT product_id) FROM raw_sales GROUP BY 1").fetchall())
    rows = _con(folder).execute("SELECT category, count(*) FROM raw_sales GROUP BY 1").fetchall()
    n_rows = dict(rows)
    got = {r.category: r.products for r in Q.approx_distinct_products_by_category(spark, folder).collect()}
    assert set(got) == set(exact)
    for cat, want in exact.items():
        err = abs(got[cat] - want)
        assert (err <= 0.05 * want) if want >= 1000 else (err <= 50)
        assert got[cat] <= n_rows[cat]


def test_price_quantiles(spark, folder):
    con = _con(folder)
    prices = {}
    for cat, p in con.execute(f"SELECT category, {PRICE} AS p FROM raw_sales").fetchall():
        if p is not None and not math.isnan(p):
            prices.setdefault(cat, []).append(p)
    got = {r.category: r for r in Q.approx_price_quantiles_by_category(spark, folder).collect()}
    assert set(got) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        r = got[cat]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            lo = max(1, math.floor(target - 0.01 * n))
            hi = min(n, math.ceil(target + 0.01 * n))
            assert values[lo - 1] <= v <= values[hi - 1]
            assert v in values


def test_clients_per_day(spark, folder):
    exact = {d: (c, n) for d, c, n in _con(folder).execute(
        "SELECT CAST(received_at AS DATE), count(DISTINCT client_id), count(*) FROM score_requests GROUP BY 1").fetchall()}
    got = {r.day: (r.clients, r.requests) for r in Q.approx_distinct_clients_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, (clients, requests) in exact.items():
        assert got[day][1] == requests
        assert abs(got[day][0] - clients) <= 0.05 * clients and got[day][0] <= requests


def test_frequent_products_bounds(spark, folder):
    con = _con(folder)
    n = con.execute("SELECT count(*) FROM raw_sales").fetchall()[0][0]
    counts = dict(con.execute("SELECT product_id, count(*) FROM raw_sales WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.product_id: r.lines for r in Q.frequent_products(spark, folder).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.005 * n and counts[p] - 0.001 * n <= c <= counts[p] for p, c in got.items())
