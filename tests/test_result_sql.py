"""Every report with a determined result equals its result SQL run by DuckDB,
on the smallest scale and on the table copy with odd rows."""

import duckdb
import pytest

from saleslake import queries as Q
from saleslake.sql import by_query

from .compare import diff_rows

TABLES = ("raw_sales", "landing_lines", "backlog", "ledger", "check_suites", "score_requests", "quantity_fixes")
REPORTS = sorted(name for name in by_query() if hasattr(Q, name))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_result_sql(spark, tables, name):
    folder, con = tables
    got = [tuple(r) for r in getattr(Q, name)(spark, folder).collect()]
    want = con.execute(by_query()[name]).fetchall()
    assert diff_rows(got, want) == []
