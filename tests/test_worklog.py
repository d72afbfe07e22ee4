"""Backlog, ledger and work cycles on hand-made items."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake.operators import worklog as W
from saleslake.plans import worklog as jobs

# Made-up backlog items: (position, item_id, type).
ITEMS = [(0, "1", "PySpark"), (1, "2", "great-expectations"), (2, "3", "fastapi"), (3, "10", "infra-storage"),
         (4, "11", "streamlit"), (5, "12", "terraform"), (6, "13", None)]
RUN = dt.datetime(2027, 1, 1)


@pytest.fixture()
def items(spark):
    return spark.createDataFrame([(p, i, f"item {i}", t, f"b-{i}") for p, i, t in ITEMS],
                                 "position long, item_id string, description string, type string, branch_name string")


@pytest.fixture()
def ledger(spark):
    rows = [(x, f"item {x}", "etl", f"b-{x}", dt.datetime(2026, 1, 1), f"feature/{x}") for x in ("1", "3")]
    return spark.createDataFrame(rows, jobs.LEDGER_SCHEMA)


def test_routes(items):
    got = {r.item_id: r.route for r in W.with_route(items).collect()}
    assert got == {"1": "etl", "2": "quality", "3": "api", "10": "quality", "11": "dashboard", "12": "infra", "13": "etl"}


def test_route_is_case_blind_and_keeps_accents(spark):
    df = spark.createDataFrame([("ETL",), ("storage",), ("ÉTL",), ("  Terraform ",), ("",)], "type string")
    assert [r.route for r in W.with_route(df).collect()] == ["etl", "quality", "etl", "infra", "etl"]


def test_pending_and_batch(items, ledger):
    assert sorted(r.item_id for r in W.pending(items, ledger).collect()) == ["10", "11", "12", "13", "2"]
    assert [r.item_id for r in W.next_batch(items, ledger).collect()] == ["2", "10", "11"]


def test_ids_compare_as_text_and_null_matches_null(spark):
    items = spark.createDataFrame([(0, "12"), (1, " 12"), (2, None), (3, "012")], "position long, item_id string")
    ledger = spark.createDataFrame([("12.0",), ("12",), (None,)], "item_id string")
    assert sorted(r.position for r in W.pending(items, ledger).collect()) == [1, 3]


def test_mark_completed_appends(items, ledger):
    out = W.mark_completed(ledger, W.next_batch(items, ledger), RUN)
    assert out.count() == 5
    assert sorted(r.item_id for r in W.pending(items, out).collect()) == ["12", "13"]
    assert out.columns == list(jobs.LEDGER_SCHEMA.fieldNames())


def test_daily_cycle_rerun_takes_new_items(spark, items, ledger, scratch):
    state = jobs.ledger_state(spark, f"{scratch}/ledger")
    state.append(ledger)
    first = [r.item_id for r in jobs.daily_task_cycle(spark, items, state, RUN).collect()]
    second = [r.item_id for r in jobs.daily_task_cycle(spark, items, state, RUN).collect()]
    assert first == ["2", "10", "11"] and second == ["12", "13"]
    assert state.read().count() == 7


def _brute_drain(rows, done):
    done = set(done)
    rows = sorted(rows)
    out, cycle = [], 0
    while True:
        pend = [r for r in rows if r[1] not in done]
        if not pend:
            return out
        cycle += 1
        for p, i in pend[:3]:
            out.append((p, i, cycle))
        done |= {i for _, i in pend[:3]}
        taken = {p for p, _, _ in out}
        rows = [r for r in rows if r[0] not in taken]


def test_drain_matches_sequential_cycles(spark, scratch):
    # Made-up backlog with copies next to, near and far from their first listing.
    ids = ["a", "b", "a", "c", "d", "c", "e", "f", "g", "e", "h", "b", "i", "i", "i", "j", "k", "d", "l"]
    rows = [(p * 10, i) for p, i in enumerate(ids)]
    backlog = spark.createDataFrame([(p, i, "", "", "") for p, i in rows],
                                    "position long, item_id string, description string, type string, branch_name string")
    ledger = spark.createDataFrame([("k",)], "item_id string")
    log = jobs.drain_log(spark, f"{scratch}/taken")
    got = sorted((r.position, r.item_id, r.cycle) for r in jobs.drain_backlog(spark, backlog, ledger, log).collect())
    assert got == sorted(_brute_drain(rows, {"k"}))
    again = jobs.drain_backlog(spark, backlog, ledger, log)
    assert sorted((r.position, r.item_id, r.cycle) for r in again.collect()) == got


def test_drain_in_many_buckets_equals_sequential_cycles(spark, scratch):
    # Made-up backlogs in which every item is listed twice or more: next to, across and far from each other.
    draw = np.random.default_rng(9)
    crossed = [f"c{i + d}" for i in range(0, 80) for d in (1, 0)]
    shuffled = [f"s{i}" for i in np.argsort(np.repeat(np.arange(60), 2) + draw.normal(0, 2, 120)) // 2]
    runs = [f"r{i}" for i in range(30) for _ in range(draw.integers(2, 9))]
    for n, ids in enumerate((crossed, shuffled, runs, crossed + runs + [None] * 5 + shuffled + crossed)):
        rows = list(enumerate(ids))
        backlog = spark.createDataFrame(rows, "position long, item_id string")
        ledger = spark.createDataFrame([("c7",), ("r3",)], "item_id string")
        log = jobs.drain_log(spark, f"{scratch}/taken{n}")
        got = jobs.drain_backlog(spark, backlog, ledger, log, bucket_items=7).collect()
        assert sorted((r.position, r.item_id, r.cycle) for r in got) == sorted(_brute_drain_any(rows, {"c7", "r3"}))


def _brute_drain_any(rows, done):
    out, cycle = [], 0
    while True:
        batch = [r for r in rows if r[1] not in done][:3]
        if not batch:
            return out
        cycle += 1
        out += [(*r, cycle) for r in batch]
        done = done | {i for _, i in batch}


def test_latest_completion_ties(spark):
    t = dt.datetime(2026, 5, 1)
    rows = [("7", "b", "x", "n", t, "feature/7"), ("7", "a", "x", "n", t, "feature/7"),
            ("7", None, "x", "n", t, "feature/7"), ("7", "z", "x", "n", dt.datetime(2026, 4, 1), "feature/7"),
            (None, "q", None, "n", t, None)]
    ledger = spark.createDataFrame(rows, jobs.LEDGER_SCHEMA)
    got = {r.item_id: (r.description, r.completions) for r in W.latest_completion(ledger).collect()}
    assert got == {"7": ("a", 4), None: ("q", 1)}


def test_orphans_and_duplicates(spark, items):
    t = dt.datetime(2026, 5, 1)
    ledger = spark.createDataFrame([("1", "", "", "", t, ""), ("1", "", "", "", t, ""), ("12.0", "", "", "", t, ""),
                                    (None, "", "", "", t, None)], jobs.LEDGER_SCHEMA)
    assert sorted(str(r.item_id) for r in W.orphans(ledger, items).collect()) == ["12.0", "None"]
    assert [(r.item_id, r.completions) for r in W.duplicate_completions(ledger).collect()] == [("1", 2)]


def test_running_count_with_many_buckets(spark):
    from saleslake.operators.ordering import global_row_number, running_count_before
    # Positions crowded into a narrow band plus a few far away, split into small buckets.
    positions = list(range(1000, 1400)) + [10**12 + i for i in range(7)]
    df = spark.createDataFrame([(p, p % 3 == 0) for p in positions], "position long, flag boolean")
    got = {r.position: r.before for r in running_count_before(df, "position", "flag", "before", rows_per_bucket=50).collect()}
    want, seen = {}, 0
    for p in sorted(positions):
        want[p] = seen
        seen += p % 3 == 0
    assert got == want
    ranks = {r.position: r.rn for r in global_row_number(df, "position", [F.col("position")], "rn", rows_per_bucket=50).collect()}
    assert ranks == {p: i + 1 for i, p in enumerate(sorted(positions))}
