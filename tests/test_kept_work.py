"""Work cycles that go on from saved state files."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from saleslake.__main__ import main
from saleslake.plans.worklog import BACKLOG_SCHEMA, LEDGER_SCHEMA, saved_work, saved_work_cycle
from saleslake.queries import RUN_TIME, work_cycle_on_kept_state
from saleslake.sources.jsonarray import CorruptArray

from .compare import diff_rows


def _json(state) -> list:
    """The newest array of a state file as any JSON reader sees it."""
    newest = max(glob.glob(f"{state.root}/v=*"))
    return json.loads("".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{newest}/part-*"))))


@pytest.fixture()
def work(spark, scratch):
    items = [("1", 10, "a"), ("2", 20, 'quote " and\nline'), ("3", 30, None), ("2", 40, "again"), (None, 50, "é"),
             ("4", 60, "d"), ("4", 70, "again"), ("5", 80, "e")]
    backlog, ledger = saved_work(spark, f"{scratch}/work")
    rows = [(i, p, text, "etl", None, dt.datetime(2026, 1, 1, 0, 0, 0, 5)) for i, p, text in items]
    backlog.save(spark.createDataFrame(rows[::-1], BACKLOG_SCHEMA).repartition(5), ["position"])
    return backlog, ledger


def test_runs_go_on_from_the_saved_files(work):
    backlog, ledger = work
    assert [r["position"] for r in _json(backlog)] == [10, 20, 30, 40, 50, 60, 70, 80]
    days = [dt.datetime(2027, 1, day) for day in range(1, 5)]
    assert [saved_work_cycle(backlog, ledger, day) for day in days] == [3, 3, 1, 0]
    saved = _json(ledger)
    assert [(r["item_id"], r["completed_at"][:10], r["branch"]) for r in saved] == [
        ("1", "2027-01-01", "feature/1"), ("2", "2027-01-01", "feature/2"), ("3", "2027-01-01", "feature/3"),
        (None, "2027-01-02", None), ("4", "2027-01-02", "feature/4"), ("4", "2027-01-02", "feature/4"),
        ("5", "2027-01-03", "feature/5")]
    assert saved[1]["description"] == 'quote " and\nline'


def test_a_corrupt_file_fails_the_run_and_stays(work):
    backlog, ledger = work
    saved_work_cycle(backlog, ledger, RUN_TIME)
    parts = sorted(glob.glob(f"{ledger.root}/v=*/part-*"))
    whole = {p: open(p, encoding="utf-8").read() for p in parts}
    damaged = [(parts[-1], ""), (parts[0], ""), (parts[1], whole[parts[1]][:-9]), (parts[1], whole[parts[1]] + "x\n"),
               (parts[1], "," + whole[parts[1]][1:])]
    for part, text in damaged:
        # Written anew without the checksum file that Hadoop keeps beside each part.
        for path, content in {**whole, part: text}.items():
            open(path, "w", encoding="utf-8").write(content)
        for crc in glob.glob(f"{ledger.root}/v=*/.part-*.crc"):
            open(crc, "wb").close()
        with pytest.raises(Exception) as failure:
            saved_work_cycle(backlog, ledger, RUN_TIME)
        assert sorted(glob.glob(f"{ledger.root}/v=*/part-*")) == parts and open(part, encoding="utf-8").read() == text
        assert isinstance(failure.value, CorruptArray), failure.value


def test_missing_files_are_empty(spark, scratch, capsys):
    backlog, ledger = saved_work(spark, f"{scratch}/none")
    assert saved_work_cycle(backlog, ledger, RUN_TIME) == 0 and ledger.read().count() == 0
    ledger.save(spark.createDataFrame([], LEDGER_SCHEMA), ["item_id"])
    assert _json(ledger) == [] and ledger.read().count() == 0
    assert main(["work-cycle", f"{scratch}/none"]) == 0 and "0 item" in capsys.readouterr().out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_week_equals_batches_taken_one_by_one(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    items = spark.read.parquet(f"{folder}/backlog.parquet").orderBy("position").collect()
    ledger = [tuple(r) for r in spark.read.parquet(f"{folder}/ledger.parquet").select(*LEDGER_SCHEMA.fieldNames()).collect()]
    for day in range(7):
        done = {r[0] for r in ledger}
        for r in [r for r in items if r.item_id not in done][:3]:
            branch = None if r.item_id is None else f"feature/{r.item_id}"
            ledger.append((r.item_id, r.description, r.type, r.branch_name, RUN_TIME + dt.timedelta(days=day), branch))
    assert diff_rows([tuple(r) for r in work_cycle_on_kept_state(spark, folder).collect()], ledger) == []
