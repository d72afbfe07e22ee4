"""Work cycles over the backlog and the completion ledger."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, LongType

from ..operators import worklog as W
from ..operators.ordering import running_count_before
from .state import AppendLog, SavedArray

LEDGER_SCHEMA = StructType([
    StructField("item_id", StringType()),
    StructField("description", StringType()),
    StructField("type", StringType()),
    StructField("branch_name", StringType()),
    StructField("completed_at", TimestampNTZType()),
    StructField("branch", StringType()),
])

BACKLOG_SCHEMA = StructType([
    StructField("item_id", StringType()),
    StructField("position", LongType()),
    StructField("description", StringType()),
    StructField("type", StringType()),
    StructField("branch_name", StringType()),
    StructField("created_at", TimestampNTZType()),
])


def ledger_state(spark: SparkSession, root: str) -> AppendLog:
    """The ledger as an append log of committed parts under `root`."""
    return AppendLog(spark, root, LEDGER_SCHEMA)


def daily_task_cycle(spark: SparkSession, backlog: DataFrame, ledger: AppendLog, run_time: dt.datetime,
                     batch_size: int = 3) -> DataFrame:
    """One cycle: the next `batch_size` pending items by position, routed by type,
    appended to the ledger state. Returns the appended rows with position and route.
    A rerun after a stop reads the committed ledger, so it never selects an item
    that was already appended."""
    batch = W.next_batch(backlog, ledger.read(), "position", batch_size)
    rows = W.completion_rows(batch, run_time).transform(W.with_route)
    # The batch is at most `batch_size` rows; checkpointing pins it so the append
    # and the returned rows are the same rows.
    rows = rows.checkpoint()
    ledger.append(rows)
    return rows.select("item_id", "position", "description", "type", "branch_name", "completed_at", "branch", "route")


def saved_work(spark: SparkSession, root: str) -> tuple[SavedArray, SavedArray]:
    """The state files of the work cycle under `root`: the backlog, in the order in which its
    items are to be done, and the ledger."""
    return SavedArray(spark, f"{root}/backlog", BACKLOG_SCHEMA), SavedArray(spark, f"{root}/ledger", LEDGER_SCHEMA)


def saved_work_cycle(backlog: SavedArray, ledger: SavedArray, run_time: dt.datetime, batch_size: int = 3) -> int:
    """One work cycle that knows only the saved state: the first `batch_size` pending items are
    appended to the ledger, which is saved. Returns how many there were; with nothing pending the
    ledger stays untouched. A corrupt state file fails the run before anything is saved."""
    items, done = backlog.read(), ledger.read()
    batch = W.next_batch(items, done, "_place", batch_size).checkpoint()
    taken = batch.count()
    if taken:
        new = W.completion_rows(batch, run_time).withColumn("_new", F.lit(True))
        columns = [*LEDGER_SCHEMA.fieldNames(), "_place", "_new"]
        ledger.save(done.withColumn("_new", F.lit(False)).select(*columns).union(new.select(*columns)), ["_new", "_place"])
    return taken


DRAIN_SCHEMA = StructType([
    StructField("position", LongType()),
    StructField("item_id", StringType()),
    StructField("cycle", LongType()),
    StructField("branch", StringType()),
])


def drain_log(spark: SparkSession, root: str) -> AppendLog:
    """Rows taken by drain_backlog, with their cycle, as an append log under `root`."""
    return AppendLog(spark, root, DRAIN_SCHEMA)


def _take(rows: Iterable[tuple[str, bool]], batch: tuple, size: int) -> Iterator[tuple[bool, tuple]]:
    """Follow the cycles over rows (id, first row of its id) in order, starting with the ids already
    in the current batch: whether each row is taken, and the ids in the batch behind it."""
    for item, first in rows:
        taken = first or item in batch
        if taken:
            batch = (*batch, item) if len(batch) + 1 < size else ()
        yield taken, batch


def drain_backlog(spark: SparkSession, backlog: DataFrame, ledger: DataFrame, taken_log: AppendLog,
                  prefix: str = W.BRANCH_PREFIX, batch_size: int = 3, bucket_items: int = 1_000_000) -> DataFrame:
    """Run work cycles until nothing is pending, in a fixed number of Spark jobs.

    Cycle by cycle, the next `batch_size` pending rows by position are appended to the ledger,
    and a later copy of an appended id stops being pending. So a row is taken when it is the
    first pending row of its id, or a copy that falls into the same batch; only the first
    `batch_size` rows of an id can be. What happens to a stretch of the backlog depends on what
    came before only through the ids in the batch that is being filled. Buckets of `bucket_items`
    items therefore first work out, side by side, how they end for every batch that they may
    begin with. Chaining these small results gives each bucket its real beginning.

    The ledger's extension is `taken_log`: the taken rows are committed to it in one
    step with their cycle, and the ledger is read as `ledger` plus that log. A rerun
    after a stop therefore continues from the persisted ledger and, once the backlog
    is drained, finds nothing pending and returns the committed rows.
    """
    earlier = taken_log.read()
    base_cycle = earlier.agg(F.max("cycle")).first()[0] or 0
    done_ids = ledger.select("item_id").unionByName(earlier.select("item_id"))
    of_id = F.row_number().over(Window.partitionBy("item_id").orderBy("position"))
    todo = (W.pending(backlog, done_ids).select("position", W.id_text(F.col("item_id")).alias("item_id"))
            .withColumn("_nth", of_id).filter(F.col("_nth") <= batch_size)
            .select("position", "item_id", (F.col("_nth") == 1).alias("_first")).checkpoint())
    # Any batch in progress began within the last `batch_size` items, so a bucket also sees those before it.
    at = F.col("_firsts_before")
    own = F.floor(at / bucket_items)
    lead = F.when(at % bucket_items >= bucket_items - batch_size, F.array(own, own + 1)).otherwise(F.array(own))
    rows = (running_count_before(todo, "position", "_first", "_firsts_before")
            .select("position", "item_id", "_first", own.alias("_own"), F.explode(lead).alias("_bucket")).checkpoint())

    def ends(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("position")
        before, inside = (list(zip(part["item_id"], part["_first"])) for part in (
            bucket[bucket["_own"] < bucket["_bucket"]], bucket[bucket["_own"] == bucket["_bucket"]]))
        starts = {()}
        for i in range(len(before)):
            starts.add(list(_take(before[i:], (), batch_size))[-1][1])
        out = []
        for start in starts:
            steps = list(_take(inside, start, batch_size))
            if steps:  # nothing follows the last bucket
                out.append((int(bucket["_bucket"].iloc[0]), list(start), list(steps[-1][1]), sum(taken for taken, _ in steps)))
        return pd.DataFrame(out, columns=["_bucket", "start", "end", "taken"])

    maps = rows.groupBy("_bucket").applyInPandas(ends, "_bucket long, start array<string>, end array<string>, taken long")
    known = {(row["_bucket"], tuple(row["start"])): (tuple(row["end"]), row["taken"]) for row in maps.collect()}
    begins, batch, count = [], (), 0
    for bucket in sorted({bucket for bucket, _ in known}):  # a handful of results for each bucket
        begins.append((bucket, list(batch), count))
        batch, taken = known[bucket, batch]
        count += taken

    def cycles(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("position", ignore_index=True)
        batch, count = tuple(bucket["_batch"].iloc[0]), int(bucket["_count"].iloc[0])
        taken = np.array([t for t, _ in _take(zip(bucket["item_id"], bucket["_first"]), batch, batch_size)])
        cycle = (count + np.cumsum(taken) - 1) // batch_size + 1 + base_cycle
        return pd.DataFrame({"position": bucket["position"], "item_id": bucket["item_id"], "cycle": cycle})[taken]

    starts = spark.createDataFrame(begins, "_bucket long, _batch array<string>, _count long")
    taken = (rows.filter(F.col("_own") == F.col("_bucket")).join(F.broadcast(starts), "_bucket").groupBy("_bucket")
             .applyInPandas(cycles, "position long, item_id string, cycle long"))
    taken_log.append(taken.withColumn("branch", F.concat(F.lit(prefix), F.col("item_id"))))
    return taken_log.read()
