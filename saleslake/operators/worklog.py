"""Backlog and completion ledger: pending items, batches, appends and reports.

Item ids are compared as exact text; NULL ids equal each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.routing import label_by_keywords

LEDGER_COLUMNS = ("item_id", "description", "type", "branch_name", "completed_at", "branch")
BRANCH_PREFIX = "feature/"

# Later than any completion; the distance to it orders times without a time zone.
FAR_FUTURE = "9999-01-01 00:00:00"


def id_text(c: Column) -> Column:
    return c.cast("string")


def pending(items: DataFrame, ledger: DataFrame, key: str = "item_id") -> DataFrame:
    """Items whose id, as text, equals no ledger id (NULL matches NULL). Repeated
    items survive separately; repeated ledger rows change nothing. The ledger ids
    are de-duplicated first, map-side, so an id completed very often (or a mass of
    NULL ids) reaches the join as one row."""
    done = ledger.select(id_text(F.col(key)).alias("_done_id")).distinct()
    return items.join(done, id_text(items[key]).eqNullSafe(done["_done_id"]), "left_anti")


def next_batch(items: DataFrame, ledger: DataFrame, order_by: str = "position", n: int = 3) -> DataFrame:
    """The first n pending items in `order_by` order (a top-n, not a full sort)."""
    return pending(items, ledger).orderBy(order_by).limit(n)


def with_route(df: DataFrame, type_col: str = "type", alias: str = "route") -> DataFrame:
    """Add the work route of each row's free-text type."""
    return label_by_keywords(df, type_col, alias=alias)


def completion_rows(batch: DataFrame, completed_at: dt.datetime | Column, prefix: str = BRANCH_PREFIX) -> DataFrame:
    """Batch items extended with completed_at and branch = prefix || item_id."""
    ts = completed_at if isinstance(completed_at, Column) else F.lit(completed_at).cast("timestamp_ntz")
    return batch.withColumns({"completed_at": ts, "branch": F.concat(F.lit(prefix), F.col("item_id"))})


def mark_completed(ledger: DataFrame, batch: DataFrame, completed_at: dt.datetime | Column,
                   prefix: str = BRANCH_PREFIX) -> DataFrame:
    """Ledger with the batch appended (no de-duplication). Only ledger columns are kept."""
    rows = completion_rows(batch, completed_at, prefix).select(*ledger.columns)
    return ledger.unionByName(rows)


def latest_completion(ledger: DataFrame) -> DataFrame:
    """One row per item id with its latest completion; ties go to the row smallest
    in (description, type, branch_name, branch), NULL last. The choice is a min
    over a struct, so it aggregates map-side before the shuffle."""
    ties = ["description", "type", "branch_name", "branch"]
    order = [(F.lit(FAR_FUTURE).cast("timestamp_ntz") - F.col("completed_at")).alias("_age")]
    for c in ties:
        order += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c)]
    order.append(F.col("completed_at").alias("completed_at"))
    best = F.min(F.struct(*order)).alias("_best")
    return (ledger.groupBy("item_id").agg(best, F.count(F.lit(1)).alias("completions"))
                  .select("item_id", "_best.description", "_best.type", "_best.branch_name",
                          "_best.completed_at", "_best.branch", "completions"))


def duplicate_completions(ledger: DataFrame) -> DataFrame:
    """Non-NULL ids completed more than once, with first and last completion."""
    return (ledger.filter(F.col("item_id").isNotNull())
                  .groupBy("item_id")
                  .agg(F.count(F.lit(1)).alias("completions"),
                       F.min("completed_at").alias("first_completed"),
                       F.max("completed_at").alias("last_completed"))
                  .filter(F.col("completions") > 1))


def orphans(ledger: DataFrame, items: DataFrame) -> DataFrame:
    """Ledger rows whose id, as text, matches no item id (NULL matches NULL). The
    item ids are de-duplicated before the join."""
    known = items.select(id_text(F.col("item_id")).alias("_known_id")).distinct()
    return ledger.join(known, id_text(ledger["item_id"]).eqNullSafe(known["_known_id"]), "left_anti")


def completions_by_day_and_route(ledger: DataFrame) -> DataFrame:
    return (ledger.transform(with_route)
                  .withColumn("day", F.to_date("completed_at"))
                  .groupBy("day", "route")
                  .agg(F.count(F.lit(1)).alias("completions"), F.count_distinct("item_id").alias("items")))


def route_counts(pending_items: DataFrame) -> DataFrame:
    return (pending_items.transform(with_route)
                         .groupBy("route")
                         .agg(F.count(F.lit(1)).alias("pending"), F.min("position").alias("oldest_position")))


def burndown(items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per day and route: items opened, items closed, and items still open at the day's end.

    Each distinct id is one item. It opens on the day it was first filed, has the route of its
    first place in the backlog, and closes on the day of its first completion, but never before it
    opens. Every route with items has a row for each day from the first opening to the last
    change of any item."""
    first = items.groupBy(id_text(F.col("item_id")).alias("_id")).agg(
        F.to_date(F.min("created_at")).alias("_opens"), F.min(F.struct("position", "type"))["type"].alias("type"))
    done = (ledger.filter(F.col("item_id").isNotNull()).groupBy(id_text(F.col("item_id")).alias("_id"))
            .agg(F.to_date(F.min("completed_at")).alias("_done")))
    closes = F.when(F.col("_done").isNotNull(), F.greatest("_opens", "_done"))
    events = F.explode(F.array(F.struct(F.col("_opens").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                               F.struct(closes.alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))))
    changes = (first.join(done, "_id", "left").transform(with_route).select("route", events.alias("_event"))
               .select("route", "_event.*").filter("day IS NOT NULL")
               .groupBy("route", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    # At most one row per route and calendar day from here on. Each row stands for the days up to
    # the route's next change, the first one also for the days before it.
    route, every = Window.partitionBy("route").orderBy("day"), Window.partitionBy()
    spans = changes.withColumns({
        "_from": F.when(F.lag("day").over(route).isNull(), F.min("day").over(every)).otherwise(F.col("day")),
        "_to": F.coalesce(F.date_sub(F.lead("day").over(route), 1), F.max("day").over(every)),
        "_open": F.sum(F.col("opened") - F.col("closed")).over(route)})
    days = spans.withColumn("_day", F.explode(F.sequence("_from", "_to")))
    changed = F.col("_day") == F.col("day")
    return days.select(F.col("_day").alias("day"), "route", F.when(changed, F.col("opened")).otherwise(0).alias("opened"),
                       F.when(changed, F.col("closed")).otherwise(0).alias("closed"),
                       F.when(F.col("_day") >= F.col("day"), F.col("_open")).otherwise(0).alias("still_open"))
