"""Named reports over a folder of landed tables.

Each function takes (spark, folder), where the folder holds the shop's tables as
`<name>.parquet` (raw_sales, landing_lines, backlog, ledger, check_suites,
score_requests), and returns the report as a DataFrame. Reports that run a job
which writes files put them in a fresh folder under the session's shared folder
(see saleslake.config.run_dir).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .config import run_dir
from .functions import parse
from .functions.pricing import cents_half_up
from .operators import ml
from .operators import sales as S
from .operators import worklog as WL
from .operators.drift import drift_by_month
from .operators.forecast import demand_forecast, expected_totals, landed_by_delay
from .operators.ordering import ROWS_PER_BUCKET, global_row_number
from .operators.skew import join_per_key
from .operators.trends import daily_anomalies
from .plans import etl
from .plans import incremental
from .plans import models
from .plans import worklog as work_jobs
from .plans.backtest import monthly_backtest
from .plans.comparison import compare_models
from .plans.dashboard import any_table_chart, revenue_chart
from .plans.products import build_product_master
from .plans.refresh import refresh
from .plans.state import VersionedTable
from .sources.files import (load_table, read_csv, read_json_records, read_parquet, read_table, with_text_columns,
                            write_csv, write_json, write_parquet)
from .streaming import jobs as streams


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_sales")


def _priced(spark: SparkSession, folder: str) -> DataFrame:
    return S.priced_lines(_raw(spark, folder))


# ---------------------------------------------------------------- typing and pricing

def cast_sales_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line with quantity typed as INT and unit_price as DOUBLE."""
    return (_raw(spark, folder).transform(S.cast_numeric)
            .select("src_file", "src_line", "category", "quantity", "unit_price"))


def priced_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines with per-unit discount, net total and log revenue."""
    return _priced(spark, folder).select("src_file", "src_line", "category", "quantity", "unit_price",
                                         "discount", "total_amount", "log_revenue")


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the ETL drops for their quantity, with the reason, written to their
    own table and read back."""
    out = f"{run_dir(spark, 'sales_quarantine')}/quarantine"
    write_parquet(S.quarantined_lines(_raw(spark, folder)).select("src_file", "src_line", "quantity", "reason"), out)
    return read_parquet(spark, out)


def clean_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics-ready sales table: every landed line once, typed, priced, with
    cleaned keys and missing categories filled in."""
    base = run_dir(spark, "clean_sales")
    write_parquet(S.clean_lines(_raw(spark, folder)), f"{base}/lines")
    write_parquet(S.fill_category(read_parquet(spark, f"{base}/lines")), f"{base}/clean_sales")
    return read_parquet(spark, f"{base}/clean_sales").select(
        "src_file", "src_line", "sale_date", "product_id", "product_name", "category", "category_filled",
        "quantity", "unit_price", "total_amount")


def product_master(spark: SparkSession, folder: str) -> DataFrame:
    """One row per real product, however its id is written, with its prevailing name and category.
    A table of all written ids with their product is stored beside it."""
    master = build_product_master(spark, _raw(spark, folder), run_dir(spark, "product_master"))
    return master.select("product_key", "product_name", "category", "written_ids", "lines", "first_sale", "last_sale")


# ---------------------------------------------------------------- the ETL and its outputs

def _etl_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    base = run_dir(spark, name)
    return etl.sales_etl(spark, f"{folder.rstrip('/')}/raw_sales.parquet", f"{base}/category_revenue",
                         fmt="parquet")


def sales_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: landed lines to revenue per category, written as Parquet."""
    return _etl_output(spark, folder, "sales_etl")


def etl_result_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five rows of the written ETL result, read back from the table."""
    return etl.preview_frame(_etl_output(spark, folder, "etl_result_preview"))


def revenue_by_category_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Category revenue from nets rounded to 4 places and summed exactly."""
    return S.revenue_by(_priced(spark, folder), "category", scale=4)


def revenue_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart rule sums of net amounts per non-NULL category, ordered by category."""
    return S.chart_series(_priced(spark, folder), "category", "total_amount")


def revenue_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of the total over categories with a numeric revenue.
    The total is a scalar subquery over the per-category sums."""
    rev = S.revenue_by(_priced(spark, folder), "category")
    rev = rev.filter(F.col("revenue").isNotNull() & ~F.isnan("revenue"))
    return (rev.withColumn("_total", rev.agg(F.sum("revenue")).scalar())
               .select("category", "revenue",
                       F.when(F.col("_total") != 0, F.col("revenue") / F.col("_total")).alias("share")))


def discount_totals_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Gross, discount and net money per category, and lines that got the discount."""
    p = _priced(spark, folder)
    return p.groupBy("category").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("gross"),
        F.sum(F.col("quantity") * F.col("discount")).alias("discount_total"),
        F.sum("total_amount").alias("net"),
        F.count_if(F.col("quantity") >= 10).alias("discounted_lines"),
    )


# ---------------------------------------------------------------- grouped revenue

def product_units_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue and kept lines per product id as written."""
    return _priced(spark, folder).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue and kept lines per product id; the hot product is handled by
    partial aggregation before the shuffle."""
    return product_units_revenue(spark, folder).select("product_id", "units", "revenue", "lines")


def revenue_by_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, kept lines and files per calendar day of landing."""
    p = _priced(spark, folder).transform(S.landing_day)
    return p.groupBy("landing_day").agg(
        F.sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("src_file").alias("files"),
    )


def revenue_by_category_day(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and kept lines per sale day and category."""
    p = _priced(spark, folder).transform(S.sale_date)
    return p.groupBy("sale_date", "category").agg(
        F.sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def running_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative daily revenue per category over sale days. The window runs over
    the daily table, which has at most one row per category and day."""
    daily = revenue_by_category_day(spark, folder).filter(F.col("sale_date").isNotNull())
    w = Window.partitionBy("category").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("category", "sale_date", "revenue", F.sum("revenue").over(w).alias("cumulative_revenue"))


def hot_product_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product and sale day."""
    p = _priced(spark, folder).transform(S.sale_date)
    return p.groupBy("product_id", "sale_date").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k products with the highest revenue within each category. The rank
    filter lets Spark keep only k rows per category before the shuffle."""
    pairs = (_priced(spark, folder).groupBy("category", "product_id")
             .agg(F.sum("total_amount").alias("revenue"))
             .filter(F.col("revenue").isNotNull() & ~F.isnan("revenue")))
    # Revenue is rounded to 6 places for ordering only, so that pairs with equal
    # revenue do not swap places by float summation noise.
    w = Window.partitionBy("category").orderBy(F.round("revenue", 6).desc(), F.col("product_id").asc_nulls_last())
    return (pairs.withColumn("rank", F.row_number().over(w))
                 .filter(F.col("rank") <= k)
                 .select("category", F.col("rank").cast("int").alias("rank"), "product_id", "revenue"))


def revenue_by_category_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Category revenue over distinct landed lines. Only the columns needed are
    carried through the de-duplicating shuffle."""
    lines = (_raw(spark, folder).select("src_file", "src_line", "category", "quantity", "unit_price").transform(S.by_line)
             .dropDuplicates(["src_file", "src_line"]))
    return S.priced_lines(lines).groupBy("category").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def dedup_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed line with the number of times it was delivered."""
    raw = _raw(spark, folder)
    keys = ["src_file", "src_line"]
    others = [c for c in raw.columns if c not in keys]
    return S.by_line(raw).groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in others],
                                             F.count(F.lit(1)).alias("copies")).select(*raw.columns, "copies")


# ---------------------------------------------------------------- line checks

def total_amount_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose sender total is missing, unparseable or off by more than half a
    cent from quantity x price rounded to cents."""
    raw = _raw(spark, folder)
    q = parse.parse_quantity(F.col("quantity"))
    p = parse.parse_price(F.col("unit_price"))
    t = parse.parse_number(F.col("total_amount"))
    expected = cents_half_up(q * p)
    # Each mention in the filter is one more parsing of the text, so there is one of each. A total
    # that does not parse is NaN there, which is greater than any number; without a quantity or
    # price the difference is NULL.
    off = F.abs(F.coalesce(F.col("_t"), F.lit(float("nan"))) - F.col("expected"))
    return (raw.select("src_file", "src_line", F.col("total_amount").alias("incoming_total"),
                       expected.alias("expected"), t.alias("_t"))
               .filter(off > 0.005).drop("_t"))


def late_sales_lines(spark: SparkSession, folder: str, window_days: int = 30) -> DataFrame:
    """Lines that landed `window_days` or more days after their sale day."""
    raw = _raw(spark, folder)
    sale = parse.parse_day(F.col("date"))
    landing = parse.calendar_day(F.col("ingested_at"))
    return (raw.select("src_file", "src_line", sale.alias("sale_date"), landing.alias("landing_day"))
               .withColumn("lag_days", F.datediff("landing_day", "sale_date"))
               .filter(F.col("lag_days") > window_days - 1))


def file_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows, distinct lines, dropped lines, revenue, first and
    last landing time. Distinct lines are marked in bitmaps, one for each range of a
    file's lines, so single lines are never shuffled."""
    typed = _raw(spark, folder).transform(S.cast_numeric)
    kept = F.col("quantity") > 0
    net = S.pricing.net_amount(F.col("quantity"), F.col("unit_price"),
                               S.pricing.discount(F.col("quantity"), F.col("unit_price")))
    ranges = typed.groupBy("src_file", F.bitmap_bucket_number("src_line").alias("_range")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bitmap_construct_agg(F.bitmap_bit_position("src_line")).alias("_lines"),
        F.count_if(~F.coalesce(kept, F.lit(False))).alias("dropped"),
        F.sum(F.when(kept, net)).alias("revenue"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return ranges.groupBy("src_file").agg(
        F.sum("rows").alias("rows"), F.sum(F.bitmap_count("_lines")).alias("distinct_lines"),
        F.sum("dropped").alias("dropped"), F.sum("revenue").alias("revenue"),
        F.min("first_ingested").alias("first_ingested"), F.max("last_ingested").alias("last_ingested"))


def quantity_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per parsed quantity, NULL (unparseable) included."""
    q = parse.parse_quantity(F.col("quantity")).alias("quantity")
    return (_raw(spark, folder).select(q).groupBy("quantity").agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("kept", F.coalesce(F.col("quantity") > 0, F.lit(False))))


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Written categories that share their trimmed, lower-cased form with another.
    Lines are counted per written category first, so the window runs over the
    small table of distinct spellings."""
    counts = (_raw(spark, folder).filter(F.col("category").isNotNull() & (F.col("category") != ""))
              .groupBy("category").agg(F.count(F.lit(1)).alias("lines"))
              .withColumn("normalized", F.lower(F.regexp_replace("category", "^[ \t\r\n]+|[ \t\r\n]+$", ""))))
    w = Window.partitionBy("normalized")
    return (counts.withColumn("_variants", F.count(F.lit(1)).over(w))
                  .filter(F.col("_variants") >= 2)
                  .select("category", "normalized", "lines"))


def product_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose lines disagree on name or category, with the most frequent
    category. Lines are first counted per (product, category, name)."""
    triples = (_raw(spark, folder).filter(F.col("product_id").isNotNull())
               .groupBy("product_id", "category", "product_name").agg(F.count(F.lit(1)).alias("n")))
    by_cat = (triples.groupBy("product_id", "category").agg(F.sum("n").alias("n"))
              .groupBy("product_id").agg(
                  F.count("category").alias("categories"),
                  F.min_by("category", F.when(F.col("category").isNotNull(),
                                              F.struct((-F.col("n")).alias("m"), F.col("category")))).alias("top_category")))
    names = triples.groupBy("product_id").agg(F.count_distinct("product_name").alias("names"))
    return (names.join(by_cat, "product_id")
                 .filter((F.col("names") > 1) | (F.col("categories") > 1))
                 .select("product_id", "names", "categories", "top_category"))


def preview_first_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first n landed lines by (ingested_at, src_file, src_line)."""
    return etl.preview_frame(_raw(spark, folder), n, ["ingested_at", "src_file", "src_line"])


# ---------------------------------------------------------------- file sinks and round trips

def sales_parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales written as a Parquet folder (twice, the second replacing the
    first) and read back."""
    out = f"{run_dir(spark, 'sales_parquet')}/raw_sales"
    raw = _raw(spark, folder)
    write_parquet(raw.limit(0), out)
    write_parquet(raw, out)
    return read_parquet(spark, out)


def sales_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales written as headed CSV with every field quoted, read back as text."""
    out = f"{run_dir(spark, 'sales_csv')}/raw_sales"
    text = with_text_columns(_raw(spark, folder))
    write_csv(text, out)
    return read_csv(spark, out, multiline=True, schema=text.schema)


def ledger_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with an order column, saved as JSON records and loaded back with
    a declared schema."""
    ledger = read_table(spark, folder, "ledger")
    others = [c for c in ledger.columns if c != "completed_at"]
    ordered = global_row_number(ledger, "completed_at",
                                [F.col("completed_at")] + [F.col(c).asc_nulls_first() for c in others], "seq")
    ordered = ordered.select("seq", "item_id", "description", "type", "branch_name", "completed_at", "branch")
    out = f"{run_dir(spark, 'ledger_json')}/state/ledger"
    write_json(ordered, out)
    return read_json_records(spark, out, ordered.schema, missing_ok=True, on_corrupt="fail")


# ---------------------------------------------------------------- backlog and ledger

RUN_TIME = dt.datetime(2027, 1, 1, 0, 0, 0)


def _backlog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "backlog")


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger")


def route_backlog_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every backlog item with its work route."""
    return _backlog(spark, folder).transform(WL.with_route).select("position", "item_id", "type", "route")


def pending_items(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog items whose id is not in the ledger."""
    return WL.pending(_backlog(spark, folder), _ledger(spark, folder)).select(
        "position", "item_id", "description", "type", "branch_name", "created_at")


def next_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The next three pending items by position."""
    return WL.next_batch(_backlog(spark, folder), _ledger(spark, folder)).select(
        "position", "item_id", "description", "type", "branch_name")


def ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger extended by the next batch, completed at RUN_TIME; the extended
    ledger replaces the old state."""
    state = VersionedTable(spark, f"{run_dir(spark, 'ledger_append')}/ledger")
    state.commit(_ledger(spark, folder))
    current = state.read()
    state.commit(WL.mark_completed(current, WL.next_batch(_backlog(spark, folder), current), RUN_TIME))
    return state.read().select("item_id", "description", "type", "branch_name", "completed_at", "branch")


def daily_task_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """One work cycle at RUN_TIME over a copy of the ledger state."""
    ledger = work_jobs.ledger_state(spark, f"{run_dir(spark, 'daily_task_cycle')}/ledger")
    ledger.append(_ledger(spark, folder))
    return work_jobs.daily_task_cycle(spark, _backlog(spark, folder), ledger, RUN_TIME)


def work_cycle_on_kept_state(spark: SparkSession, folder: str, runs: int = 7) -> DataFrame:
    """The saved ledger after a week of daily work cycles, each of which goes on from the state
    files that the last one left. The files are first made from the tables."""
    backlog, ledger = work_jobs.saved_work(spark, run_dir(spark, "kept_work"))
    backlog.save(_backlog(spark, folder), ["position"])
    ledger.save(_ledger(spark, folder), ["completed_at", "item_id"])
    for day in range(runs):
        work_jobs.saved_work_cycle(backlog, ledger, RUN_TIME + dt.timedelta(days=day))
    return ledger.read().select(*WL.LEDGER_COLUMNS)


def drain_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Work cycles until the backlog is drained, with the cycle of each item."""
    log = work_jobs.drain_log(spark, f"{run_dir(spark, 'drain_backlog')}/taken")
    return work_jobs.drain_backlog(spark, _backlog(spark, folder), _ledger(spark, folder), log)


def ledger_latest_completion(spark: SparkSession, folder: str) -> DataFrame:
    return WL.latest_completion(_ledger(spark, folder))


def ledger_duplicate_completions(spark: SparkSession, folder: str) -> DataFrame:
    return WL.duplicate_completions(_ledger(spark, folder))


def ledger_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return WL.orphans(_ledger(spark, folder), _backlog(spark, folder)).select(
        "item_id", "description", "completed_at", "branch")


def completions_by_day_and_route(spark: SparkSession, folder: str) -> DataFrame:
    return WL.completions_by_day_and_route(_ledger(spark, folder))


def backlog_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    return WL.route_counts(WL.pending(_backlog(spark, folder), _ledger(spark, folder)))


def backlog_burndown(spark: SparkSession, folder: str) -> DataFrame:
    """Work opened, closed and still open per day and route."""
    return WL.burndown(_backlog(spark, folder), _ledger(spark, folder))


# ---------------------------------------------------------------- data checks

DEFAULT_SUITE = "raw_sales_landed"
# For files: only the seven sales columns, as a landed file has them.
FILE_SUITE = "raw_sales_default"


def _suites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "check_suites")


def malformed_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed column: NULL, blank, malformed and valid values, in one pass."""
    raw = _raw(spark, folder)
    rules = {
        "date": parse.parse_day(F.col("date")).isNotNull(),
        "quantity": parse.parse_quantity(F.col("quantity")).isNotNull(),
        "unit_price": F.col("unit_price").rlike(parse.NUMBER_PATTERN),
        "total_amount": F.col("total_amount").rlike(parse.NUMBER_PATTERN),
    }
    # Each value is classified once in a projection; the aggregate only counts.
    classes = []
    for i, (name, valid) in enumerate(rules.items()):
        c = F.col(name)
        classes.append(F.when(c.isNull(), F.lit("n")).when(parse.is_blank(c), F.lit("e"))
                       .when(F.coalesce(valid, F.lit(False)), F.lit("v")).otherwise(F.lit("m")).alias(f"_c{i}"))
    aggs, rows = [], []
    for i, name in enumerate(rules):
        k = F.col(f"_c{i}")
        aggs += [F.count_if(k == tag).alias(f"{tag}{i}") for tag in "nemv"]
        rows.append(F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                             F.col(f"e{i}").alias("empties"), F.col(f"m{i}").alias("malformed"),
                             F.col(f"v{i}").alias("valid")))
    return raw.select(*classes).agg(*aggs).select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- models

def _model_base(spark: SparkSession, name: str) -> str:
    return run_dir(spark, name)


def _product_table(spark: SparkSession, folder: str) -> DataFrame:
    return product_units_revenue(spark, folder).filter(F.col("product_id").isNotNull())


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded exact hold-out of a fifth of the distinct product ids."""
    products = _raw(spark, folder).filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    return ml.split(products, "product_id").select("product_id", "h", "split")


def _train_units(spark: SparkSession, folder: str, base: str) -> DataFrame:
    return models.train(spark, _product_table(spark, folder), "product_id", "units", "revenue",
                 f"{base}/model", f"{base}/run")


def train_units_revenue_model(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue on units per product: coefficients and held-out R²."""
    return _train_units(spark, folder, _model_base(spark, "units_model"))


def holdout_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out R² of the units-to-revenue model on the test products of
    train_test_split (every distinct product id) that have a numeric revenue, with
    predictions from the saved model."""
    base = _model_base(spark, "holdout_r2")
    _train_units(spark, folder, base).collect()
    model = ml.load_model(spark, f"{base}/model")
    test_ids = train_test_split(spark, folder).filter(F.col("split") == "test").select("product_id")
    labels = (_product_table(spark, folder).filter(F.col("revenue").isNotNull() & ~F.isnan("revenue"))
              .select("product_id", F.col("units").cast("double").alias("units"), "revenue"))
    scored = ml.predict(labels.join(test_ids, "product_id", "left_semi"), model)
    return ml.r2_score(scored, "revenue")


def _scored_products(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Every product with its prediction. The sales lines are priced once; training and scoring
    read the stored product table, and the result is stored too."""
    base = _model_base(spark, name)
    write_parquet(_product_table(spark, folder), f"{base}/products")
    products = read_parquet(spark, f"{base}/products")
    models.train(spark, products, "product_id", "units", "revenue", f"{base}/model", f"{base}/run")
    model = ml.load_model(spark, f"{base}/model")
    scored = ml.predict(products.select("product_id", F.col("units").cast("double").alias("units"), "revenue"), model)
    write_parquet(scored.withColumn("units", F.col("units").cast("bigint")), f"{base}/scored")
    return read_parquet(spark, f"{base}/scored")


def model_save_load_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every product scored by the units-to-revenue model after a save and load."""
    return _scored_products(spark, folder, "model_scoring")


def product_revenue_predictions(spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Products ranked by revenue shortfall against the model's prediction. The ranks are taken
    from stored values, range by range, so each is given once however many ranges there are."""
    scored = _scored_products(spark, folder, "shortfalls").withColumn("residual", F.col("revenue") - F.col("prediction"))
    scored = scored.filter(F.col("residual").isNotNull() & ~F.isnan("residual"))
    # Revenue is a double sum whose last bits depend on row order, so products with
    # equal revenue could swap places; ranking on the residual rounded to 6 places
    # makes such ties fall to product_id.
    scored = scored.withColumn("_rank_key", F.round("residual", 6))
    return global_row_number(scored, "_rank_key", [F.col("_rank_key"), F.col("product_id")], "shortfall_rank",
                             rows_per_bucket).drop("_rank_key")


def monthly_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The units-to-revenue model of every landing month, trained on the earlier months and
    measured on that month. An example is a product in a month."""
    examples = (_priced(spark, folder).filter(F.col("product_id").isNotNull())
                .groupBy(F.trunc(parse.calendar_day("ingested_at"), "month").alias("month"), "product_id")
                .agg(F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue")))
    return monthly_backtest(spark, examples, "month", "units", "revenue", run_dir(spark, "monthly_backtest"))


def compare_revenue_models(spark: SparkSession, folder: str) -> DataFrame:
    """One-feature models of product revenue, compared by cross-validation. A fold holds the
    products whose id ends in the same character."""
    # Summed per day first: distinct days are then counted without a list of days per product.
    daily = (_priced(spark, folder).filter(F.col("product_id").isNotNull()).transform(S.sale_date)
             .groupBy("product_id", "sale_date")
             .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"), F.sum("unit_price").alias("_price"),
                  F.count("unit_price").alias("_prices"), F.sum("total_amount").alias("revenue")))
    products = daily.groupBy("product_id").agg(
        F.sum("units").alias("units"), F.sum("lines").alias("lines"),
        F.try_divide(F.sum("_price"), F.sum("_prices")).alias("mean_price"), F.count("sale_date").alias("sale_days"),
        F.sum("revenue").alias("revenue"))
    return compare_models(spark, products, ["units", "lines", "mean_price", "sale_days"], "revenue",
                          F.substring("product_id", -1, 1), run_dir(spark, "model_comparison"))


def _category_model(spark: SparkSession, folder: str, base: str) -> DataFrame:
    revenue = etl.sales_etl(spark, f"{folder.rstrip('/')}/raw_sales.parquet", f"{base}/category_revenue",
                            fmt="parquet", preview_rows=0)
    return models.train(spark, revenue, "category", "revenue", "revenue", f"{base}/model", f"{base}/run")


def train_category_revenue_model(spark: SparkSession, folder: str) -> DataFrame:
    """The one-feature model on the category revenue table, with held-out R²."""
    return _category_model(spark, folder, _model_base(spark, "category_model"))


def train_category_revenue_model_at(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """As train_category_revenue_model, saving the model under `base`/model."""
    summary = _category_model(spark, folder, base)
    summary.collect()
    return summary


def batch_predict_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every scoring request scored with the saved category-revenue model."""
    base = _model_base(spark, "batch_predict")
    _category_model(spark, folder, base).collect()
    return models.score_requests(spark, read_table(spark, folder, "score_requests"), f"{base}/model", f"{base}/predictions")


# ---------------------------------------------------------------- requests

def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


def approx_distinct_clients_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct callers per day. There are few (day, caller) pairs, so the count is
    exact: the pairs are de-duplicated map-side and once more after the shuffle.
    A sketch would misread small days by one caller, beyond a 5% error."""
    return (_requests(spark, folder).withColumn("day", F.to_date("received_at")).groupBy("day")
            .agg(F.count_distinct("client_id").alias("clients"), F.count(F.lit(1)).alias("requests")))


# ---------------------------------------------------------------- sketches over sales

def approx_distinct_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product ids per category from a HyperLogLog++ sketch with 1%
    relative standard error (16k registers per category and task), capped by the
    number of ids seen."""
    return (_raw(spark, folder).groupBy("category")
            .agg(F.approx_count_distinct("product_id", 0.01).alias("_p"), F.count("product_id").alias("_n"))
            .select("category", F.least("_p", "_n").cast("bigint").alias("products")))


def approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th-percentile unit price per category from a quantile sketch
    (rank error at most n/10000); every value is an actual price."""
    price = parse.parse_number(F.col("unit_price"), allow_special=False)
    q = (_raw(spark, folder).select("category", price.alias("p")).filter(F.col("p").isNotNull())
         .groupBy("category").agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx("p", [0.5, 0.95], 10000).alias("_q")))
    return q.select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def frequent_products(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Products holding at least `support` of all landed lines. Counts are exact
    (partial aggregation before the shuffle); the total is a scalar subquery that
    counts rows without reading any column."""
    raw = _raw(spark, folder)
    total = raw.agg(F.count(F.lit(1))).scalar()
    counts = (raw.filter(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("lines")).withColumn("_n", total))
    return (counts.filter(F.col("lines") >= F.lit(support) * F.col("_n"))
                  .select("product_id", "lines", (F.col("lines") / F.col("_n")).alias("share")))


# ---------------------------------------------------------------- landed CSV files

def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def landing_csv_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category read from the landed CSV files themselves."""
    base = run_dir(spark, "landing_etl")
    return etl.landing_etl(spark, _landing(spark, folder), f"{base}/category_revenue", f"{base}/quarantine")


def landing_to_scoring_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole data flow from landed CSV files to scored requests, with a row per stage."""
    return refresh(spark, _landing(spark, folder), _requests(spark, folder), run_dir(spark, "refresh"))


# ---------------------------------------------------------------- dashboard and incremental loads

def dashboard_revenue_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Chart series from the written category revenue table, loaded once."""
    base = run_dir(spark, "dashboard")
    etl.sales_etl(spark, f"{folder.rstrip('/')}/raw_sales.parquet", f"{base}/category_revenue",
                  fmt="parquet", preview_rows=0)
    return revenue_chart(spark, f"{base}/category_revenue")


def incremental_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.incremental_category_revenue(spark, _raw(spark, folder), run_dir(spark, "incremental_revenue"))


def daily_revenue_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.daily_revenue_upsert(spark, _raw(spark, folder), run_dir(spark, "daily_upsert"))


# ---------------------------------------------------------------- further reports

def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category that quarantined lines would add with their corrected quantities."""
    return S.replay_quarantine(_raw(spark, folder), read_table(spark, folder, "quantity_fixes"))


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a category's revenue departs sharply from its previous four weeks."""
    return daily_anomalies(_priced(spark, folder))


def dashboard_any_table(spark: SparkSession, folder: str) -> DataFrame:
    """Charts of three saved tables: category revenue, daily revenue (CSV) and the landed
    lines (CSV), which have no revenue column and so only a preview."""
    base = run_dir(spark, "dashboard_any_table")
    etl.sales_etl(spark, f"{folder.rstrip('/')}/raw_sales.parquet", f"{base}/category_revenue",
                  fmt="parquet", preview_rows=0)
    write_csv(revenue_by_category_day(spark, folder), f"{base}/daily_revenue")
    write_csv(_raw(spark, folder), f"{base}/raw_sales")
    formats = {"category_revenue": "parquet", "daily_revenue": "csv", "raw_sales": "csv"}
    charts = [any_table_chart(spark, f"{base}/{name}", fmt).select(F.lit(name).alias("source"), "category", "value")
              for name, fmt in formats.items()]
    return charts[0].unionByName(charts[1]).unionByName(charts[2])


def normalized_category(c):
    """Category spelling folded for grouping: trimmed of space, tab, CR and LF at
    both ends and lower-cased (a no-break space is kept)."""
    return F.lower(F.regexp_replace(c, "^[ \t\r\n]+|[ \t\r\n]+$", ""))


def revenue_by_normalized_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category after folding spelling variants (case and surrounding
    white space), with how many written spellings and kept lines each holds.
    NULL categories stay their own group."""
    p = _priced(spark, folder).withColumn("normalized", normalized_category(F.col("category")))
    return p.groupBy("normalized").agg(
        F.sum("total_amount").alias("revenue"),
        F.count_distinct("category").alias("spellings"),
        F.count(F.lit(1)).alias("lines"))


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and kept lines per sale month (first day of the month; NULL when the
    sale day does not parse) and category as written."""
    p = _priced(spark, folder).transform(S.sale_date).withColumn("month", F.trunc("sale_date", "month"))
    return p.groupBy("month", "category").agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def backlog_age_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Pending items per route with how long they have waited at RUN_TIME, in days:
    oldest creation time, mean and maximum age."""
    age = F.expr(f"timestampdiff(SECOND, created_at, TIMESTAMP_NTZ '{RUN_TIME:%Y-%m-%d %H:%M:%S}')") / 86400.0
    return (WL.pending(_backlog(spark, folder), _ledger(spark, folder)).transform(WL.with_route)
            .groupBy("route").agg(F.count(F.lit(1)).alias("pending"), F.min("created_at").alias("oldest_created"),
                                  F.avg(age).alias("mean_age_days"), F.max(age).alias("max_age_days")))


def price_outliers_by_product(spark: SparkSession, folder: str, fence: float = 1.5) -> DataFrame:
    """Lines whose unit price lies outside their product's usual range: below
    q1 - fence x IQR or above q3 + fence x IQR of the product's parsed prices, with
    the quartiles from a per-product quantile sketch (aggregated map-side, so the
    hot product costs one sketch per task). Every product is judged, however few its
    prices, and a hot product's lines meet its range in many tasks."""
    raw = _raw(spark, folder).select("src_file", "src_line", "product_id", "unit_price",
                                     parse.parse_number(F.col("unit_price"), allow_special=False).alias("price"))
    priced = raw.filter(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    out = f"{run_dir(spark, 'price_outliers')}/ranges"
    write_parquet(priced.groupBy("product_id")
                  .agg(F.percentile_approx("price", [0.25, 0.75], 1000).alias("_q"), F.count(F.lit(1)).alias("_lines"))
                  .select("product_id", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"), "_lines"), out)
    iqr = F.col("q3") - F.col("q1")
    return (join_per_key(priced, read_parquet(spark, out), "product_id", "_lines", ["src_file", "src_line"])
            .filter((F.col("price") < F.col("q1") - fence * iqr) | (F.col("price") > F.col("q3") + fence * iqr))
            .select("src_file", "src_line", "product_id", "unit_price", "q1", "q3"))


# ---------------------------------------------------------------- forecasts

def _landing_days(spark: SparkSession, folder: str) -> tuple[dt.date | None, dt.date | None]:
    """First and last calendar day on which lines landed."""
    day = parse.calendar_day("ingested_at")
    return tuple(_raw(spark, folder).agg(F.min(day), F.max(day)).first())


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's units in the coming week, forecast from its own weekly history."""
    lines = S.clean_lines(_raw(spark, folder), keep=["ingested_at"]).transform(S.landing_day)
    return demand_forecast(lines, _landing_days(spark, folder)[1])


def expected_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """What recent sale months will bring per category once their late lines have landed."""
    base = run_dir(spark, "expected_revenue")
    write_parquet(S.clean_lines(_raw(spark, folder), keep=["ingested_at"]), f"{base}/lines")
    lines = S.fill_category(read_parquet(spark, f"{base}/lines")).transform(S.landing_day)
    write_parquet(landed_by_delay(lines, *_landing_days(spark, folder)), f"{base}/landed")
    return expected_totals(read_parquet(spark, f"{base}/landed"))


# ---------------------------------------------------------------- streams over stored tables

def _table_files(folder: str, name: str) -> str:
    """A stored table as the source of a stream. Written as a pattern because a stream
    takes a single file only that way."""
    return f"{folder.rstrip('/')}/{name}.{{parquet}}"


def streaming_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category, kept current while the files of raw_sales are read as a stream."""
    base = run_dir(spark, "stream_category")
    streams.category_revenue_stream(spark, _table_files(folder, "raw_sales"), _raw(spark, folder).schema,
                                    f"{base}/checkpoint", f"{base}/table")
    return streams.read_published(spark, f"{base}/table")


def streaming_daily_revenue_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per category from a stream that delivers some lines repeatedly or late."""
    base = run_dir(spark, "stream_daily")
    streams.daily_revenue_dedup_stream(spark, _table_files(folder, "raw_sales"), _raw(spark, folder).schema,
                                       f"{base}/checkpoint", f"{base}/table")
    return streams.daily_revenue(spark, f"{base}/table")


def streaming_request_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring requests read as a stream and scored with the saved category-revenue model."""
    base = run_dir(spark, "stream_scoring")
    train_category_revenue_model_at(spark, folder, f"{base}/model_run")
    streams.request_scoring_stream(spark, _table_files(folder, "score_requests"), _requests(spark, folder).schema,
                                   f"{base}/model_run/model", f"{base}/checkpoint", f"{base}/scored")
    return read_parquet(spark, f"{base}/scored")
