"""Streaming jobs over files that arrive between runs."""

from pyspark.sql import functions as F

from saleslake import queries as Q
from saleslake.plans.state import BatchTable
from saleslake.sources.files import read_table
from saleslake.streaming import jobs

from .compare import diff_rows


def test_category_revenue_resumes_without_recounting(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    raw = read_table(spark, folder, "raw_sales")
    days = [r[0] for r in raw.select(F.to_date("ingested_at").alias("d")).distinct().orderBy("d").collect()]
    inbox, ckpt, table = f"{scratch}/inbox", f"{scratch}/ckpt", f"{scratch}/table"
    raw.filter(F.to_date("ingested_at") == days[0]).write.mode("append").parquet(inbox)
    jobs.category_revenue_stream(spark, inbox, raw.schema, ckpt, table)
    raw.filter(F.to_date("ingested_at") != days[0]).write.mode("append").parquet(inbox)
    jobs.category_revenue_stream(spark, inbox, raw.schema, ckpt, table)
    jobs.category_revenue_stream(spark, inbox, raw.schema, ckpt, table)
    got = [tuple(r) for r in jobs.read_published(spark, table).collect()]
    assert diff_rows(got, [tuple(r) for r in Q.sales_etl(spark, folder).collect()]) == []


def test_request_scoring_writes_each_request_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    Q.train_category_revenue_model_at(spark, folder, f"{scratch}/run")
    req = read_table(spark, folder, "score_requests")
    inbox = f"{scratch}/inbox"
    req.filter(F.col("request_id") % 2 == 0).write.mode("append").parquet(inbox)
    jobs.request_scoring_stream(spark, inbox, req.schema, f"{scratch}/run/model", f"{scratch}/ckpt", f"{scratch}/out")
    req.filter(F.col("request_id") % 2 == 1).write.mode("append").parquet(inbox)
    jobs.request_scoring_stream(spark, inbox, req.schema, f"{scratch}/run/model", f"{scratch}/ckpt", f"{scratch}/out")
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == req.count() == out.select("request_id").distinct().count()


def test_landing_files_stream_reads_each_file_once(spark, scratch):
    header = "date,product_id,product_name,category,quantity,unit_price,total_amount"
    rows = [("inbox/2026-01-01/a.csv", 0, header), ("inbox/2026-01-01/a.csv", 1, '"d","p","n","c","1","2","2"'),
            ("inbox/2026-01-02/b.csv", 0, header.upper()), ("inbox/2026-01-02/b.csv", 1, '"d","x\ny","n","c","1","2","2"\r'),
            ("inbox/2026-01-02/b.csv", 2, "")]
    df = spark.createDataFrame(rows, "src_file string, line_no long, line string")
    watch = f"{scratch}/watch"
    for f in ("inbox/2026-01-01/a.csv", "inbox/2026-01-02/b.csv"):
        (df.filter(F.col("src_file") == f).orderBy("line_no").coalesce(1).select("line", "src_file")
         .write.mode("append").partitionBy("src_file").text(watch))
        jobs.landing_files_stream(spark, watch, f"{scratch}/ckpt", f"{scratch}/records")
    got = sorted((r.src_file, r.line_no, r.product_id) for r in spark.read.parquet(f"{scratch}/records").collect())
    assert got == [("inbox/2026-01-01/a.csv", 1, "p"), ("inbox/2026-01-02/b.csv", 1, "x\ny")]


def test_daily_revenue_counts_late_and_repeated_lines_once(spark, scratch):
    line = lambda n, day: ("f", n, day, f"{day}", "P1", "n", "c", "1", "2.0", "2.0")
    schema = ("src_file string, src_line long, landed string, date string, product_id string, product_name string, "
              "category string, quantity string, unit_price string, total_amount string")
    inbox = f"{scratch}/inbox"
    arrivals = [[line(1, "2026-03-20"), line(2, "2026-03-20")], [line(3, "2026-03-01"), line(1, "2026-03-20")],
                [line(4, "2026-01-05"), line(3, "2026-03-01")]]
    for rows in arrivals:
        batch = spark.createDataFrame(rows, schema).withColumn("ingested_at", F.col("landed").cast("timestamp_ntz")).drop("landed")
        batch.write.mode("append").parquet(inbox)
        jobs.daily_revenue_dedup_stream(spark, inbox, batch.schema, f"{scratch}/ckpt", f"{scratch}/table", files_per_batch=1)
    got = {str(r.sale_date): (r.revenue, r.lines) for r in jobs.daily_revenue(spark, f"{scratch}/table").collect()}
    assert got == {"2026-03-20": (4.0, 2), "2026-03-01": (2.0, 1), "2026-01-05": (2.0, 1)}
    # A batch that is delivered again after a stop replaces its own part.
    count = jobs._count_new_lines(f"{scratch}/again", 240)
    for number in (0, 1, 1, 2, 2):
        rows = spark.createDataFrame(arrivals[number], schema).withColumn("ingested_at", F.col("landed").cast("timestamp_ntz"))
        count(rows, number)
    assert {str(r.sale_date): (r.revenue, r.lines) for r in jobs.daily_revenue(spark, f"{scratch}/again").collect()} == got
    # Of the lines seen before, only those of the batch's landing days are read.
    parts = BatchTable(spark, f"{scratch}/table/seen", jobs.SEEN_SCHEMA).read().filter(F.col("landing_day") == "2026-01-05")
    assert len(parts.inputFiles()) > 1 and parts.count() == 1
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(landing_day" in plan
