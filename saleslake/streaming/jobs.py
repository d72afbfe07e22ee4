"""Streaming revenue, de-duplication, request scoring and landed-file pickup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from ..functions import parse
from ..operators import ml
from ..operators import sales as S
from ..operators.requests import parse_requests
from ..plans.state import BatchTable, VersionedTable
from ..sources.landing import file_text_records, parse_records

# Files read per micro-batch: a landed file holds a few thousand lines, so batches
# of this many files keep each micro-batch large enough to use the cluster.
FILES_PER_BATCH = 1000


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def _file_stream(spark: SparkSession, fmt: str, path: str, schema: StructType, files_per_batch: int | None):
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader, path


def _publish_table(root: str):
    """foreachBatch writer that commits each micro-batch's complete table as a new
    version; replaying a batch rewrites the same version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        VersionedTable(batch.sparkSession, root).commit_version(batch, batch_id + 1)
    return write


def category_revenue_stream(spark: SparkSession, source: str, schema: StructType, checkpoint: str, table: str,
                            files_per_batch: int | None = FILES_PER_BATCH, wait: bool = True) -> StreamingQuery:
    """Category revenue over sales lines arriving as Parquet files in `source`.
    After each micro-batch the whole updated table is committed under `table`."""
    reader, path = _file_stream(spark, "parquet", source, schema, files_per_batch)
    lines = reader.load(path)
    revenue = S.revenue_by(S.priced_lines(lines), "category")
    query = (revenue.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_publish_table(table))
             .trigger(availableNow=True).start())
    return _finish(query, wait)


SEEN_SCHEMA = StructType([
    StructField("src_file", StringType()),
    StructField("src_line", LongType()),
    StructField("sale_date", DateType()),
    StructField("category", StringType()),
    StructField("total_amount", DoubleType()),
    StructField("landing_day", DateType()),
])
DAILY_SCHEMA = StructType([
    StructField("sale_date", DateType()),
    StructField("category", StringType()),
    StructField("revenue", DoubleType()),
    StructField("lines", LongType()),
])


def _count_new_lines(root: str, late_days: int):
    """foreachBatch writer that adds the revenue of lines never seen before.

    Lines counted so far are kept by landing day. All deliveries of a line have one landing day,
    so a batch is compared only with lines of the days that it holds."""
    def write(batch: DataFrame, batch_id: int) -> None:
        seen = BatchTable(batch.sparkSession, f"{root}/seen", SEEN_SCHEMA)
        lines = batch.transform(S.sale_date).transform(S.landing_day)
        accepted = F.col("sale_date").isNull() | (F.datediff("landing_day", "sale_date") <= late_days)
        lines = S.priced_lines(lines.filter(accepted)).transform(S.by_line).dropDuplicates(["src_file", "src_line"])
        days = [row[0] for row in batch.select(parse.calendar_day("ingested_at")).distinct().collect()]
        known = seen.read(before=batch_id).filter(F.col("landing_day").isin(days)).select("src_file", "src_line")
        new = seen.write(lines.join(known, ["src_file", "src_line"], "left_anti"), batch_id, ["landing_day"])
        daily = new.groupBy("sale_date", "category").agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
        BatchTable(batch.sparkSession, f"{root}/daily", DAILY_SCHEMA).write(daily, batch_id)
    return write


def daily_revenue_dedup_stream(spark: SparkSession, source: str, schema: StructType, checkpoint: str, table: str,
                               late_days: int = 240,
                               files_per_batch: int | None = FILES_PER_BATCH, wait: bool = True) -> StreamingQuery:
    """Daily category revenue over arriving lines, each (src_file, src_line) counted once however
    often and in whatever order it arrives. The stream itself keeps no state: lines counted so far
    stand in a table by landing day, and old days are read again only when such lines arrive.
    Lines whose sale day is more than `late_days` before their landing day are not accepted;
    lines without a readable sale day are. Read the result with daily_revenue."""
    reader, path = _file_stream(spark, "parquet", source, schema, files_per_batch)
    query = (reader.load(path).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_count_new_lines(table, late_days))
             .trigger(availableNow=True).start())
    return _finish(query, wait)


def daily_revenue(spark: SparkSession, table: str) -> DataFrame:
    """Revenue and distinct lines per sale day and category that daily_revenue_dedup_stream has counted."""
    return (BatchTable(spark, f"{table}/daily", DAILY_SCHEMA).read().groupBy("sale_date", "category")
            .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")))


def request_scoring_stream(spark: SparkSession, source: str, schema: StructType, model_path: str, checkpoint: str,
                           sink: str, files_per_batch: int | None = FILES_PER_BATCH, wait: bool = True) -> StreamingQuery:
    """Score arriving requests with the saved model, loaded once when the query
    starts (a missing model fails before any input is read). Results go to a
    Parquet file sink, which writes each request exactly once across restarts."""
    model = ml.load_model(spark, model_path)
    reader, path = _file_stream(spark, "parquet", source, schema, files_per_batch)
    parsed = parse_requests(reader.load(path)).withColumn("revenue", F.col("revenue").cast("double"))
    ok = F.col("status") == "ok"
    scored = ml.predict(parsed, model).select(
        "request_id", F.when(ok, F.col("revenue")).alias("revenue"), F.when(ok, F.col("prediction")).alias("prediction"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"))
    query = (scored.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(sink))
    return _finish(query, wait)


def landing_files_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                         files_per_batch: int | None = FILES_PER_BATCH, wait: bool = True) -> StreamingQuery:
    """Pick up CSV files appearing under `source` and append their well-formed
    records, named by each file's own header, to a Parquet file sink. Files sit in
    folders `src_file=<landed path>`; the file source's log remembers which files
    were read, so a restart reads none twice."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .schema("value STRING, src_file STRING"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(source).withColumn("value", F.regexp_replace("value", "\n$", ""))
    records = parse_records(file_text_records(files, "src_file", "value"))
    query = (records.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(sink))
    return _finish(query, wait)


def read_published(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """The latest table committed by a streaming job's foreachBatch writer."""
    return VersionedTable(spark, table, schema).read()
