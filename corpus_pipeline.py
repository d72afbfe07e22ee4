"""Corpus preparation in stages: toxic texts go, then texts that fail the quality rules, then
all but one of each group of near duplicates; what is left is packed into sequences.

Each stage is a function of (spark, docs, folder). Its result is written as Parquet to the
shared folder and read again as the next stage's docs, so a lost executor never costs more
than one stage. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.config import run_dir
from saleslake.llm import queries, quality, simhash, toxicity
from saleslake.llm.packing import pack_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    scored = toxicity.toxicity_scores(docs, queries.toxicity_model(spark, folder), score="_toxicity")
    return scored.filter(F.col("_toxicity") < queries.TOXIC_SCORE).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality.quality_rules(docs.select(F.struct(*docs.columns).alias("_doc"), "text"))
    return judged.filter("kept").select("_doc.*")


def keep_one_of_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; one without an id only if
    its group has no other. Rows are told apart by a stored number, so different texts that share
    an id all stay."""
    path = f"{run_dir(spark, 'groups')}/rows"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = (rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
                .groupBy("component_id").agg(first).select("first._row"))
    return rows.join(kept, "_row").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return pack_documents(docs, queries.vocabulary_path("byte_bpe_50k.json"), queries.END_ID, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_group),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in `folder`."""
    base = run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
