"""Reports over a folder of corpus tables (documents, pages, embeddings, labels).

Each function takes (spark, folder), applies one operator to its whole table with
production parameters, and derives the report's columns from the operator's output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, collocations, filter_audit, html_text, licenses, packing, personal_data, quality, simhash,
               token_counts, toxicity, url_filter, vector_search)

# Longest text, in tokens, that a training sequence takes without a cut.
TOKEN_LIMIT = 2048

# Id that ends a document in a packed sequence, and the length of a sequence.
END_ID = 2
SEQUENCE_TOKENS = 1024

# Least score of a text that counts as toxic.
TOXIC_SCORE = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return (quality.quality_rules(_table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.license_scan(_table(spark, folder, "documents").select("doc_id", "text"))


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to."""
    vocabulary = vocabulary_path("byte_bpe_50k.json")
    tokens = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    digests = tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                            F.sha2(ids, 256).alias("ids_sha256"), "token_ids")
    return (bpe.decode(digests, vocabulary)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the sequence limit."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"),
                                       vocabulary_path("word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in the packed training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"),
                                  END_ID, SEQUENCE_TOKENS)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def _held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The model fitted on the labelled documents that aren't held out."""
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    return toxicity.train(_table(spark, folder, "documents").select("doc_id", "text"), labels.filter(~_held_out()))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, also of those held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scores = toxicity.toxicity_scores(docs, toxicity_model(spark, folder))
    return scores.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = html_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five greatest inner products of every fiftieth vector with all others."""
    return vector_search.exact_top_k(_table(spark, folder, "embeddings").select("vec_id", "embedding"),
                                     F.col("vec_id") % 50 == 0, k=5)


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL filter for every page."""
    return (url_filter.filter_urls(_table(spark, folder, "pages").select("page_id", "url"))
            .select("page_id", "host", "path", "rule", "verdict"))


def filter_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of every step of all orders of five filters, per source."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return filter_audit.audit_filters(docs, _table(spark, folder, "labels"))


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations.collocations(_table(spark, folder, "documents").select("text", "lang"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what the patterns find, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.personal_data(docs, personal_data.learn(docs))
    base = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
