"""The product master: one row per real product, however its id is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse
from ..operators.sales import by_line
from ..sources.files import read_parquet, write_parquet

ID_DIGITS = 5


def product_key(product_id: Column) -> Column:
    """The id without outer white space and hyphens, in upper case. Where that is P and a number,
    the number gets ID_DIGITS digits, or more if it needs them. NULL when nothing is left."""
    text = F.nullif(F.replace(F.upper(parse.trimmed_text(product_id)), F.lit("-"), F.lit("")), F.lit(""))
    number = F.regexp_extract(text, r"^P0*([0-9]+)\z", 1)
    return F.when(number == "", text).otherwise(
        F.concat(F.lit("P"), F.lpad(number, F.greatest(F.length(number), F.lit(ID_DIGITS)), F.lit("0"))))


def landed_texts(lines: DataFrame) -> DataFrame:
    """How often each product_id, product_name and category landed together, as written: these,
    lines, first and last sale day. Every landed line counts once."""
    once = (lines.select("src_file", "src_line", parse.parse_day("date").alias("_day"), "product_id", "product_name", "category")
            .transform(by_line).dropDuplicates(["src_file", "src_line"]))
    return once.groupBy("product_id", "product_name", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.min("_day").alias("first_sale"), F.max("_day").alias("last_sale"))


def spellings(texts: DataFrame) -> DataFrame:
    """`texts` with their product_key, trimmed name, and trimmed and lower-cased category. Those
    without a key are left out. Pass a stored table, so that each text is cleaned once and not
    for every line."""
    return (texts.withColumns({"product_key": product_key(F.col("product_id")),
                               "product_name": parse.trimmed_text("product_name"),
                               "category": F.lower(parse.trimmed_text("category"))})
            .filter("product_key IS NOT NULL"))


def prevailing(counted: DataFrame) -> DataFrame:
    """One row per product_key from its spellings: the most frequent name and category (of equally
    frequent ones the smallest), the number of written ids, all lines, first and last sale day.

    Ids, names and categories are counted as values of one column, so a product with very many
    spellings is spread by value and reaches its key's row as a few partial results."""
    kinds = ("product_id", "product_name", "category")
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in kinds)))
    values = (counted.select("product_key", "lines", "first_sale", "last_sale", each.alias("_each"))
              .groupBy("product_key", "_each.kind", "_each.value")
              .agg(F.sum("lines").alias("lines"), F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale")))
    is_id = F.col("kind") == "product_id"

    def usual(kind: str) -> Column:
        counts = (F.col("kind") == kind) & F.col("value").isNotNull()
        return F.min(F.when(counts, F.struct((-F.col("lines")).alias("less"), "value")))["value"].alias(kind)

    return values.groupBy("product_key").agg(
        usual("product_name"), usual("category"), F.count_if(is_id).alias("written_ids"),
        F.sum(F.when(is_id, F.col("lines"))).alias("lines"), F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"))


def build_product_master(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Write the master (`root`/product_master) and the key of every written id
    (`root`/product_ids), each replacing the old table, and return the master."""
    write_parquet(landed_texts(lines), f"{root}/landed_texts")
    counted = spellings(read_parquet(spark, f"{root}/landed_texts"))
    write_parquet(counted.select("product_id", "product_key").distinct(), f"{root}/product_ids")
    write_parquet(prevailing(counted), f"{root}/product_master")
    return read_parquet(spark, f"{root}/product_master")
