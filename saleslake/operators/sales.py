"""Cleaning, typing and pricing of landed sales lines, and their revenue sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse, pricing, sums

SALES_COLUMNS = ("date", "product_id", "product_name", "category", "quantity", "unit_price", "total_amount")
REQUIRED_COLUMNS = ("quantity", "unit_price", "category")

REASON_UNPARSEABLE = "unparseable_quantity"
REASON_NON_POSITIVE = "non_positive_quantity"


def require_columns(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Raise ValueError naming the missing columns, in the order given. Names are
    case-sensitive; extra columns pass."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {missing}")
    return df


def by_line(df: DataFrame) -> DataFrame:
    """`df` with all deliveries of a landed line in one partition. Grouping by line sorts whole
    rows; done on this, it sorts them only in the parts that the shuffle makes, and not also in
    file splits, which take far more memory than their size on disk."""
    return df.repartition("src_file", "src_line")


def cast_numeric(df: DataFrame, strict: bool = False) -> DataFrame:
    """Type `quantity` as INT and `unit_price` as DOUBLE in place.

    Unparseable values become NULL; with `strict` the job fails on the first one.
    """
    quantity = parse.parse_quantity(F.col("quantity"))
    price = parse.parse_price(F.col("unit_price"))
    if strict:
        quantity = F.when(quantity.isNull() & F.col("quantity").isNotNull(),
                          F.raise_error(F.concat(F.lit("bad quantity: "), F.col("quantity")))).otherwise(quantity)
        price = F.when(price.isNull() & F.col("unit_price").isNotNull(),
                       F.raise_error(F.concat(F.lit("bad unit_price: "), F.col("unit_price")))).otherwise(price)
        quantity, price = quantity.cast("int"), price.cast("double")
    return df.withColumns({"quantity": quantity, "unit_price": price})


def keep_positive(df: DataFrame, column: str = "quantity") -> DataFrame:
    """Keep rows whose value is > 0 (NULL is dropped)."""
    return df.filter(F.col(column) > 0)


def with_discount(df: DataFrame, threshold: int = pricing.DISCOUNT_THRESHOLD,
                  rate: float = pricing.DISCOUNT_RATE) -> DataFrame:
    """Add `discount`, an amount per unit."""
    return df.withColumn("discount", pricing.discount(F.col("quantity"), F.col("unit_price"), threshold, rate))


def with_net_amount(df: DataFrame) -> DataFrame:
    """Set `total_amount` to quantity x (unit_price - discount), replacing any
    incoming column of that name."""
    return df.withColumn("total_amount", pricing.net_amount(F.col("quantity"), F.col("unit_price"), F.col("discount")))


def with_log_revenue(df: DataFrame) -> DataFrame:
    """Add ln(1 + total_amount); NULL at or below -1."""
    return df.withColumn("log_revenue", pricing.log_revenue(F.col("total_amount")))


def priced_lines(df: DataFrame, strict: bool = False) -> DataFrame:
    """Landed text lines to priced lines: typed, kept when quantity > 0, with
    per-unit discount, net total_amount and log_revenue. Other columns pass."""
    return (df.transform(require_columns)
              .transform(cast_numeric, strict=strict)
              .transform(keep_positive)
              .transform(with_discount)
              .transform(with_net_amount)
              .transform(with_log_revenue))


def quarantined_lines(df: DataFrame) -> DataFrame:
    """Rows that priced_lines drops, with `reason`: the quantity is NULL or does not
    parse (unparseable_quantity) or is not above zero (non_positive_quantity)."""
    q = parse.parse_quantity(F.col("quantity"))
    return (df.withColumn("_q", q)
              .filter(F.col("_q").isNull() | (F.col("_q") <= 0))
              .withColumn("reason", F.when(F.col("_q").isNull(), F.lit(REASON_UNPARSEABLE))
                                     .otherwise(F.lit(REASON_NON_POSITIVE)))
              .drop("_q"))


def replay_quarantine(df: DataFrame, fixes: DataFrame) -> DataFrame:
    """Per category: quarantined lines, those that a corrected quantity recovers, and the
    revenue they would add.

    `fixes` has fix_id, src_file, src_line and quantity (text). The fix with the greatest
    fix_id of a line counts, even when it is NULL or unusable."""
    latest = fixes.groupBy("src_file", "src_line").agg(
        F.max(F.struct("fix_id", "quantity"))["quantity"].alias("_fixed"))
    repriced = (quarantined_lines(df).join(latest, ["src_file", "src_line"], "left")
                .withColumn("quantity", F.col("_fixed"))
                .transform(cast_numeric).transform(with_discount).transform(with_net_amount))
    recovered = F.col("quantity") > 0
    return repriced.groupBy("category").agg(
        F.count(F.lit(1)).alias("quarantined"), F.count_if(recovered).alias("recovered"),
        sums.sum_poisoned(F.when(recovered, F.col("total_amount"))).alias("added_revenue"))


def revenue_by(df: DataFrame, keys: str | Sequence[str] = "category", value: str = "total_amount",
               scale: int | None = None, alias: str = "revenue") -> DataFrame:
    """Sum of `value` per key. NULL keys form their own group; the sum is NULL when
    every term is NULL and NaN when one is. With `scale`, terms are rounded to that
    many places and summed as exact decimals (NaN and infinity count as NULL)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    total = sums.sum_poisoned(F.col(value)) if scale is None else sums.exact_decimal_sum(F.col(value), scale)
    return df.groupBy(*keys).agg(total.alias(alias))


def chart_series(df: DataFrame, key: str = "category", value: str = "revenue", alias: str = "value") -> DataFrame:
    """Bar-chart series: NULL keys dropped, NULL and NaN values skipped, 0.0 for a
    group with nothing left, ordered by key. Tables without `value` give no rows."""
    if value not in df.columns:
        return df.sparkSession.createDataFrame([], f"`{key}` string, `{alias}` double")
    return (df.filter(F.col(key).isNotNull())
              .groupBy(key)
              .agg(sums.sum_skipping_nan(F.col(value)).alias(alias))
              .orderBy(key))


def sale_date(df: DataFrame, column: str = "date", alias: str = "sale_date") -> DataFrame:
    return df.withColumn(alias, parse.parse_day(F.col(column)))


def landing_day(df: DataFrame, column: str = "ingested_at", alias: str = "landing_day") -> DataFrame:
    return df.withColumn(alias, parse.calendar_day(F.col(column)))


def clean_lines(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Priced lines, each (src_file, src_line) once, with a typed sale_date and cleaned
    keys: product_id trimmed and upper-cased, category trimmed and lower-cased, text that
    is then empty NULL. Columns named in `keep` pass unchanged."""
    return (priced_lines(df).transform(by_line).dropDuplicates(["src_file", "src_line"]).transform(sale_date)
            .withColumns({"product_id": F.upper(parse.trimmed_text("product_id")),
                          "category": F.lower(parse.trimmed_text("category"))})
            .select("src_file", "src_line", "sale_date", "product_id", "product_name", "category",
                    "quantity", "unit_price", "total_amount", *keep))


def fill_category(lines: DataFrame) -> DataFrame:
    """Fill a missing category with the product's most frequent one (ties: the smallest),
    and tell so in `category_filled`. Only lines without a category are joined; `lines`
    is read twice, so pass a stored table."""
    known = F.col("category").isNotNull()
    usual = (lines.filter(known & F.col("product_id").isNotNull()).groupBy("product_id", "category").count()
             .groupBy("product_id").agg(F.min(F.struct(-F.col("count"), "category"))["category"].alias("_usual")))
    filled = (lines.filter(~known).join(usual, "product_id", "left")
              .withColumns({"category": F.col("_usual"), "category_filled": F.col("_usual").isNotNull()}))
    return lines.filter(known).withColumn("category_filled", F.lit(False)).unionByName(filled.drop("_usual"))
