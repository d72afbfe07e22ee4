"""A table saved as one JSON array of records whose order counts.

The array is a folder of text parts. Put together in name order they are one JSON array with a
record on each line, so that many tasks can write it and read it:

    [
     {"item_id":"1", ...}
    ,{"item_id":"2", ...}
    ]
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_BROKEN = "_broken"


class CorruptArray(ValueError):
    """A saved array that is cut off or holds something else than its records."""


def write_array(df: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Write `df` in the order `order_by` to a new folder. NULL fields are written too. Columns
    whose names start with an underscore serve the order alone and are no part of the records."""
    record = F.to_json(F.struct(*[c for c in df.columns if not c.startswith("_")]), {"ignoreNullFields": "false", **_TIMES})
    # The first range of a sorted table is empty only if the table is, so its first row is row 0.
    mark = F.when(F.monotonically_increasing_id() == 0, F.lit(" ")).otherwise(F.lit(","))
    records = df.orderBy(*order_by).select(F.concat(mark, record).alias("value"))
    start, end = (df.sparkSession.range(0, 1, 1, 1).select(F.lit(bracket).alias("value")) for bracket in "[]")
    # One file per task: a file cut at a number of records would not change the order, but the names.
    start.union(records).union(end).write.option("maxRecordsPerFile", 0).text(path)


def read_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records of a saved array, with `_place` to sort them in the array's order.

    All lines are checked first, in one pass: an array without its beginning or its end, or with a
    line that is no record of `schema`, raises CorruptArray."""
    place = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line"))
    parsed = F.from_json(F.substr("value", F.lit(2)), StructType([*schema.fields, StructField(_BROKEN, StringType())]),
                         {"columnNameOfCorruptRecord": _BROKEN, **_TIMES})
    lines = spark.read.text(path).select("value", place.alias("_place")).select("*", parsed.alias("_record"))
    bracket = F.col("value").isin("[", "]")
    state = lines.agg(
        F.min_by("value", "_place").alias("first"), F.max_by("value", "_place").alias("last"),
        F.count_if(bracket).alias("brackets"), F.count_if(~bracket).alias("records"),
        F.count_if(~bracket & F.col("value").startswith(" ")).alias("unmarked"),
        F.count_if(~bracket & (F.col(f"_record.{_BROKEN}").isNotNull() | ~F.col("value").rlike("^[ ,]"))).alias("broken")).first()
    if (state["first"], state["last"], state["brackets"]) != ("[", "]", 2) or state["broken"] \
            or state["unmarked"] != min(state["records"], 1):
        raise CorruptArray(f"not a whole JSON array of records: {path}")
    return lines.filter(~bracket).select("_record.*", "_place").drop(_BROKEN)
