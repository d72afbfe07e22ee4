"""File sources and sinks.

Readers never infer a schema unless asked; writers replace their target folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV dialect of the shop's files: a header line, every field double-quoted with
# inner quotes doubled, NULL as an empty unquoted field, white space kept, and line
# feeds allowed inside quoted fields.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The reader reports a quoted empty field as this marker (an unquoted one is NULL);
# read_csv turns it back into empty text.
_EMPTY_MARK = "\u0000empty\u0000"

# Records of one written CSV file. Line feeds inside fields keep a file from being split, so
# this bounds what a single task reads.
CSV_FILE_RECORDS = 250_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` kept under `folder` (as `<folder>/<name>.parquet`)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, infer: bool = False, multiline: bool = False,
             schema: StructType | None = None) -> DataFrame:
    """Headed CSV in the shop's dialect. Without `infer` every column is text.
    Files in a folder must share their header (checked, not assumed). `multiline`
    allows line feeds inside quoted fields but stops a file from being split
    across tasks."""
    reader = (spark.read.options(**CSV_READ_OPTIONS)
              .option("emptyValue", _EMPTY_MARK)
              .option("multiLine", str(multiline).lower())
              .option("enforceSchema", "false"))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(*[
        (F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`"))
         if f.dataType.typeName() == "string" else F.col(f"`{f.name}`")).alias(f.name)
        for f in df.schema.fields])


def csv_record(df: DataFrame) -> F.Column:
    """One CSV record per row: every value quoted with inner quotes doubled, NULL
    as an empty unquoted field. Values are cast to text first."""
    def field(name: str) -> F.Column:
        c = F.col(f"`{name}`").cast("string")
        return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.concat_ws(",", *[field(n) for n in df.columns])


def load_table(spark: SparkSession, path: str, format: str | None = None, cache: bool = False) -> DataFrame:
    """Parquet when the path ends in .parquet or format='parquet', else CSV with
    inferred types. With `cache` the frame is persisted for reuse."""
    fmt = format or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    df = read_parquet(spark, path) if fmt == "parquet" else read_csv(spark, path, infer=True, multiline=True)
    return df.persist() if cache else df


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing the target folder."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, file_records: int = CSV_FILE_RECORDS) -> None:
    """Write headed CSV in the shop's dialect, replacing the target folder. Each
    output file starts with the header and holds up to `file_records` records; an
    empty table gives one file of just the header. Non-text columns are written as text (timestamps as ISO date and time
    with microseconds, see with_text_columns)."""
    text = with_text_columns(df)
    header = F.lit(",".join('"' + n.replace('"', '""') + '"' for n in text.columns))
    # The id's low 33 bits count the rows of a partition, whose next file starts every `file_records` rows.
    first_of_file = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % file_records == 0
    record = csv_record(text)
    lines = text.select(F.when(first_of_file, F.concat_ws("\n", header, record)).otherwise(record).alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", file_records).text(path)
    spark = df.sparkSession
    if spark.read.text(path).isEmpty():
        spark.range(1).select(header.alias("value")).write.mode("overwrite").text(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON records, one per line, replacing the target and creating folders.
    NULL fields are written explicitly."""
    (df.write.mode("overwrite")
       .option("ignoreNullFields", "false")
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
       .json(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_json_records(spark: SparkSession, path: str, schema: StructType, missing_ok: bool = True,
                      on_corrupt: str = "fail") -> DataFrame:
    """JSON records with a declared schema. A missing path gives no rows when
    `missing_ok`; a corrupt record fails the read ('fail') or is dropped ('skip')."""
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(path)
    mode = {"fail": "FAILFAST", "skip": "DROPMALFORMED"}[on_corrupt]
    return (spark.read.schema(schema)
            .option("mode", mode)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(path))


def read_json_array(spark: SparkSession, path: str, schema: StructType, order_col: str = "seq",
                    missing_ok: bool = True, on_corrupt: str = "fail") -> DataFrame:
    """Files that each hold one JSON array of records, read with their order kept:
    `order_col` is the 1-based place of a record in its file. A missing path gives
    no rows when `missing_ok`; a corrupt file fails the read ('fail') or gives no
    rows ('skip'). An array file cannot be split, so each file is one task."""
    from pyspark.sql.types import ArrayType
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], StructType([*schema.fields]).add(order_col, "long"))
        raise FileNotFoundError(path)
    mode = {"fail": "FAILFAST", "skip": "PERMISSIVE"}[on_corrupt]
    files = spark.read.text(path, wholetext=True)
    parsed = files.select(F.from_json("value", ArrayType(schema), {"mode": mode}).alias("_records"))
    return (parsed.select(F.posexplode("_records").alias("_pos", "_rec"))
                  .select("_rec.*", (F.col("_pos") + 1).cast("long").alias(order_col)))


def _iso_text(time: F.Column) -> F.Column:
    """ISO date and time with microseconds, taken from the value's own text so that a
    local time is never moved by the session's time zone."""
    text = time.cast("string")
    fraction = F.when(F.contains(text, F.lit(".")), F.substring_index(text, ".", -1)).otherwise("")
    return F.concat(F.replace(F.substring_index(text, ".", 1), F.lit(" "), F.lit("T")), F.lit("."),
                    F.rpad(fraction, 6, "0"))


def with_text_columns(df: DataFrame) -> DataFrame:
    """Every column cast to text; timestamps as ISO date and time with microseconds."""
    return df.select(*[
        (_iso_text(F.col(f"`{f.name}`")) if f.dataType.typeName() in ("timestamp_ntz", "timestamp")
         else F.col(f"`{f.name}`").cast("string")).alias(f.name)
        for f in df.schema.fields])
