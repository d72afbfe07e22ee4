"""Job state kept as files, committed atomically so that a rerun after a stop
neither loses nor repeats work.

Data is written first; a small marker file under `_commits/` then records the
commit. Readers see only committed data, so a crash between the two steps leaves
nothing visible and the next run writes the same step again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.files import path_exists
from ..sources.jsonarray import read_array, write_array


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _committed(spark: SparkSession, root: str) -> list[int]:
    fs, path, jvm = _fs(spark, f"{root}/_commits")
    if not fs.exists(path):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(path) if s.getPath().getName().isdigit())


def _mark(spark: SparkSession, root: str, n: int) -> None:
    fs, path, jvm = _fs(spark, f"{root}/_commits/{n:010d}")
    fs.create(path, True).close()


class VersionedTable:
    """A table replaced as a whole on each commit; readers see the latest commit."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def version(self) -> int:
        done = _committed(self.spark, self.root)
        return done[-1] if done else 0

    def read(self) -> DataFrame:
        v = self.version()
        if v == 0:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(f"{self.root}/v={v:010d}")

    def commit(self, df: DataFrame) -> int:
        """Write `df` as the next version and make it current."""
        return self.commit_version(df, self.version() + 1)

    def commit_version(self, df: DataFrame, version: int) -> int:
        """Write `df` as `version` and mark it committed. Writing the same version
        again (a replayed step) replaces it with the same content."""
        df.write.mode("overwrite").parquet(f"{self.root}/v={version:010d}")
        _mark(self.spark, self.root, version)
        return version


class AppendLog:
    """A table grown by appended parts; readers see committed parts only."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def parts(self) -> list[int]:
        return _committed(self.spark, self.root)

    def read(self) -> DataFrame:
        parts = self.parts()
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/part={p:010d}" for p in parts]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, df: DataFrame) -> int:
        n = (self.parts() or [0])[-1] + 1
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/part={n:010d}")
        _mark(self.spark, self.root, n)
        return n


class BatchTable:
    """A table that numbered batches add to. A batch that runs again replaces its own part, and
    readers see the parts of finished batches only."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def read(self, before: int | None = None) -> DataFrame:
        """All parts, or those of batches with a smaller number than `before`."""
        batches = [b for b in _committed(self.spark, self.root) if before is None or b < before]
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        return self._load(*batches)

    def write(self, df: DataFrame, batch: int, partition_by: Sequence[str] = ()) -> DataFrame:
        """Make `df` the part of `batch` and return it as stored."""
        part = df.select(*self.schema.fieldNames()).write.mode("overwrite")
        (part.partitionBy(*partition_by) if partition_by else part).parquet(f"{self.root}/part={batch:010d}")
        _mark(self.spark, self.root, batch)
        return self._load(batch)

    def _load(self, *batches: int) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*[f"{self.root}/part={b:010d}" for b in batches]).select(*self.schema.fieldNames())


class SavedArray:
    """A state file: one JSON array of records, replaced as a whole by each save.

    A save writes the new array beside the old one and then makes it current with one small
    marker file. A stop before that leaves the old array current, and a reader sees one or the
    other. A state that was never saved is empty; a corrupt one raises CorruptArray."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:010d}"

    def read(self) -> DataFrame:
        """The saved records, with `_place` to sort them in the array's order."""
        saved = _committed(self.spark, self.root)
        if saved:
            return read_array(self.spark, self._path(saved[-1]), self.schema)
        place = "struct<file: string, block: bigint, line: bigint>"
        return self.spark.createDataFrame([], self.schema).withColumn("_place", F.lit(None).cast(place))

    def save(self, df: DataFrame, order_by: Sequence[Column | str]) -> None:
        """Replace the array by `df` in the order `order_by` (see write_array)."""
        version = (_committed(self.spark, self.root) or [0])[-1] + 1
        while path_exists(self.spark, self._path(version)):  # left by a save that was stopped
            version += 1
        write_array(df, self._path(version), order_by)
        _mark(self.spark, self.root, version)
