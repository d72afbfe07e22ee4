"""One-feature linear revenue models with Spark MLlib.

Training data is small per row count (one row per product or category), but every
step is a Spark job: the split ranks rows in hash buckets, the fit is MLlib's
normal-equation solver, and R² is one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from .ordering import exact_lowest_fraction

MODEL_NAME = "LinearRegression"


class ModelNotAvailable(RuntimeError):
    """Raised when scoring is asked for and no saved model exists."""


def split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42, exact: bool = True) -> DataFrame:
    """Add h (first 8 hex digits of md5('<seed>:split:' || key)) and split: the
    ceil(test_size x n) rows lowest in (h, key) are 'test', the rest 'train'.
    The key must be unique. The job fails when the training side would be empty.
    With exact=False the test side is every row with h below test_size x 2^32: no
    shuffle, and about test_size of the rows."""
    hashed = df.withColumn("h", seeded_hash(F.col(key), seed, "split"))
    if not exact:
        cut = int(test_size * 2**32)
        return hashed.withColumn("split", F.when(F.col("h") < cut, F.lit("test")).otherwise(F.lit("train")))
    return exact_lowest_fraction(hashed, "h", key, test_size, require_high=True)


def assemble(df: DataFrame, features: Sequence[str] = ("revenue",), label: str = "revenue") -> DataFrame:
    """Feature vector and label columns, as a model is fitted on them."""
    vec = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    return vec.transform(df).select("features", F.col(label).cast("double").alias("label"))


def clean_training_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose model columns are all numbers (NULL and NaN removed)."""
    cond = None
    for c in columns:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def linear_pipeline(features: Sequence[str], label: str) -> Pipeline:
    """Assembler plus ordinary least squares with intercept, no regularisation."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal", standardization=False)
    return Pipeline(stages=[assembler, lr])


def fit_linear(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    return linear_pipeline(features, label).fit(train)


def coefficients(model: PipelineModel) -> tuple[float, float]:
    """(slope, intercept) of a fitted one-feature pipeline."""
    lr = model.stages[-1]
    return float(lr.coefficients[0]), float(lr.intercept)


def predict(df: DataFrame, model: Transformer | None, prediction: str = "prediction") -> DataFrame:
    """Score a table. Rows whose input is NULL keep a NULL prediction."""
    if model is None:
        raise ModelNotAvailable("Model not available")
    scored = model.transform(df)
    drop = [c for c in ("features",) if c in scored.columns and c not in df.columns]
    return scored.drop(*drop).withColumn(prediction, F.nanvl(F.col(prediction), F.lit(None).cast("double")))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(spark, path: str) -> PipelineModel:
    from ..sources.files import path_exists
    if not path_exists(spark, path):
        raise ModelNotAvailable(f"Model not available: {path}")
    return PipelineModel.load(path)


def r2_score(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: test_rows and r2 = 1 - SS_res / SS_tot. Fewer than two rows give
    NaN; constant labels give 1.0 when every prediction is exact, else 0.0. This is
    not squared correlation."""
    return r2_scores(scored, [], label, prediction)


def r2_scores(scored: DataFrame, by: Sequence[str], label: str, prediction: str = "prediction") -> DataFrame:
    """test_rows and r2 (see r2_score) for each group of rows."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    stats = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                    F.sum((y - p) * (y - p)).alias("ss_res"),
                                    (F.var_pop(y) * F.count(F.lit(1))).alias("ss_tot"))
    r2 = (F.when(F.col("n") < 2, F.lit(float("nan")))
           .when(F.col("ss_tot") == 0, F.when(F.col("ss_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
           .otherwise(F.lit(1.0) - F.col("ss_res") / F.col("ss_tot")))
    return stats.select(*by, F.col("n").cast("bigint").alias("test_rows"), r2.alias("r2"))
