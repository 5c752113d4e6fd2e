"""Model registry: versions, the best model per variant, and new registry rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.functions.dates import version_label
from hammerprice.functions.numbers import to_double_or_null
from hammerprice.operators.market import _date


def numeric_score(score):
    """A registry score as a number; '', NULL, 'nan' and other non-numbers give NULL."""
    value = to_double_or_null(score)
    return F.when(~F.isnan(value), value)


def best_model_per_variant(scores: DataFrame) -> DataFrame:
    """Per environment, the version with the lowest numeric score; ties go to the lowest id.

    Found by a partial aggregation (min over (missing, score, id)), so the
    registry is reduced map-side whatever its size.
    """
    score = numeric_score(F.col("test_score"))
    ranked = scores.select(
        "environment",
        F.struct(score.isNull().alias("missing"), score.alias("score"), F.col("id"), F.col("path")).alias("k"))
    return ranked.groupBy("environment").agg(F.min("k").alias("k")).select(
        "environment", F.col("k.id").alias("id"), F.col("k.path").alias("path"), F.col("k.score").alias("score"))


def model_versions(scores: DataFrame) -> DataFrame:
    return scores.select("path").distinct()


def next_registry_id(scores: DataFrame):
    """Scalar column: the largest registry id plus 1 (1 for an empty registry)."""
    return scores.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("next_id")).scalar()


def shortest_double_text(value: float) -> str:
    """The shortest decimal text that reads back to the same double."""
    return repr(float(value))


def append_model_score_row(spark: SparkSession, scores: DataFrame, as_of, rmse: float, variant: str) -> DataFrame:
    """The registry row of one training run: next id, run date as MM-dd-yyyy, RMSE text, variant."""
    one = spark.range(1).select(
        next_registry_id(scores).cast("bigint").alias("id"),
        version_label(F.lit(_date(as_of))).alias("path"),
        F.lit(shortest_double_text(rmse)).alias("test_score"),
        F.lit(variant).alias("environment"),
    )
    return one
