"""Mergeable quantile sketches stored as DataFrames (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts values in buckets of geometrically increasing width, so it has at most a few thousand rows and every
quantile is accurate to within `RELATIVE_ERROR`. Sketches are merged by summing counts. Unlike with randomized
compaction, the result is independent of partitioning and row order, so task retries and reruns give the same quantiles.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
ZERO_BUCKET = -(2**31)


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a sketch of a non-negative numeric column per group, as rows of `bucket` and `n`. Nulls are skipped."""
    bucket = (
        F.when(F.col(value_col) > 0, F.ceil(F.log(BUCKET_GROWTH_FACTOR, value_col)))
        .otherwise(ZERO_BUCKET)
        .alias("bucket")
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, bucket)
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches into one per group, identical to a sketch built from all the underlying values."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count `n` and one quantile column per named probability between 0 and 1."""
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    bucket_value = (
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    quantiles = [
        F.min(F.when(F.col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    merged = merge_sketches(sketches, group_cols).withColumn("reached", cdf)
    return merged.groupBy(*group_cols).agg(F.sum("n").alias("n"), *quantiles)
