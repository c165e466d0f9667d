"""Approximate top-k frequent values in a single pass with bounded memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A global aggregate sends the sketch of every input partition to one task. With a million partitions that is
# terabytes, so sketches are first merged into this many intermediate groups.
MERGE_GROUPS = 1024


def estimate_frequent_values(
    df: DataFrame, value: Column, count: int, tracked: int
) -> DataFrame:
    """Return the `count` most frequent values as `item`, with their estimated `count` and `share` of the rows.

    Each sketch holds about `tracked` values, and the error in `share` is at most about 3 / `tracked`.
    """
    partial_sketches = (
        df.select(
            value.alias("item"),
            (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {tracked}) AS sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant: without a grouping key, `approx_top_k_combine` fails on an empty partition.
    merged_df = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked}) AS sketch"),
        F.sum("total").alias("total"),
    )
    top_items = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {count}))", "total"
    )
    return top_items.selectExpr("item", "count", "count / total AS share")
