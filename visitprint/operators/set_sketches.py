"""Theta sketches: bounded-size set summaries that support union, intersection and difference.

A sketch keeps the `2 ** precision` smallest hashes of its set, at 8 bytes each. Smaller sets are exact. The cardinality
estimate of a larger set has a relative standard error of about `2 ** (-precision / 2)`, and that of an intersection has
a standard error of about `sqrt(intersection * union / 2 ** precision)`. A sketch depends only on the set, not on row
order, duplicates or partitioning.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitprint.operators.sketches import MERGE_GROUPS

PRECISION = 14


def build_set_sketches(
    df: DataFrame, keys: Sequence[str], member_col: str, precision: int = PRECISION
) -> DataFrame:
    """Return one row per group, with a `sketch` of its non-null members."""
    # Hash the members first, because Spark's sketch ignores empty strings.
    member_hash = F.when(F.col(member_col).isNotNull(), F.xxhash64(member_col)).alias(
        "member"
    )
    salted_df = df.select(
        *keys, member_hash, (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    )
    partial_sketches = salted_df.groupBy(*keys, "merge_group").agg(
        F.theta_sketch_agg("member", precision).alias("sketch")
    )
    return merge_set_sketches(partial_sketches, keys, precision)


def merge_set_sketches(
    sketches: DataFrame, keys: Sequence[str], precision: int = PRECISION
) -> DataFrame:
    """Union each group's sketches, for example across days. This is equivalent to sketching all rows at once."""
    return sketches.groupBy(*keys).agg(
        F.theta_union_agg("sketch", precision).alias("sketch")
    )


def union(*sketches: Column, precision: int = PRECISION) -> Column:
    return reduce(lambda left, right: F.theta_union(left, right, precision), sketches)


def intersection(*sketches: Column) -> Column:
    return reduce(F.theta_intersection, sketches)


def sketch_difference(sketch: Column, *others: Column) -> Column:
    return reduce(F.theta_difference, others, sketch)


def size(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch)
