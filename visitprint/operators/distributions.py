"""Exact medians and moments per key, with bounded memory in every task.

Most keys have few values, which are collected and sorted. The values of a hot key are never collected:
they are counted per distinct value and ranked across many tasks.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.operators.limits import group_limit
from visitprint.operators.lookups import LookupJoin
from visitprint.operators.ordering import add_running_totals
from visitprint.operators.workspace import checkpoint

STATISTICS = ("count", "mean", "median", "max", "min", "std")


def describe_values(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    weights: DataFrame | None = None,
    look_up: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return one row per key with a `<column>_<statistic>` column for each of `STATISTICS`.

    Each row counts `weight` times, and null values are skipped. The median averages the middle two values, and `std`
    is the sample standard deviation. Keys must not be null. Hot keys are detected from `weights`, a cheaper DataFrame
    with the same total weight per key; if it has no hot keys, `rows` is scanned only once. If `columns` come from a
    join, `look_up` applies it after regular and hot keys are split, so that no row is joined twice.
    """
    weights = rows if weights is None else weights
    group_sizes = weights.groupBy(key).agg(F.sum("weight").alias("size"))
    hot_keys = checkpoint(
        group_sizes.filter(F.col("size") > group_limit(rows.sparkSession)).select(key)
    )
    if hot_keys.isEmpty():
        return _describe_from_lists(look_up(rows), key, columns)
    strategy = LookupJoin.choose(weights, hot_keys, key)
    regular_df, hot_df = (
        look_up(strategy.apply(rows, hot_keys, how))
        for how in ("left_anti", "left_semi")
    )
    return _describe_from_lists(regular_df, key, columns).unionByName(
        _describe_from_ranks(hot_df, key, columns)
    )


def _describe_from_lists(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute statistics by collecting each key's values.

    All columns share one list per key, because each additional collect function makes the aggregation more expensive.
    """
    output_columns = [
        f"{name}_{statistic}" for name in columns for statistic in STATISTICS
    ]

    @F.arrow_udf(
        ", ".join(
            f"{name} {'bigint' if name.endswith('_count') else 'double'}"
            for name in output_columns
        )
    )
    def describe_lists(lists: pa.Array) -> pa.Array:
        sizes = lists.value_lengths().to_numpy()
        elements = lists.flatten().flatten()
        matrices = (
            array.to_numpy(zero_copy_only=False).reshape(-1, len(columns)).T
            for array in (elements, elements.is_valid())
        )
        statistics = [
            result
            for values, is_valid in zip(*matrices)
            for result in _describe_segments(values, is_valid, sizes)
        ]
        return pa.StructArray.from_arrays(statistics, output_columns)

    # Shuffle the raw rows: for keys with few rows, partial aggregates are larger than their input.
    exploded_df = rows.repartition(key).withColumn(
        "weight", F.expr("explode(array_repeat(1L, int(weight)))")
    )
    collected_df = exploded_df.groupBy(key).agg(
        F.collect_list(F.array(*columns).cast("array<double>")).alias("_rows")
    )
    return collected_df.select(
        key, describe_lists("_rows").alias("_statistics")
    ).select(key, "_statistics.*")


def _describe_segments(
    values: np.ndarray, is_valid: np.ndarray, sizes: np.ndarray
) -> list[pa.Array]:
    """Compute `STATISTICS` for consecutive segments of the given `sizes`. Invalid values are NaN and sort last."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    starts = sizes.cumsum() - sizes
    counts = np.bincount(segment_ids[is_valid], minlength=len(sizes))
    sorted_values = values[np.lexsort((values, segment_ids))]
    low, high, maxima, minima = (
        sorted_values[starts + rank]
        for rank in ((counts - 1) // 2, counts // 2, counts - 1, 0)
    )
    with np.errstate(all="ignore"):
        means = np.bincount(segment_ids, np.where(is_valid, values, 0)) / counts
        medians = low / 2 + high / 2
        sum_squares = np.bincount(
            segment_ids, np.where(is_valid, values - means[segment_ids], 0) ** 2
        )
        stddevs = np.where(maxima == minima, 0, np.sqrt(sum_squares / (counts - 1)))
    nullable_stats = (
        pa.array(statistic, mask=counts == 0)
        for statistic in (means, medians, maxima, minima)
    )
    return [pa.array(counts), *nullable_stats, pa.array(stddevs, mask=counts < 2)]


def _describe_from_ranks(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    value, weight = F.col("value"), F.col("weight")
    counts_df = (
        rows.select(
            key, "weight", F.posexplode(F.array(*columns)).alias("column", "value")
        )
        .groupBy(key, "column", "value")
        .agg(F.sum(F.when(value.isNotNull(), weight).otherwise(0)).alias("weight"))
    )
    ranked_df = add_running_totals(
        counts_df.withColumn("mass", value * weight),
        [key, "column"],
        ["value"],
        ["weight", "mass"],
    )
    total_weight = F.col("weight_total")
    running_weight = F.col("weight_running")
    mean = F.try_divide("mass_total", total_weight)
    is_middle = (2 * running_weight >= total_weight) & (
        2 * (running_weight - weight) <= total_weight
    )
    sum_squares = F.when(F.min(value) == F.max(value), 0.0).otherwise(
        F.sum(weight * (value - mean) * (value - mean))
    )
    stats_df = ranked_df.groupBy(key, "column").agg(
        F.sum(weight).alias("count"),
        F.max(mean).alias("mean"),
        F.avg(F.when(is_middle, value)).alias("median"),
        F.max(value).alias("max"),
        F.min(value).alias("min"),
        F.sqrt(F.try_divide(sum_squares, F.sum(weight) - 1)).alias("std"),
    )
    return stats_df.groupBy(key).agg(
        *(
            F.expr(
                f"max(`{statistic}`) FILTER (WHERE `column` = {index}) AS {name}_{statistic}"
            )
            for index, name in enumerate(columns)
            for statistic in STATISTICS
        )
    )
