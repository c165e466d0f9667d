"""Ranks and running totals for groups that are too large for one task.

A plain window function sends a whole group to one task. Here the rows are first range-partitioned into slices.
Each slice is summed independently, so the window over the whole group processes only one row per slice.
Grouping columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from visitprint.operators.workspace import checkpoint

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def slice_by_range(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the rows and add their slice ID. Within a group, slice IDs follow the sort order."""
    return df.repartitionByRange(*group_by, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def slice_running_window(group_by: Sequence[str], order_by: SortOrder) -> WindowSpec:
    """Return a window over the same group and slice, up to and including the current row."""
    return (
        Window.partitionBy(*group_by, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def add_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add `<name>_running` (cumulative sum including the row) and `<name>_total` (group sum) for each column."""
    if not group_by:
        return add_running_totals(
            df.withColumn("_all", F.lit(0)), ["_all"], order_by, columns
        ).drop("_all")
    # Range boundaries are sampled, so checkpoint to ensure that both downstream branches see the same slices.
    sliced_df = checkpoint(slice_by_range(df, group_by, order_by))
    slice_sums = sliced_df.groupBy(*group_by, SLICE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    group_window = Window.partitionBy(*group_by)
    preceding_slices = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slice_sums.select(
        *group_by,
        SLICE_COLUMN,
        *(
            F.zeroifnull(F.sum(name).over(preceding_slices)).alias(f"{name}_running")
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in columns),
    )
    slice_window = slice_running_window(group_by, order_by)
    running_totals = {
        f"{name}_running": F.col(f"{name}_running") + F.sum(name).over(slice_window)
        for name in columns
    }
    return (
        sliced_df.join(offsets, [*group_by, SLICE_COLUMN])
        .withColumns(running_totals)
        .drop(SLICE_COLUMN)
    )


def add_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Add a one-based bigint row number within each group, and running totals of `totals` in the same pass."""
    numbered_df = add_running_totals(
        df.withColumn("_row", F.lit(1)), group_by, order_by, ["_row", *totals]
    )
    return numbered_df.withColumnRenamed("_row_running", output_col).drop(
        "_row", "_row_total"
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a one-based `rank`.

    For `n` up to 1,000, Spark applies the limit in every task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def most_frequent(count_col: str, value_col: str, *extra_cols: str) -> Column:
    """Aggregate to a struct of the non-null value with the highest count and the `extra_cols` of its row.

    Ties go to the lowest value. Unlike a ranking window, this allows partial aggregation before the shuffle.
    """
    return F.min(
        F.when(
            F.col(value_col).isNotNull(),
            F.struct((-F.col(count_col)).alias("_rarity"), value_col, *extra_cols),
        )
    )
