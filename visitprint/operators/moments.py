"""Count, mean, sum of squared deviations, min and max as one struct, with a numerically stable merge."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def moments(name: str) -> Column:
    """Aggregate a column into a struct of `n`, `mean`, `squares` (sum of squared deviations), `min` and `max`."""
    return F.expr(
        f"struct(count({name}) AS n, avg({name}) AS mean, count({name}) * var_pop({name}) AS squares, "
        f"min({name}) AS min, max({name}) AS max) AS {name}"
    )


def merge_moments(
    partials_df: DataFrame, key: str, columns: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Merge partial `moments` into one row per key and compute `extra_aggregates`. Assumes few rows per key."""
    key_window = Window.partitionBy(key)
    anchored_df = partials_df.withColumns(
        {f"{name}_anchor": F.max(f"{name}.mean").over(key_window) for name in columns}
    )

    def build_merge_expr(name: str) -> Column:
        n = f"{name}.n"
        offset = f"({name}.mean - {name}_anchor)"
        shift = f"try_divide(sum({n} * {offset}), sum({n}))"
        sum_squares = (
            f"sum({name}.squares + {n} * pow({offset}, 2)) - sum({n}) * pow({shift}, 2)"
        )
        return F.expr(
            f"struct(sum({n}) AS n, max({name}.mean) + {shift} AS mean, {sum_squares} AS squares, "
            f"min({name}.min) AS min, max({name}.max) AS max) AS {name}"
        )

    return anchored_df.groupBy(key).agg(
        *extra_aggregates, *map(build_merge_expr, columns)
    )


def deviation(name: str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, and exactly 0 if all values are equal."""
    return F.expr(
        f"sqrt(try_divide(if({name}.min = {name}.max, 0D, abs({name}.squares)), {name}.n - 1))"
    )
