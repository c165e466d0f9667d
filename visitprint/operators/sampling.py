"""Seeded sampling with exact sample sizes. Results depend only on the keys, not on row order or partitioning."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.operators.ordering import add_row_numbers
from visitprint.operators.workspace import checkpoint

SEED = 42
MAX_ROWS_PER_TASK = 200_000


def add_random_rank(
    df: DataFrame, key: str, group_by: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add `draw`, a one-based pseudo-random rank within each group. `key` must be unique."""
    hashed_df = df.withColumn("_lot", F.xxhash64(F.lit(seed), key))
    return add_row_numbers(hashed_df, group_by, ["_lot", key], "draw").drop("_lot")


def stratified_split(
    users: DataFrame, fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add `split`: 'valid' for `fraction` of the users, rounded up, and 'train' for the others.

    The validation set is stratified by the 0/1 column `target`, in proportion to the class sizes.
    """
    ranked_df = add_random_rank(users, "user_id", ["target"], seed)
    quotas = allocate_class_quotas(
        dict(ranked_df.groupBy("target").count().collect()), fraction
    )
    quota = F.when(F.col("target") == 1, quotas.get(1, 0)).otherwise(quotas.get(0, 0))
    return ranked_df.select(
        *users.columns,
        F.when(F.col("draw") <= quota, "valid").otherwise("train").alias("split"),
    )


def allocate_class_quotas(
    class_sizes: Mapping[int, int], fraction: float
) -> dict[int, int]:
    """Allocate `fraction` of the total size, rounded up, across the classes using the largest remainder method."""
    total_size = sum(class_sizes.values())
    sample_size = math.ceil(total_size * Fraction(str(fraction)))
    quotas = {
        label: sample_size * size // total_size for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(sample_size * class_sizes[label] % total_size), label),
    )
    for label in labels_by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def assign_stratified_folds(
    users: DataFrame, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a zero-based `fold` column. Within each class of `target`, fold sizes differ by at most one."""
    ranked_df = add_random_rank(users, "user_id", ["target"], seed)
    return ranked_df.select(
        *users.columns, ((F.col("draw") - 1) % num_folds).cast("int").alias("fold")
    )


def repartition_deterministically(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Repartition and sort by `key`. MLlib seeds its sampling per partition, so this makes training reproducible.

    The partition count depends on `num_rows`, not on the cluster: 4 for 15,000 rows, 31 for a million. Each
    partition sends its own histograms at every level of every tree, so more partitions would cost more than they save.
    """
    num_partitions = max(
        1, round(math.sqrt(num_rows) / 32), math.ceil(num_rows / MAX_ROWS_PER_TASK)
    )
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))
