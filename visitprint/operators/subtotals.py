"""Multi-level aggregation in a single scan: grouping sets, rollups and cubes."""

from collections.abc import Mapping, Sequence
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitprint.errors import InputError

GRAND_TOTAL_LEVEL = "total"

GroupingSets = Mapping[str, Sequence[str]]


def build_grouping_sets(*hierarchies: Sequence[str]) -> GroupingSets:
    """Build a grouping set for every combination of hierarchy prefixes.

    One hierarchy gives a rollup, and single-column hierarchies give a cube. Each level is named after its columns,
    with any `_id` suffix removed.
    """
    prefixes = (
        [columns[:depth] for depth in range(len(columns) + 1)]
        for columns in hierarchies
    )
    grouping_sets = (list(chain(*combination)) for combination in product(*prefixes))
    return {
        "_".join(name.removesuffix("_id") for name in columns)
        or GRAND_TOTAL_LEVEL: columns
        for columns in grouping_sets
    }


def get_grouping_columns(levels: GroupingSets) -> list[str]:
    return list(dict.fromkeys(chain(*sorted(levels.values(), key=len, reverse=True))))


def aggregate_grouping_sets(
    df: DataFrame, levels: GroupingSets, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Compute `aggregates` for every observed group at each level, adding the `within` columns to each grouping set.

    Columns outside a row's `level` are null, so only `level` distinguishes a subtotal from a group with null keys.
    """
    columns = get_grouping_columns(levels)
    level_by_grouping_id = {
        sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grouping_set
        ): name
        for name, grouping_set in levels.items()
    }
    if len(level_by_grouping_id) < len(levels):
        raise InputError("Two levels group by the same columns")
    level = F.create_map(*map(F.lit, chain(*level_by_grouping_id.items())))[
        F.grouping_id().cast("int")
    ]
    grouped = df.groupingSets(
        [[*within, *grouping_set] for grouping_set in levels.values()],
        *within,
        *columns
    )
    result = grouped.agg(level.alias("level"), *aggregates)
    return result.select("level", *result.drop("level").columns)
