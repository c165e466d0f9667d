"""Audience overlap between domains, estimated from stored theta sketches without rescanning the request log."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitprint.errors import InputError
from visitprint.functions.referers import referer_domain
from visitprint.operators.frames import create_small_dataframe
from visitprint.operators.lookups import LookupJoin
from visitprint.operators.set_sketches import (
    PRECISION,
    sketch_difference,
    intersection,
    size,
    build_set_sketches,
    union,
)


def build_audience_sketches(
    log: DataFrame, domains: Sequence[str], *group_cols: str
) -> DataFrame:
    """Build a `sketch` of user ids for each of the given domains that has requests, grouped by `group_cols`."""
    domain_requests = log.withColumn("domain", referer_domain(F.col("referer"))).filter(
        F.col("domain").isin(*domains)
    )
    return build_set_sketches(domain_requests, ["domain", *group_cols], "user_id")


def estimate_pairwise_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate `either_users` (union) and `shared_users` (intersection) for each domain pair, in code-point order."""
    spark = sketches.sparkSession
    domains = sorted(row.domain for row in sketches.select("domain").collect())
    pairs = create_small_dataframe(
        spark, combinations(domains, 2), "domain_a string, domain_b string"
    )
    pairs = pairs.repartition(
        max(1, min(len(domains), spark.sparkContext.defaultParallelism))
    )
    for side in "ab":
        side_sketches = sketches.selectExpr(
            f"domain AS domain_{side}", f"sketch AS {side}"
        )
        pairs = LookupJoin.choose(pairs, side_sketches, f"domain_{side}").apply(
            pairs, side_sketches
        )
    sketch_cols = F.col("a"), F.col("b")
    sizes = pairs.withColumns(
        {
            "either_users": size(union(*sketch_cols)),
            "shared": size(intersection(*sketch_cols)),
        }
    )
    return sizes.selectExpr(
        "domain_a",
        "domain_b",
        "either_users",
        "least(shared, either_users) AS shared_users",
    )


def estimate_audience_size(
    sketches: DataFrame,
    all_of: Sequence[str] = (),
    any_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> int:
    """Estimate how many users visited every domain in `all_of`, at least one in `any_of`, and none in `none_of`."""
    requested_domains = sorted({*all_of, *any_of, *none_of})
    selected = sketches.filter(F.col("domain").isin(*requested_domains))
    if missing := set(requested_domains) - {
        row.domain for row in selected.select("domain").distinct().collect()
    }:
        raise InputError(f"No summary is stored for {', '.join(sorted(missing))}")
    if not all_of and not any_of:
        raise InputError("Name at least one domain that the users visited")

    def build_sketch_aggs(domains: Sequence[str]) -> list[Column]:
        return [
            F.theta_union_agg(
                F.when(F.col("domain") == name, F.col("sketch")), PRECISION
            )
            for name in domains
        ]

    included = intersection(
        *build_sketch_aggs(all_of),
        *([union(*build_sketch_aggs(any_of))] if any_of else []),
    )
    return selected.agg(
        size(sketch_difference(included, *build_sketch_aggs(none_of)))
    ).first()[0]


def weekly_retention(sketches: DataFrame) -> DataFrame:
    """Estimate total `users`, users `returning` from the prior week and `new` users per `domain` and `week_start`."""
    window = Window.partitionBy("domain").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(window)) == 7
    )
    history = sketches.withColumns(
        {
            "previous": F.when(is_consecutive_week, F.lag("sketch").over(window)),
            "earlier": F.theta_union_agg("sketch", PRECISION).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    sketch = F.col("sketch")
    return history.select(
        "domain",
        "week_start",
        size(sketch).alias("users"),
        F.zeroifnull(size(intersection(sketch, F.col("previous")))).alias("returning"),
        size(sketch_difference(sketch, F.col("earlier"))).alias("new"),
    )
