"""Per-user statistics over the topic vectors of visited pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.features.events import (
    deduplicate_vectors,
    drop_null_keys,
    clean_vectors,
    find_duplicate_keys,
    join_deduplicated_vectors,
    weight_by_duplicate_keys,
    join_vectors_weighted,
)
from visitprint.functions.referers import has_domain, referer_domain
from visitprint.operators.distributions import describe_values
from visitprint.operators.frames import map_concurrently
from visitprint.operators.lookups import fanout_join, lookup_join
from visitprint.operators.workspace import checkpoint, materialize
from visitprint.sources.schemas import COMPONENTS, select_components


def join_page_vectors(log: DataFrame, vectors: DataFrame) -> DataFrame:
    """Left join each request to its page's distinct vectors, returning `user_id`, `weight` and the components."""
    return join_vectors_weighted(
        drop_null_keys(log).select("user_id", "referer"), vectors
    ).drop("referer")


class PageVectors:
    """A page vector lookup, deduplicated once for reuse across joins. Missing `components` are filled with null."""

    def __init__(self, vectors: DataFrame, components: Sequence[str]):
        self.components = components
        input_columns = vectors.columns
        projection = [
            name if name in input_columns else f"double(NULL) AS {name}"
            for name in components
        ]
        lookups = deduplicate_vectors(
            vectors.selectExpr("referer", *projection)
        ), find_duplicate_keys(vectors, "referer")
        self._distinct, self._repeated = map_concurrently(
            vectors.sparkSession, checkpoint, lookups
        )

    def weigh(self, events: DataFrame) -> DataFrame:
        """Record in `weight` the number of rows that a left join to the vectors would produce."""
        return weight_by_duplicate_keys(events, self._repeated, "referer")

    def describe(self, requests: DataFrame) -> DataFrame:
        """Compute per-user statistics of every component from requests with `user_id`, `referer` and `weight`.

        Requests are pre-aggregated to one narrow row per user and page, and only those rows are materialized. Each is
        joined to the vectors once, because light and heavy users are split before the join.
        """
        visits = materialize(
            requests.groupBy("user_id", "referer").agg(F.sum("weight").alias("weight"))
        )

        def with_components(df: DataFrame) -> DataFrame:
            return join_deduplicated_vectors(df, self._distinct).drop("referer")

        return describe_values(
            visits, "user_id", self.components, self.weigh(visits), with_components
        )


def aggregate_page_vectors(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Run `PageVectors.describe` on all components, for a vector table that is joined only once."""
    return PageVectors(vectors, select_components(vectors)).describe(requests)


def vector_stats(log: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median, max, min and sample standard deviation per user and `component`."""
    components = select_components(vectors)
    stats = aggregate_page_vectors(
        drop_null_keys(log).withColumn("weight", F.lit(1)), vectors
    )
    structs_sql = ", ".join(
        f"struct({COMPONENTS.index(name)} AS component, {name}_count AS value_count, {name}_mean AS mean_value, "
        f"{name}_median AS median_value, {name}_max AS max_value, {name}_min AS min_value, {name}_std AS std_value)"
        for name in components
    )
    return stats.selectExpr("user_id", f"inline(array({structs_sql}))")


def approx_vector_medians(
    log: DataFrame, vectors: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate per-user medians with quantile sketches, with a relative rank error of about 1 / `accuracy`.

    Runs in a single pass, with no separate code path for heavy users.
    """
    components = select_components(vectors)
    joined = fanout_join(
        drop_null_keys(log).select("user_id", "referer"),
        clean_vectors(vectors),
        "referer",
        "inner",
    )
    structs_sql = ", ".join(
        f"struct({COMPONENTS.index(name)} AS component, count({name}) AS value_count, "
        f"percentile_approx({name}, 0.5, {accuracy}) AS median_value)"
        for name in components
    )
    medians = joined.groupBy("user_id").agg(F.expr(f"array({structs_sql}) AS medians"))
    return medians.select("user_id", F.inline("medians")).filter("value_count > 0")


def mean_vectors(log: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the per-user mean of every component, or null where the user has no values."""
    means = [
        F.expr(
            f"sum({name} * weight) / sum(weight) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in select_components(vectors)
    ]
    return join_page_vectors(log, vectors).groupBy("user_id").agg(*means)


def impute_vectors(log: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return additional lookup rows that impute the domain's mean vector for each requested page without a vector.

    `donors` is the number of lookup rows averaged. Pages with no domain, or whose domain has no vectors, are omitted.
    """
    domain = referer_domain(F.col("referer")).alias("domain")
    domain_means = (
        clean_vectors(vectors)
        .filter(has_domain(F.col("referer")))
        .groupBy(domain)
        .agg(
            F.count("*").alias("donors"),
            *(F.avg(name).alias(name) for name in select_components(vectors)),
        )
    )
    pages = (
        log.filter(has_domain(F.col("referer")))
        .groupBy("referer")
        .agg(F.count("*").alias("requests"))
    )
    unmatched_pages = pages.join(
        vectors.select("referer").distinct(), "referer", "left_anti"
    ).select("*", domain)
    return lookup_join(unmatched_pages, domain_means, "domain", "inner").drop("domain")
