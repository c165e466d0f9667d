"""Label propagation on the bipartite graph of users and the pages they request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.features.events import drop_null_keys
from visitprint.learning.labels import attach_target, user_labels
from visitprint.operators.lookups import LookupJoin, lookup_join
from visitprint.operators.workspace import checkpoint, materialize

PRIOR_SCORE = 0.5

# A larger interval means fewer checkpoints, but longer query plans that are slower to optimise.
CHECKPOINT_INTERVAL = 2


def propagate_labels(
    log_df: DataFrame, labels: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return each user's propagated `score` and a `labelled` flag. Labelled users keep their label as their score.

    Unlabelled users start at 0.5. Each iteration sets every page to the request-weighted mean score of its users, then
    every unlabelled user to that of their pages. Scores propagate through pages, so no user-user pairs are generated.
    """
    unlabelled_edges, labelled_totals = _build_graph(log_df, labels)
    user_scores = checkpoint(
        unlabelled_edges.select("user_id")
        .distinct()
        .withColumn("score", F.lit(PRIOR_SCORE))
    )
    user_lookup = LookupJoin.choose(unlabelled_edges, user_scores, "user_id")
    page_lookup = LookupJoin.choose(unlabelled_edges, labelled_totals, "page")
    with user_lookup.repeated(unlabelled_edges) as join_users, page_lookup.repeated(
        unlabelled_edges
    ) as join_pages:
        for iteration in range(1, iterations + 1):
            page_scores = _weighted_mean(
                _build_messages(join_users(user_scores), "page").unionByName(
                    labelled_totals
                ),
                "page",
            )
            user_scores = _weighted_mean(
                _build_messages(join_pages(page_scores), "user_id"), "user_id"
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                user_scores = checkpoint(user_scores)
    users = attach_target(drop_null_keys(log_df).select("user_id").distinct(), labels)
    return users.join(user_scores, "user_id", "left").select(
        "user_id",
        F.col("target").isNotNull().alias("labelled"),
        F.coalesce(F.col("target").cast("double"), "score", F.lit(PRIOR_SCORE)).alias(
            "score"
        ),
    )


def _build_graph(log_df: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the unlabelled users' edges and the labelled users' totals per page. `page` is a numeric surrogate key."""
    requests = drop_null_keys(log_df, "user_id", "referer").select("user_id", "referer")
    # Labelled users' scores are fixed, so aggregate them once per page and iterate only over the remaining edges.
    edges = materialize(
        lookup_join(requests, user_labels(labels).drop("label_order"), "user_id")
        .groupBy(
            F.expr("if(target IS NULL, user_id, NULL)").alias("user_id"), "referer"
        )
        .agg(F.count("*").alias("weight"), F.expr("count_if(target = 1) AS mass"))
    )
    pages = materialize(
        edges.groupBy("referer")
        .agg(
            F.expr("double(sum(mass)) AS mass"),
            F.expr("sum(if(user_id IS NULL, weight, 0)) AS weight"),
            F.expr("bool_or(user_id IS NOT NULL) AS reachable"),
        )
        .filter("reachable")
        .withColumn("page", F.monotonically_increasing_id())
    )
    unlabelled_edges = lookup_join(
        drop_null_keys(edges), pages.select("referer", "page"), "referer", "inner"
    )
    return materialize(
        unlabelled_edges.select("user_id", "page", "weight")
    ), pages.select("page", "mass", "weight")


def _build_messages(scored_edges: DataFrame, dst_col: str) -> DataFrame:
    return scored_edges.select(
        dst_col, (F.col("weight") * F.col("score")).alias("mass"), "weight"
    )


def _weighted_mean(messages: DataFrame, dst_col: str) -> DataFrame:
    return messages.groupBy(dst_col).agg(
        (F.sum("mass") / F.sum("weight")).alias("score")
    )
