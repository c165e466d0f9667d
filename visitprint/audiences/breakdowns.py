"""Traffic and label distribution by dimension, with subtotals for every grouping set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.features.events import (
    join_geo,
    with_user_agent_columns,
    with_time_columns,
)
from visitprint.learning.labels import user_labels
from visitprint.operators.lookups import lookup_join
from visitprint.operators.subtotals import (
    GroupingSets,
    get_grouping_columns,
    build_grouping_sets,
    aggregate_grouping_sets,
)
from visitprint.operators.workspace import materialize


def audience_subtotals(
    visits: DataFrame, labels: DataFrame, grouping_sets: GroupingSets
) -> DataFrame:
    """Compute `requests`, exact distinct `users`, `labelled`, `positives` and `positive_rate` per `level` and group.

    `visits` must have `user_id`, the grouping columns and a `requests` count. Rows with a null user only count towards
    `requests`. Distinct counts are not additive because a user can be in several groups, so all grouping sets are
    aggregated per user first and those rows are then counted. This also spreads skewed groups across tasks.
    """
    group_cols = get_grouping_columns(grouping_sets)
    request_sum = F.sum("requests").alias("requests")
    user_counts = materialize(visits.groupBy("user_id", *group_cols).agg(request_sum))
    labelled = lookup_join(
        user_counts, user_labels(labels).drop("label_order"), "user_id"
    )
    return (
        aggregate_grouping_sets(
            labelled, grouping_sets, request_sum, within=["user_id", "target"]
        )
        .groupBy("level", *group_cols)
        .agg(
            request_sum,
            F.count("user_id").alias("users"),
            F.count("target").alias("labelled"),
            F.count_if(F.col("target") == 1).alias("positives"),
            F.avg("target").alias("positive_rate"),
        )
    )


def subtotals_by_geo_and_os(
    log: DataFrame, labels: DataFrame, geo: DataFrame
) -> DataFrame:
    """Compute `audience_subtotals` by country and region, with and without OS. Duplicate geo rows multiply requests."""
    visits = (
        with_user_agent_columns(log)
        .groupBy("user_id", "geo_id", "os")
        .agg(F.count("*").alias("requests"))
    )
    geo_counts = geo.groupBy("geo_id", "country_id", "region_id").agg(
        F.count("*").alias("copies")
    )
    joined = join_geo(visits, geo_counts, traffic=log).withColumn(
        "requests", F.expr("requests * coalesce(copies, 1)")
    )
    return audience_subtotals(
        joined, labels, build_grouping_sets(["country_id", "region_id"], ["os"])
    )


def subtotals_by_weekday_and_hour(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute `audience_subtotals` for the cube of UTC weekday and hour. Null timestamps form their own groups."""
    visits = with_time_columns(log).withColumn("requests", F.lit(1))
    return audience_subtotals(
        visits, labels, build_grouping_sets(["weekday"], ["hour"])
    )
