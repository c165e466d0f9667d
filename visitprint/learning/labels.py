"""Deduplicate the label file to one label per user.

A user's first row takes precedence, even if its target is invalid and a later row's is valid. Only 0 and 1 are valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitprint.features.activity import requests_per_user
from visitprint.features.events import drop_null_keys
from visitprint.operators.lookups import fanout_join
from visitprint.sources.schemas import ROW_ORDER


def first_label() -> Column:
    """Return an aggregate expression for the target of a user's first label row, or null if that target is invalid."""
    return F.min_by(F.when(F.col("target").isin(0, 1), F.col("target")), ROW_ORDER)


def user_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled user, with their `target` and the `label_order` of its source row."""
    by_user = drop_null_keys(labels).groupBy("user_id")
    return by_user.agg(
        first_label().alias("target"), F.min(ROW_ORDER).alias("label_order")
    ).filter("target IS NOT NULL")


def attach_target(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join `target` onto a DataFrame with one row per user. Unlabelled users get null."""
    return users.join(user_labels(labels).drop("label_order"), "user_id", "left")


def filter_labelled(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter a DataFrame with one row per user to the labelled users, and add their `target`."""
    return users.join(user_labels(labels).drop("label_order"), "user_id")


def labelled_users(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the users eligible for training: those with a label and at least one request."""
    return user_labels(labels).join(requests_per_user(log), "user_id")


def join_labels(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join each request to all raw label rows of its user. Unmatched requests appear once, with nulls."""
    return fanout_join(
        log, labels.withColumnRenamed(ROW_ORDER, "label_order"), "user_id"
    )


def find_label_conflicts(labels: DataFrame) -> DataFrame:
    """Return users with conflicting targets (any mix of 0, 1 and invalid values), with the label used for training."""
    label_counts = (
        drop_null_keys(labels)
        .groupBy("user_id")
        .agg(
            F.expr("count_if(target = 0) AS zeros"),
            F.expr("count_if(target = 1) AS ones"),
            F.expr("count_if(target IS NULL OR target NOT IN (0, 1)) AS unusable"),
            first_label().alias("used_target"),
        )
    )
    return label_counts.filter(
        "greatest(zeros, ones, unusable) < zeros + ones + unusable"
    )
