"""Discover the predefined queries and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from visitprint.plans import (
    audiences,
    deliveries,
    events,
    features,
    metrics,
    quality,
    scoring,
    training,
)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions whose first parameters are `(spark, folder)`, keyed by name."""
    return {
        name: function
        for module in (
            events,
            deliveries,
            features,
            training,
            scoring,
            metrics,
            quality,
            audiences,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
