"""Test aggregations that are rerun on the same RDD with different arguments."""

import numpy as np

from visitprint.operators.frames import map_concurrently
from visitprint.operators.totals import ARGUMENTS_PROPERTY, ReusableAggregation


def test_aggregation_reuses_rdd_and_keeps_arguments_thread_local(spark):
    sc = spark.sparkContext
    aggregate = ReusableAggregation(
        sc.range(10, numSlices=2),
        lambda rows, a, b: np.array([a, b]) * sum(rows),
        (2,),
        8,
    )
    assert aggregate(1).tolist() == [90, 45]
    last_rdd_id = sc.emptyRDD().id()
    assert [
        sums[1]
        for sums in map_concurrently(spark, lambda factor: aggregate(factor), range(6))
    ] == [*range(0, 270, 45)]
    assert (
        sc.emptyRDD().id() == last_rdd_id + 1
        and sc.getLocalProperty(ARGUMENTS_PROPERTY) is None
    )
