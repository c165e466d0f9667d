"""Sum per-partition arrays, optimized for thousands of short iterative jobs over the same cached RDD."""

import math
import pickle
import zlib
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator

import numpy as np
from pyspark import RDD, TaskContext

from visitprint.operators.workspace import shared_function

ARGUMENTS_PROPERTY = "visitprint.totalArguments"


def sum_task_totals(totals: RDD[np.ndarray], fan_in: int) -> np.ndarray:
    """Sum the arrays, using `collect` for up to `fan_in` partitions since `treeReduce` closures are slow to pickle."""
    num_partitions = totals.getNumPartitions()
    if num_partitions <= fan_in:
        return sum(totals.collect())
    return totals.treeReduce(np.add, math.ceil(math.log(num_partitions, fan_in)))


class ReusableAggregation:
    """Sum `partition_func(partition, *fixed_args, *args)` over all partitions, with small `args` that vary per call.

    Defining an RDD takes dozens of JVM calls, so all jobs reuse one RDD and pass `args` to its tasks through a job
    local property. Arguments must be plain values, because this library's classes may be unavailable on executors.
    """

    def __init__(
        self,
        rows: RDD,
        partition_func: Callable[..., np.ndarray],
        fixed_args: tuple,
        fan_in: int,
    ):
        broadcast_func = shared_function(rows.context, partition_func)

        def aggregate_partition(_: int, partition: Iterator) -> list[np.ndarray]:
            compressed_args = b64decode(
                TaskContext.get().getLocalProperty(ARGUMENTS_PROPERTY)
            )
            return [
                broadcast_func.value(
                    partition,
                    *fixed_args,
                    *pickle.loads(zlib.decompress(compressed_args))
                )
            ]

        self._totals = rows.mapPartitionsWithIndex(aggregate_partition)
        self._fan_in = fan_in

    def __call__(self, *args: object) -> np.ndarray:
        context = self._totals.context
        context.setLocalProperty(
            ARGUMENTS_PROPERTY, b64encode(zlib.compress(pickle.dumps(args), 1)).decode()
        )
        try:
            return sum_task_totals(self._totals, self._fan_in)
        finally:
            context.setLocalProperty(ARGUMENTS_PROPERTY, None)
