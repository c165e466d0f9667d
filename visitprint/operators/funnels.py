"""Ordered funnel analysis: count the users who complete three steps in order within a time window.

UDTFs read the events partitioned by user and ordered by time, in Arrow batches of many users. An event is the middle
step of a funnel if the nearest preceding first step and the nearest following third step fall within the window, so
one scan evaluates all funnels.

A segment of a user's history that is no longer than the window can be compacted to its boundary events: the first and
last occurrence of each step, the nearest successors of the first occurrences and the nearest predecessors of the last
ones. Any funnel that passes through the segment can also be matched using these events. The history of a hot user, such
as a crawler, is therefore split into time slices that are compacted in parallel, and the partial states are merged by
reading them in order.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitprint.operators.axes import to_axis_distance, to_axis_position
from visitprint.operators.lookups import WAYS, LookupJoin, find_hot_keys
from visitprint.operators.workspace import checkpoint, materialize

NEVER_REACHED = 2**61
USER_GROUPS_PER_TASK = 8


def count_funnels(
    events: DataFrame,
    user_col: str,
    step_col: str,
    time_col: str,
    steps: Sequence[str],
    window: timedelta,
    slice_width: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return one row per ordered triple of distinct `steps` (`step_1` to `step_3`), including triples with no users.

    `users_1`, `users_2` and `users_3` count the distinct users who complete the first one, two and three steps at
    strictly increasing times, the last at most `window` after the first. Any event can start a funnel, and other events
    may occur between its steps. Events with a null user, a null time or an unlisted step are dropped. `slice_width`
    does not affect the result.
    """
    step_names = F.lit(list(steps)).cast("array<string>")
    encoded_event = F.struct(
        F.col(user_col).alias("user"),
        (F.array_position(step_names, F.col(step_col)) - 1).alias("step"),
        to_axis_position(F.col(time_col), events.schema[time_col].dataType).alias("at"),
        F.lit(0).cast("long").alias("slice"),
    )
    # Inlining a single struct prevents predicate pushdown below the decoding, which would evaluate it twice.
    valid_df = materialize(
        events.select(F.inline(F.array(encoded_event))).dropna().filter("step >= 0")
    )
    matcher = FunnelMatcher(len(steps), to_axis_distance(window))
    annotated_df = LookupJoin("user", find_hot_keys(valid_df, "user")).with_ways(
        valid_df
    )
    regular_df, hot_df = (
        annotated_df.filter(condition).drop(WAYS)
        for condition in (F.col(WAYS) == 1, F.col(WAYS) > 1)
    )
    sliced_df = hot_df.distinct().withColumn(
        "slice", F.floor(F.col("at") / to_axis_distance(slice_width))
    )
    compacted_df = _scan_histories(
        sliced_df, matcher, matcher.witnesses, sliced_df.schema
    ).withColumn("slice", F.lit(0).cast("long"))
    path_counts = _scan_histories(
        regular_df.unionByName(compacted_df),
        matcher,
        matcher.paths,
        "path bigint, users bigint",
    )
    return _aggregate_by_triple(
        checkpoint(path_counts.groupBy("path").agg(F.sum("users").alias("users"))),
        matcher,
    ).withColumns(
        {
            f"step_{position}": F.get(step_names, F.col(f"step_{position}").cast("int"))
            for position in (1, 2, 3)
        }
    )


@dataclass(frozen=True)
class FunnelMatcher:
    """Matches funnels in Arrow tables of `user`, `slice`, `step` and `at`, sorted by user, slice and time."""

    steps: int
    window: int

    def path(self, first, second=-1, third=-1):
        """Encode a sequence of up to three steps as an integer path ID."""
        return (first * (self.steps + 1) + second + 1) * (self.steps + 1) + third + 1

    def paths(self, events: pa.Table) -> pa.Table:
        """Count the distinct `users` of each observed `path`."""
        history_ids = _history_ids(events)
        step_ids = events["step"].to_numpy()
        times = events["at"].to_numpy()
        prev_rows, next_rows = self._neighbours(history_ids, step_ids, times)
        starts = np.append(times, -NEVER_REACHED)[prev_rows]
        ends = np.append(times, NEVER_REACHED)[next_rows]
        middle_rows, first = np.nonzero(times[:, None] - starts <= self.window)
        pairs, third = np.nonzero(
            ends[middle_rows] - starts[middle_rows, first, None] <= self.window
        )
        user_ids = np.concatenate(
            [history_ids, history_ids[middle_rows], history_ids[middle_rows[pairs]]]
        )
        path_ids = [
            self.path(step_ids),
            self.path(first, step_ids[middle_rows]),
            self.path(first[pairs], step_ids[middle_rows[pairs]], third),
        ]
        stride = self.path(self.steps)
        paths, user_counts = np.unique(
            np.unique(user_ids * stride + np.concatenate(path_ids)) % stride,
            return_counts=True,
        )
        return pa.table({"path": paths, "users": user_counts})

    def witnesses(self, events: pa.Table) -> pa.Table:
        """Compact `events` to boundary events that match the same funnels, whatever precedes or follows them.

        The final timestamp forms its own segment, because more events with that timestamp may still arrive.
        """
        step_ids = events["step"].to_numpy()
        times = events["at"].to_numpy()
        segment_ids = _consecutive_group_ids(
            _history_ids(events), times // (self.window + 1), times == times[-1]
        )
        prev_rows, next_rows = self._neighbours(segment_ids, step_ids, times)
        keys = segment_ids * self.steps + step_ids
        first_rows = np.unique(keys, return_index=True)[1]
        last_rows = len(times) - 1 - np.unique(keys[::-1], return_index=True)[1]
        boundary_rows = np.unique(
            np.concatenate(
                [
                    first_rows,
                    last_rows,
                    next_rows[first_rows].ravel(),
                    prev_rows[last_rows].ravel(),
                ]
            )
        )
        return events.take(
            boundary_rows[(boundary_rows >= 0) & (boundary_rows < len(times))]
        )

    def _neighbours(
        self, group_ids: np.ndarray, step_ids: np.ndarray, times: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per event and step, the row indices of that step's nearest strictly earlier and later occurrences.

        Only the event's own group is searched. Missing occurrences are -1 (earlier) and `len(times)` (later).
        """

        def find_previous(
            group_ids: np.ndarray, step_ids: np.ndarray, times: np.ndarray
        ) -> np.ndarray:
            step_rows = np.full((len(times) + 1, self.steps), -1)
            step_rows[np.arange(len(times)) + 1, step_ids] = np.arange(len(times))
            group_runs = _consecutive_group_ids(group_ids)
            time_runs = _consecutive_group_ids(group_ids, times)
            prev_rows = np.maximum.accumulate(step_rows)[
                time_runs.searchsorted(time_runs)
            ]
            return np.where(
                prev_rows >= group_runs.searchsorted(group_runs)[:, None], prev_rows, -1
            )

        return (
            find_previous(group_ids, step_ids, times),
            len(times)
            - 1
            - find_previous(group_ids[::-1], step_ids[::-1], times[::-1])[::-1],
        )


def _scan_histories(
    events: DataFrame,
    matcher: FunnelMatcher,
    summarize: Callable[[pa.Table], pa.Table],
    output_schema: StructType | str,
) -> DataFrame:
    """Apply `summarize` to complete histories. A history that spans batches is compacted and carried over."""

    @F.arrow_udtf(returnType=output_schema)
    class ScanHistories:
        def __init__(self):
            self.unfinished: list[pa.Table] = []

        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            table = pa.concat_tables(
                [*self.unfinished, pa.table(batch).drop_columns("team")]
            )
            history_ids = _history_ids(table)
            last_history_start = history_ids.searchsorted(history_ids[-1])
            self.unfinished = [matcher.witnesses(table[last_history_start:])]
            if last_history_start:
                yield summarize(table[:last_history_start])

        def terminate(self) -> Iterator[pa.Table]:
            yield from map(summarize, self.unfinished)

    # Spark creates a new UDTF instance per partition key, so partition by a hash bucket of many users.
    num_buckets = USER_GROUPS_PER_TASK * int(
        events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucketed_df = events.withColumn(
        "team", F.pmod(F.xxhash64("user", "slice"), F.lit(num_buckets))
    )
    return ScanHistories(
        bucketed_df.asTable().partitionBy("team").orderBy("user", "slice", "at")
    )


def _aggregate_by_triple(path_counts: DataFrame, matcher: FunnelMatcher) -> DataFrame:
    num_steps = max(matcher.steps, 1)
    step_exprs = (
        f"id div {num_steps ** (3 - position)} % {num_steps} AS step_{position}"
        for position in (1, 2, 3)
    )
    triples = path_counts.sparkSession.range(
        num_steps**3, numPartitions=1
    ).selectExpr(*step_exprs)
    triples = triples.filter(
        "step_1 != step_2 AND step_2 != step_3 AND step_1 != step_3"
    )
    steps = [F.col(name) for name in triples.columns]
    for depth in (1, 2, 3):
        user_counts = path_counts.withColumnRenamed("users", f"users_{depth}")
        triples = (
            triples.withColumn("path", matcher.path(*steps[:depth]))
            .join(user_counts, "path", "left")
            .drop("path")
        )
    return triples.fillna(0)


def _history_ids(events: pa.Table) -> np.ndarray:
    users = events["user"]
    user_ids = np.append(0, pc.not_equal(users[1:], users[:-1]).to_numpy().cumsum())
    return _consecutive_group_ids(user_ids, events["slice"].to_numpy())


def _consecutive_group_ids(*columns: np.ndarray) -> np.ndarray:
    """Assign a zero-based ID to each run of consecutive rows that are equal in all columns."""
    return np.append(
        0, np.any([column[1:] != column[:-1] for column in columns], axis=0).cumsum()
    )
