"""Running per-user features and hourly data quality metrics. Hot keys are pre-aggregated before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.features.events import (
    drop_null_keys,
    clean_vectors,
    parse_requests,
    filter_timed_requests,
    with_time_columns,
)
from visitprint.features.shares import crosstab_aggregates
from visitprint.features.vocabulary import FIELD_COLUMNS, OTHER_LEVEL, level_index
from visitprint.functions.times import hour_start
from visitprint.operators.frames import union_all
from visitprint.operators.lookups import WAYS, LookupJoin, fanout_join, find_hot_keys
from visitprint.operators.moments import deviation, merge_moments, moments
from visitprint.operators.workspace import materialize
from visitprint.quality.inputs import flag_missing_data
from visitprint.sources.folders import write_or_verify_metadata
from visitprint.sources.schemas import select_components
from visitprint.streaming.base import Feed, StatefulAggregationJob, BatchAggregationJob

MISSING_DATA_FLAGS = ("no_user", "no_domain", "no_vector", "no_geo")


class UserStatsStream(BatchAggregationJob):
    """Tracks per-user request count, time range, and page vector mean and standard deviation. Nulls default to 0."""

    def __init__(self, feed: Feed, folder: str, vectors: DataFrame):
        super().__init__(feed, folder)
        self.vectors = vectors
        self.components = select_components(vectors)

    def summarize(self, requests: DataFrame) -> DataFrame:
        requests = drop_null_keys(requests)
        # Duplicate vector rows fan out the join, so count requests from separate rows to avoid overcounting.
        request_rows = with_time_columns(requests).select(
            "user_id", "seconds", F.lit(True).alias("is_request")
        )
        vector_rows = fanout_join(
            requests.select("user_id", "referer"),
            clean_vectors(self.vectors),
            "referer",
            "inner",
        )
        rows = union_all([request_rows, materialize(vector_rows.drop("referer"))])
        rows = LookupJoin("user_id", find_hot_keys(requests, "user_id")).with_ways(rows)
        # For low-volume users, partial aggregates are larger than the raw rows, so shuffle the raw rows instead.
        splits = rows.filter(F.col(WAYS) == 1).repartition("user_id"), rows.filter(
            F.col(WAYS) > 1
        )
        agg_exprs = F.count("is_request").alias("requests"), *map(
            moments, ["seconds", *self.components]
        )
        return union_all(split.groupBy("user_id").agg(*agg_exprs) for split in splits)

    def merge(self, partial_aggregates: DataFrame) -> DataFrame:
        return merge_moments(
            partial_aggregates,
            "user_id",
            ["seconds", *self.components],
            F.sum("requests").alias("requests"),
        )

    def result(self) -> DataFrame:
        time_stats = (
            F.zeroifnull(f"seconds.{stat}").alias(f"ts_{stat}")
            for stat in ("mean", "min", "max")
        )
        means = F.array(
            *(F.zeroifnull(f"{name}.mean") for name in self.components)
        ).alias("component_means")
        stddevs = F.array(
            *(F.zeroifnull(deviation(name)) for name in self.components)
        ).alias("component_stds")
        return self.table.read().select(
            "user_id", "requests", *time_stats, means, stddevs
        )


class CategorySharesStream(StatefulAggregationJob):
    """Tracks per-user domain, browser and OS shares. The vocabularies must not change across restarts."""

    keys = ("user_id",)

    def __init__(self, feed: Feed, folder: str, levels: Mapping[str, Sequence[str]]):
        super().__init__(feed, folder)
        self.levels = {
            field: sorted({*levels[field], OTHER_LEVEL}) for field in FIELD_COLUMNS
        }
        write_or_verify_metadata(feed.spark, self.levels, f"{folder}/levels")

    def aggregate(self, requests: DataFrame) -> DataFrame:
        index_cols = [
            level_index(F.col(column), self.levels[field]).alias(field)
            for field, column in FIELD_COLUMNS.items()
        ]
        agg_exprs = [
            expr
            for field, levels in self.levels.items()
            for expr in crosstab_aggregates(field, range(len(levels)))
        ]
        return (
            parse_requests(drop_null_keys(requests))
            .select("user_id", *index_cols)
            .groupBy("user_id")
            .agg(*agg_exprs)
        )

    def result(self) -> DataFrame:
        """Return `requests` and `share` for each user, `field` and `level` with at least one request."""
        level_structs = [
            F.struct(
                F.lit(field).alias("field"),
                F.lit(level).alias("level"),
                F.expr(f"{field}_counts[{index}] AS requests"),
                F.expr(f"{field}_counts[{index}] / {field}_total AS share"),
            )
            for field, levels in self.levels.items()
            for index, level in enumerate(levels)
        ]
        return (
            self.table.read()
            .select("user_id", F.inline(F.array(*level_structs)))
            .filter("requests > 0")
        )


class HourlyQualityStream(BatchAggregationJob):
    """Counts requests per UTC hour, and how many are missing a user, domain, page vector or geolocation."""

    keys = ("hour_start",)

    def __init__(self, feed: Feed, folder: str, vectors: DataFrame, geo: DataFrame):
        super().__init__(feed, folder)
        self.vectors, self.geo = vectors, geo

    def summarize(self, requests: DataFrame) -> DataFrame:
        flagged = flag_missing_data(
            filter_timed_requests(requests), self.vectors, self.geo, traffic=requests
        )
        return flagged.groupBy(
            hour_start(F.col("request_time")).alias("hour_start")
        ).agg(
            F.count("*").alias("requests"),
            *(F.count_if(flag).alias(flag) for flag in MISSING_DATA_FLAGS),
        )

    def merge(self, partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in ("requests", *MISSING_DATA_FLAGS))
        )
