"""Build the feature matrix. Training and scoring share this code and the same layout."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitprint.features.activity import time_aggregates
from visitprint.features.events import (
    drop_null_keys,
    parse_requests,
    filter_to_roster,
    weight_by_join_fanout,
)
from visitprint.features.layout import CALENDAR_SIZES, FeatureLayout, FeatureSlot
from visitprint.features.shares import crosstab_aggregates, row_share_sql
from visitprint.features.topics import PageVectors
from visitprint.features.vocabulary import FIELD_COLUMNS, level_index
from visitprint.operators.lookups import lookup_join
from visitprint.operators.workspace import materialize
from visitprint.sources.schemas import ROW_ORDER


class VectorBlock(NamedTuple):
    """Page `vectors` and the per-user `statistics` computed from them (None if there are no components)."""

    vectors: PageVectors
    statistics: DataFrame | None


def user_features(
    log: DataFrame,
    vectors: DataFrame,
    geo: DataFrame,
    layout: FeatureLayout,
    pages: VectorBlock | None = None,
) -> DataFrame:
    """Build one row per user with requests, containing `user_id` and every layout slot. Undefined values are 0.

    Seven blocks are sums and share one aggregation, which is partially aggregated before the shuffle. The vector block
    is built from user-page pairs, which takes a second scan of the events but no parsing. Pass `pages` to reuse an
    existing result of `build_vector_block`.
    """
    page_vectors, vector_stats = pages or build_vector_block(
        log, vectors, geo, layout.components
    )
    return _build_feature_columns(
        aggregate_user_totals(encode_events(log, geo, layout), page_vectors, layout),
        vector_stats,
        layout,
    )


def build_vector_block(
    log: DataFrame, vectors: DataFrame, geo: DataFrame, components: Sequence[str]
) -> VectorBlock:
    """Build the vector block of `user_features`. It needs no vocabulary, so it can run before one is fitted."""
    requests = drop_null_keys(log).select("user_id", "referer", "geo_id")
    page_vectors = PageVectors(vectors, components)
    return VectorBlock(
        page_vectors,
        _aggregate_visit_vectors(
            weight_by_join_fanout(requests, geo, "geo_id"), page_vectors
        ),
    )


def aggregate_user_totals(
    events: DataFrame, vectors: PageVectors, layout: FeatureLayout, *extra_aggs: Column
) -> DataFrame:
    """Aggregate `encode_events` output into per-user totals for all non-vector blocks, plus any `extra_aggs`."""
    sizes = _block_sizes(layout)
    aggregates = [
        F.sum("weight").alias("requests_count"),
        F.expr("sum(weight) FILTER (WHERE seconds IS NOT NULL) AS ts_count"),
        *time_aggregates("weight"),
        *(
            aggregate
            for block, size in sizes.items()
            for aggregate in crosstab_aggregates(block, range(size), "weight")
        ),
    ]
    return vectors.weigh(events).groupBy("user_id").agg(*aggregates, *extra_aggs)


def merge_totals(totals: DataFrame, layout: FeatureLayout, *sum_cols: str) -> DataFrame:
    """Merge partial `aggregate_user_totals` results into one row per user, as if aggregated in a single pass."""
    sizes = _block_sizes(layout)
    merge_exprs = {
        name: f"sum({name})" for name in ("requests_count", "ts_count", *sum_cols)
    } | {
        "ts_mean": "sum(ts_mean * ts_count) / sum(ts_count)",
        "ts_min": "min(ts_min)",
        "ts_max": "max(ts_max)",
        "ts_range": "max(ts_max) - min(ts_min)",
    }
    for block, size in sizes.items():
        counts_sql = ", ".join(f"sum({block}_counts[{index}])" for index in range(size))
        merge_exprs[f"{block}_counts"] = f"cast(array({counts_sql}) AS array<bigint>)"
        merge_exprs[f"{block}_total"] = f"sum({block}_total)"
    return totals.groupBy("user_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in merge_exprs.items())
    )


def features_from_totals(
    totals: DataFrame, visits: DataFrame, vectors: PageVectors, layout: FeatureLayout
) -> DataFrame:
    """Build `user_features` from `aggregate_user_totals` and the same users' visits (`user_id`, `referer`, `weight`)."""
    return _build_feature_columns(
        totals, _aggregate_visit_vectors(visits, vectors), layout
    )


def build_scoring_features(
    log: DataFrame,
    roster: DataFrame,
    vectors: DataFrame,
    geo: DataFrame,
    layout: FeatureLayout,
) -> DataFrame:
    """Build one feature row per roster row, filled with zeros for users without requests.

    Levels unseen in training have no column but still count towards the totals, so a block may sum to less than 1.
    """
    features = materialize(
        user_features(filter_to_roster(log, roster), vectors, geo, layout)
    )
    return reindex_to_roster(features, roster).fillna(0)


def reindex_to_roster(users: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per roster row, including duplicate and null ids, with nulls where `users` has no match."""
    return lookup_join(roster.select(ROW_ORDER, "user_id"), users, "user_id").select(
        ROW_ORDER, *users.columns
    )


def encode_events(log: DataFrame, geo: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Parse user requests into `referer`, time columns, category indices and a `weight` for duplicate geo keys."""
    encoded_cols = [
        level_index(F.col(column), layout.levels[field]).alias(field)
        for field, column in FIELD_COLUMNS.items()
    ]
    parsed = parse_requests(drop_null_keys(log))
    events = parsed.select(
        "user_id", "referer", "geo_id", "seconds", *CALENDAR_SIZES, *encoded_cols
    )
    return weight_by_join_fanout(events, geo, "geo_id").drop("geo_id")


def assemble_features(layout: FeatureLayout) -> Column:
    """Assemble the used slots into a single `features` array, in model input order."""
    return F.expr(
        f"array({', '.join(f'double({slot.name})' for slot in layout.features)}) AS features"
    )


def melt_features(
    features: DataFrame, layout: FeatureLayout, *id_cols: str
) -> DataFrame:
    """Unpivot the matrix to one row per cell: `id_cols`, the slot's `position` among all slots, and its `value`."""
    values_sql = ", ".join(f"double({slot.name})" for slot in layout.slots)
    return features.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS (position, value)"
    )


def _aggregate_visit_vectors(
    visits: DataFrame, vectors: PageVectors
) -> DataFrame | None:
    return vectors.describe(visits) if vectors.components else None


def _build_feature_columns(
    totals: DataFrame, pages: DataFrame | None, layout: FeatureLayout
) -> DataFrame:
    users = totals if pages is None else totals.join(pages, "user_id")
    return users.selectExpr(
        "user_id", *(f"{_slot_value_sql(slot)} AS {slot.name}" for slot in layout.slots)
    )


def _block_sizes(layout: FeatureLayout) -> dict[str, int]:
    return {
        **{field: len(layout.levels[field]) for field in FIELD_COLUMNS},
        **CALENDAR_SIZES,
    }


def _slot_value_sql(slot: FeatureSlot) -> str:
    if slot.feature is None:
        return "0D"
    if slot.level is not None:
        return row_share_sql(
            f"{slot.block}_counts[{slot.level}]", f"{slot.block}_total"
        )
    return (
        slot.name
        if slot.block == "activity"
        else f"coalesce(nanvl({slot.name}, 0D), 0D)"
    )
