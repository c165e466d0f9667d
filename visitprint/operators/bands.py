"""Band (range) joins that avoid the nested loop join Spark would otherwise use for a non-equi condition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitprint.errors import InputError
from visitprint.operators.axes import (
    Distance,
    to_axis_distance,
    to_axis_position,
    add_distance,
)
from visitprint.operators.frames import union_all
from visitprint.operators.lookups import fanout_join, lookup_join
from visitprint.operators.ordering import add_running_totals
from visitprint.operators.workspace import checkpoint

BIN_COLUMN = "_bin"

# Sort order for sweep-line events with equal values, chosen so that both band bounds are inclusive.
LOWER_END, POINT, CENTRE, UPPER_END = range(4)


def band_join(
    left: DataFrame,
    right: DataFrame,
    value: str,
    anchor: str,
    low: Distance,
    high: Distance,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on the keys `on` and have the left `value` between `anchor + low` and `anchor + high`.

    Values are numbers or timestamps; null, NaN and infinite values never match. The axis is split into bins as wide as
    the band, and each right row is replicated to the two bins its band overlaps, so an equi-join compares about twice
    as many pairs as it returns. For batch inputs, skewed bins are split across tasks.

    In a stream-stream join, `value` and `anchor` must be the event-time columns. Spark then evicts a row from state
    once the other side's watermark rules out further matches. To spread a hot key in a stream, add a column to `on`.
    """
    if high < low:
        raise InputError("A band cannot end before it starts")
    bin_width = to_axis_distance(high - low) or 1

    def get_bin(point: Column, df: DataFrame) -> Column:
        return F.floor(
            to_axis_position(point, df.select(point).schema[0].dataType).cast("double")
            / float(bin_width)
        )

    start = add_distance(F.col(anchor), low)
    end = add_distance(F.col(anchor), high)
    points = left.withColumn(BIN_COLUMN, get_bin(F.col(value), left))
    bands = right.withColumn(
        BIN_COLUMN, F.explode(F.sequence(get_bin(start, right), get_bin(end, right)))
    )
    in_band = (F.col(value) >= start) & (F.col(value) <= end)
    if left.isStreaming or right.isStreaming:
        return points.join(bands, [*on, BIN_COLUMN]).filter(in_band).drop(BIN_COLUMN)

    def add_join_key(df: DataFrame) -> DataFrame:
        return df.dropna(subset=[*on, BIN_COLUMN]).withColumn(
            BIN_COLUMN, F.to_json(F.struct(*on, BIN_COLUMN))
        )

    pairs = (
        fanout_join(
            add_join_key(points), add_join_key(bands).drop(*on), BIN_COLUMN, "inner"
        )
        .filter(in_band)
        .drop(BIN_COLUMN)
    )
    return pairs.select(*on, *pairs.drop(*on).columns)


def summarize_band_neighbours(
    centres: DataFrame, points: DataFrame, value: str, distance: Distance
) -> DataFrame:
    """Summarize the band join matches for each distinct `value` in `centres` without materializing the pairs.

    `candidates` counts the rows of `points` whose `value` is at most `distance` away. `below` is the nearest of them at
    or below the centre and `above` the nearest strictly above it, as structs; null if there is none. Ties between rows
    with the same value go to the smallest, compared in column order. Null, NaN and infinite values are ignored.

    Equal values are pre-aggregated, so duplicates add no cost. The points and all band bounds are then sorted into
    equal-sized bins, and a band's count is the difference between the running totals at its bounds.
    """

    def filter_valid(df: DataFrame) -> DataFrame:
        return df.filter(
            to_axis_position(F.col(value), df.schema[value].dataType).isNotNull()
        )

    def make_event(kind: int, position: Column) -> Column:
        return F.struct(position.alias("at"), F.lit(kind).alias("kind"))

    centre = F.col("centre")
    band_events = (
        make_event(LOWER_END, add_distance(centre, -distance)),
        make_event(CENTRE, centre),
        make_event(UPPER_END, add_distance(centre, distance)),
    )
    bands = (
        filter_valid(centres)
        .select(F.col(value).alias("centre"))
        .distinct()
        .select(centre, F.inline(F.array(*band_events)))
    )
    distinct_points = (
        filter_valid(points)
        .groupBy(F.col(value).alias("at"))
        .agg(
            F.count("*").alias("rows"), F.min(F.struct(*points.columns)).alias("point")
        )
        .withColumns({"kind": F.lit(POINT), "rank": F.lit(1)})
    )
    events = checkpoint(
        union_all([bands, distinct_points]).fillna({"rows": 0, "rank": 0})
    )
    running_totals = checkpoint(
        add_running_totals(events, [], ["at", "kind"], ["rows", "rank"])
    )

    def get_total_at(column: str, kind: int) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(f"{column}_running")))

    lower_rank, centre_rank, upper_rank = (
        get_total_at("rank", kind) for kind in (LOWER_END, CENTRE, UPPER_END)
    )
    band_stats = (
        running_totals.filter(F.col("kind") != POINT)
        .groupBy("centre")
        .agg(
            (get_total_at("rows", UPPER_END) - get_total_at("rows", LOWER_END)).alias(
                "candidates"
            ),
            centre_rank.alias("gap"),
            (centre_rank > lower_rank).alias("has_below"),
            (centre_rank < upper_rank).alias("has_above"),
        )
    )
    gaps = _build_gap_intervals(running_totals.filter(F.col("kind") == POINT))
    neighbour_cols = (
        F.when(F.col(f"has_{side}"), F.col(side)).alias(side)
        for side in ("below", "above")
    )
    return lookup_join(band_stats, gaps, "gap").select(
        centre.alias(value), "candidates", *neighbour_cols
    )


def _build_gap_intervals(points: DataFrame) -> DataFrame:
    """Return the intervals between ranked points, numbered from 0, with the points `below` and `above` each one."""
    rank, gap = F.col("rank_running"), F.col("gap")
    return (
        points.withColumn("gap", F.explode(F.array(rank - 1, rank)))
        .groupBy("gap")
        .agg(
            F.max(F.when(gap == rank, F.col("point"))).alias("below"),
            F.max(F.when(gap < rank, F.col("point"))).alias("above"),
        )
    )
