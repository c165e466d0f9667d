"""Map numbers, dates and timestamps to a common numeric axis for joins that compare by order or distance."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from visitprint.errors import InputError
from visitprint.functions.times import ntz_to_instant
from visitprint.functions.values import finite

MICROSECOND = timedelta(microseconds=1)

Distance = int | float | Decimal | timedelta


def to_axis_position(value: Column, data_type: DataType) -> Column:
    """Convert dates and timestamps to UTC epoch microseconds. Numbers are unchanged, but NaN and infinities become null."""
    match data_type:
        case TimestampType():
            return F.unix_micros(value)
        case TimestampNTZType() | DateType():
            return F.unix_micros(ntz_to_instant(value.cast("timestamp_ntz")))
        case DoubleType() | FloatType():
            return finite(value)
        case NumericType():
            return value
    raise InputError(f"Values of type {data_type.simpleString()} have no distance")


def to_axis_distance(distance: Distance) -> int | float | Decimal:
    """Convert a distance to the unit used by `to_axis_position`."""
    return distance // MICROSECOND if isinstance(distance, timedelta) else distance


def add_distance(value: Column, distance: Distance) -> Column:
    """Add a distance to a number or timestamp. Unlike Spark's day-time intervals, a day is 24 hours in any time zone."""
    if isinstance(distance, timedelta):
        return value + F.make_interval(
            secs=F.lit(Decimal(to_axis_distance(distance)).scaleb(-6))
        )
    return value + F.lit(distance)
