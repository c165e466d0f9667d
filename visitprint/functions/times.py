"""Convert epoch seconds to UTC and local timestamps, independently of the session time zone."""

import zoneinfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from visitprint.functions.values import floor_scaled

# The range of a 64-bit nanosecond timestamp. Epoch milliseconds logged by mistake exceed it and become null.
MAX_EPOCH_SECONDS = 9_223_372_036

# IANA names that Spark resolves although the JVM omits them from its available zone IDs.
SHORT_ZONE_NAMES = ("EST", "HST", "MST")

EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC TIMESTAMP_NTZ, floored to microseconds. Out-of-range values become null."""
    timestamp = F.timestamp_add(
        "MICROSECOND", floor_scaled(seconds, 1_000_000), F.expr(EPOCH_SQL)
    )
    return F.when(F.abs(seconds) <= MAX_EPOCH_SECONDS, timestamp)


def ntz_to_instant(moment: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to an instant, as watermarks require. A cast would apply the session time zone."""
    return F.timestamp_seconds((moment - F.expr(EPOCH_SQL)).cast("decimal(20, 6)"))


def instant_to_ntz(instant: Column) -> Column:
    """Convert an instant to a UTC TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(EPOCH_SQL))


def calendar_parts(moment: Column) -> dict[str, Column]:
    """Return a timestamp's hour (0 to 23) and weekday (Monday is 0) as a mapping for `withColumns`."""
    return {"hour": F.hour(moment), "weekday": F.weekday(moment)}


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which depends on the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(moment), moment.cast("date").cast("timestamp_ntz")
    )


def week_start(moment: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return F.date_sub(moment.cast("date"), F.weekday(moment))


def valid_timezone_or_null(spark: SparkSession, timezone: Column) -> Column:
    """Return `timezone` if it exactly matches an IANA time zone name that Spark can resolve, otherwise null."""
    jvm_zones = spark._jvm.java.lang.String.join(
        ",", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    valid_zones = sorted(
        zoneinfo.available_timezones() & {*jvm_zones, *SHORT_ZONE_NAMES}
    )
    return F.when(
        F.array_contains(F.split(F.lit(",".join(valid_zones)), ","), timezone), timezone
    )


def to_local_time(moment: Column, timezone: Column) -> Column:
    """Convert a UTC timestamp to local time, accounting for daylight saving. A null `timezone` defaults to UTC."""
    return F.convert_timezone(F.lit("UTC"), F.coalesce(timezone, F.lit("UTC")), moment)
