"""Per-user geographic and local-time features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitprint.features.events import drop_null_keys, filter_timed_requests
from visitprint.functions.times import valid_timezone_or_null, to_local_time
from visitprint.operators.lookups import fanout_join
from visitprint.operators.ordering import most_frequent
from visitprint.operators.workspace import checkpoint


def geo_features(log: DataFrame, geo: DataFrame) -> DataFrame:
    """Compute each user's most frequent country and region, and their distinct location and country counts.

    A request counts once per matching geo row with a non-null country. The aggregation rolls up in stages
    (location, region, country, user), so tasks only process a user's partial aggregates.
    """
    geo_counts = (
        drop_null_keys(geo, "geo_id", "country_id")
        .groupBy("geo_id", "country_id", "region_id")
        .count()
    )
    visits = (
        drop_null_keys(log)
        .groupBy("user_id", "geo_id")
        .agg(F.count("*").alias("requests"))
    )
    joined = fanout_join(visits, geo_counts, "geo_id", traffic=log)
    weighted_visits = checkpoint(
        joined.withColumn("pairs", F.col("requests") * F.col("count"))
    )
    matched_geo_id = F.when(F.col("country_id").isNotNull(), F.col("geo_id"))
    location_counts = weighted_visits.groupBy("user_id").agg(
        F.count_distinct(matched_geo_id).alias("places")
    )
    user_stats = (
        weighted_visits.groupBy("user_id", "country_id", "region_id")
        .agg(F.sum("pairs").alias("pairs"))
        .groupBy("user_id", "country_id")
        .agg(
            F.sum("pairs").alias("pairs"),
            most_frequent("pairs", "region_id")["region_id"].alias("region_id"),
        )
        .groupBy("user_id")
        .agg(
            F.zeroifnull(F.sum("pairs")).alias("located"),
            F.count("country_id").alias("countries"),
            most_frequent("pairs", "country_id", "region_id", "pairs").alias("main"),
        )
    )
    return user_stats.join(location_counts, "user_id").selectExpr(
        "user_id",
        "located",
        "places",
        "countries",
        "main.country_id AS main_country",
        "main.pairs / located AS main_share",
        "main.region_id AS main_region",
    )


def local_hour_shares(log: DataFrame, geo: DataFrame) -> DataFrame:
    """Compute each user's `requests` and `share` per `local_hour` in the request's time zone (UTC if unknown)."""
    timezones = geo.groupBy(
        "geo_id",
        valid_timezone_or_null(geo.sparkSession, F.col("timezone")).alias("zone"),
    ).count()
    events = fanout_join(
        filter_timed_requests(drop_null_keys(log)), timezones, "geo_id", traffic=log
    )
    local_hour = F.hour(to_local_time(F.col("request_time"), F.col("zone"))).alias(
        "local_hour"
    )
    hourly_counts = events.groupBy("user_id", local_hour).agg(
        F.sum(F.coalesce("count", F.lit(1))).alias("requests")
    )
    return hourly_counts.withColumn(
        "share",
        F.col("requests") / F.sum("requests").over(Window.partitionBy("user_id")),
    )
