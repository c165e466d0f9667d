"""Parse raw requests into events and enrich them with page vectors and geo data.

Join keys match as exact strings and null keys never match. Duplicate lookup keys fan out the matching requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.functions.agents import expand_user_agent, parse_user_agent
from visitprint.functions.referers import referer_domain, split_referer
from visitprint.functions.times import calendar_parts, epoch_to_timestamp
from visitprint.functions.values import finite, to_number
from visitprint.operators.lookups import fanout_join, lookup_join
from visitprint.sources.schemas import select_components

EVENT_COLUMNS = (
    "user_id",
    "referer",
    "geo_id",
    "referer_domain",
    "referer_path",
    "browser",
    "os",
    "seconds",
    "request_time",
    "hour",
    "weekday",
)
GEO_COLUMNS = ("country_id", "region_id", "timezone")


def drop_null_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any of the key columns (`user_id` by default)."""
    return rows.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys or ["user_id"])
    )


def with_time_columns(log: DataFrame) -> DataFrame:
    """Add `seconds`, the UTC `request_time`, `hour` and `weekday`. Invalid values become null."""
    return (
        log.withColumn("seconds", to_number(F.col("request_ts")))
        .withColumn("request_time", epoch_to_timestamp(F.col("seconds")))
        .withColumns(calendar_parts(F.col("request_time")))
    )


def filter_timed_requests(log: DataFrame) -> DataFrame:
    """Keep requests with a valid timestamp and add the same columns as `with_time_columns`."""
    # Predicate pushdown would duplicate the parsing in a filter; explode drops the nulls after a single parse.
    return (
        log.withColumn("seconds", to_number(F.col("request_ts")))
        .withColumn("request_time", epoch_to_timestamp(F.col("seconds")))
        .withColumn(
            "request_time",
            F.expr("explode(if(request_time IS NULL, NULL, array(request_time)))"),
        )
        .withColumns(calendar_parts(F.col("request_time")))
    )


def with_user_agent_columns(log: DataFrame) -> DataFrame:
    """Add `parsed`, `browser` and `os` from the user-agent record."""
    return (
        log.withColumn("_agent", parse_user_agent(F.col("user_agent")))
        .select("*", "_agent.*")
        .drop("_agent")
    )


def parse_requests(log: DataFrame) -> DataFrame:
    """Add all parsed columns. Spark's column pruning skips the parsing of unused ones."""
    return with_time_columns(
        with_user_agent_columns(log).withColumns(split_referer(F.col("referer")))
    )


def count_domain_visits(log: DataFrame) -> DataFrame:
    """Count `requests` per user and `domain`."""
    visits = drop_null_keys(log).groupBy(
        "user_id", referer_domain(F.col("referer")).alias("domain")
    )
    return visits.agg(F.count("*").alias("requests"))


def agent_field_counts(log: DataFrame) -> DataFrame:
    """Count requests and distinct users for each `field`, `kind` and `value` in the user-agent records."""
    return (
        log.groupBy("user_agent", "user_id")
        .count()
        .select("user_id", "count", F.inline(expand_user_agent(F.col("user_agent"))))
        .groupBy("field", "kind", "value")
        .agg(
            F.sum("count").alias("requests"), F.count_distinct("user_id").alias("users")
        )
    )


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop page vectors with a null `referer` and replace NaN and infinite components with null."""
    components = [
        finite(F.col(name)).alias(name) for name in select_components(vectors)
    ]
    return drop_null_keys(vectors, "referer").select("referer", *components)


def join_vectors(events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the page-vector components by joining on the full `referer` URL."""
    return fanout_join(events, clean_vectors(vectors), "referer")


def join_geo(
    events: DataFrame, geo: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Add the country, region and time zone by joining on `geo_id`."""
    return fanout_join(events, geo, "geo_id", traffic=traffic)


def filter_to_roster(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep requests from users in the roster. Duplicate roster entries do not duplicate requests."""
    return lookup_join(log, roster.select("user_id").distinct(), "user_id", "left_semi")


def enrich_events(log: DataFrame, vectors: DataFrame, geo: DataFrame) -> DataFrame:
    """Parse and enrich requests, returning one row per request and combination of matching vector and geo rows."""
    events = parse_requests(log).select(*EVENT_COLUMNS)
    joined = join_geo(join_vectors(events, vectors), geo, traffic=log)
    return joined.select(*EVENT_COLUMNS, *select_components(vectors), *GEO_COLUMNS)


def weight_by_join_fanout(events: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Multiply `weight` by the row count a left join to `lookup` would produce. Only duplicate keys need joining."""
    return weight_by_duplicate_keys(events, find_duplicate_keys(lookup, key), key)


def find_duplicate_keys(lookup: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur more than once in `lookup`, with their occurrence counts."""
    return _count_duplicates(drop_null_keys(lookup, key).select(key)).filter(
        "_copies > 1"
    )


def weight_by_duplicate_keys(
    events: DataFrame, duplicate_keys: DataFrame, key: str
) -> DataFrame:
    """Like `weight_by_join_fanout`, but takes a `find_duplicate_keys` result that can be reused across joins."""
    return _apply_duplicate_weight(lookup_join(events, duplicate_keys, key))


def join_vectors_weighted(events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Like `join_vectors`, but identical vector rows multiply `weight` instead of duplicating the event."""
    return join_deduplicated_vectors(events, deduplicate_vectors(vectors))


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return the distinct rows of `clean_vectors`, with their occurrence counts."""
    return _count_duplicates(clean_vectors(vectors))


def join_deduplicated_vectors(
    events: DataFrame, deduplicated_vectors: DataFrame
) -> DataFrame:
    """Like `join_vectors_weighted`, but takes a `deduplicate_vectors` result that can be reused across joins."""
    return _apply_duplicate_weight(fanout_join(events, deduplicated_vectors, "referer"))


def _count_duplicates(lookup: DataFrame) -> DataFrame:
    return lookup.groupBy(*lookup.columns).agg(F.count("*").alias("_copies"))


def _apply_duplicate_weight(joined: DataFrame) -> DataFrame:
    weight = F.col("weight") if "weight" in joined.columns else F.lit(1)
    return joined.withColumn("weight", weight * F.coalesce("_copies", F.lit(1))).drop(
        "_copies"
    )
