"""Queries that parse, enrich and count individual requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitprint.features import events, vocabulary
from visitprint.functions.referers import split_referer
from visitprint.functions.sql import register_functions
from visitprint.learning.labels import join_labels
from visitprint.plans.sql_fragments import (
    LEVELS_CTE,
    SCORING_REQUESTS_CTE,
    TRAIN_CTE,
    VECTORS_CTE,
    category_level_expr,
    enriched_events_sql,
)
from visitprint.sources.schemas import REQUEST_COLUMNS
from visitprint.sources.tables import Tables


def parse_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct user-agent record with its browser, OS and request count."""
    user_agent_counts = _count_requests_by_value(
        Tables(spark, folder).train_log, "user_agent"
    )
    return events.with_user_agent_columns(user_agent_counts).select(
        "user_agent", "parsed", "browser", "os", "requests"
    )


PARSED_USER_AGENTS_SQL = f"""WITH {TRAIN_CTE}
SELECT user_agent, parsed, browser, os, count(*) AS requests FROM train WHERE user_agent IS NOT NULL GROUP BY ALL"""


def expand_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten user-agent records, including nested fields, and count requests and users per field and value."""
    return events.agent_field_counts(Tables(spark, folder).train_log)


USER_AGENT_FIELDS_SQL = f"""WITH RECURSIVE {TRAIN_CTE},
nodes(user_agent, field, node) AS (
    SELECT user_agent, NULL::VARCHAR, record::JSON FROM train_agents WHERE record IS NOT NULL
    UNION ALL
    SELECT user_agent, concat_ws('.', field, key), node -> ('/' || key)
    FROM (SELECT *, unnest(json_keys(node)) AS key FROM nodes)
), leaves AS (
    SELECT DISTINCT user_agent, field,
        CASE json_type(node) WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'none'
            WHEN 'ARRAY' THEN 'list' ELSE 'number' END AS kind,
        CASE WHEN kind IN ('none', 'list') THEN '' WHEN kind = 'boolean' THEN if(node = 'true', 'True', 'False')
            ELSE node ->> '$' END AS value
    FROM nodes WHERE json_type(node) != 'OBJECT'
)
SELECT field, kind, value, count(*) AS requests, count(DISTINCT user_id) AS users
FROM train_log JOIN leaves USING (user_agent) GROUP BY ALL"""


def split_referers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct referer with its domain, path and request count."""
    referer_counts = _count_requests_by_value(
        Tables(spark, folder).train_log, "referer"
    )
    return referer_counts.withColumns(split_referer(F.col("referer"))).select(
        "referer", "referer_domain", "referer_path", "requests"
    )


SPLIT_REFERERS_SQL = f"""WITH {TRAIN_CTE}
SELECT referer, domain AS referer_domain, path AS referer_path, count(*) AS requests
FROM train WHERE referer IS NOT NULL GROUP BY ALL"""


def parse_request_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each request's raw timestamp into epoch seconds, a UTC timestamp, an hour and a weekday."""
    parsed_requests = events.with_time_columns(Tables(spark, folder).train_log)
    return parsed_requests.select(
        "user_id", "request_ts", "seconds", "request_time", "hour", "weekday"
    )


REQUEST_TIMES_SQL = f"WITH {TRAIN_CTE} SELECT user_id, request_ts, seconds, request_time, hour, weekday FROM train"


def enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the training log into events and enrich them with page vectors and geo data."""
    tables = Tables(spark, folder)
    return events.enrich_events(
        tables.train_log, tables.referer_vectors, tables.geo_info
    )


ENRICHED_EVENTS_SQL = f"WITH {TRAIN_CTE}, {VECTORS_CTE} {enriched_events_sql('train')}"


def label_events(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the training requests to their users' label rows, keeping unlabelled requests."""
    tables = Tables(spark, folder)
    return join_labels(tables.train_log, tables.train_labels).select(
        *REQUEST_COLUMNS, "label_order", "target"
    )


LABELLED_EVENTS_SQL = """
SELECT train_log.*, row_order AS label_order, target FROM train_log LEFT JOIN train_labels USING (user_id)"""


def build_scoring_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the roster users' requests, with domain, browser and OS mapped to the training vocabularies."""
    tables = Tables(spark, folder)
    requests = events.filter_to_roster(tables.test_log, tables.test_users)
    return vocabulary.with_bucketed_categories(
        requests, vocabulary.fit_levels(tables.train_log)
    ).drop("geo_id", "user_agent")


SCORING_EVENTS_SQL = f"""WITH {TRAIN_CTE}, {SCORING_REQUESTS_CTE}
SELECT user_id, request_ts, referer, {category_level_expr("domain", "domain")} AS domain_top,
    {category_level_expr("browser", "browser")} AS browser_top, {category_level_expr("os", "os")} AS os_top
FROM listed"""


def count_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every domain, browser and OS by frequency, with the cumulative traffic coverage at each rank."""
    return vocabulary.rank_values(
        vocabulary.value_counts(Tables(spark, folder).train_log)
    ).drop("share")


CATEGORY_COUNTS_SQL = f"""WITH {TRAIN_CTE}
SELECT *, sum(requests) OVER (PARTITION BY field ORDER BY rank) / sum(requests) OVER (PARTITION BY field) AS coverage
FROM train_counts"""


def get_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-10 domain, browser and OS vocabularies, with a summary of each level."""
    return vocabulary.top_categories(Tables(spark, folder).train_log)


TOP_CATEGORIES_SQL = f"WITH {TRAIN_CTE}, {LEVELS_CTE} FROM levels"


def _count_requests_by_value(log: DataFrame, column: str) -> DataFrame:
    return (
        events.drop_null_keys(log, column)
        .groupBy(column)
        .agg(F.count("*").alias("requests"))
    )


def compute_weekly_domain_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate requests, users, paths and night-time request share by UTC week and domain, using Spark SQL."""
    register_functions(spark)
    return spark.sql(
        """SELECT week_start(request_time) AS week_start, referer_domain, count(*) AS requests,
            count(DISTINCT user_id) AS users, count(DISTINCT referer_path) AS paths, avg(int(hour < 6)) AS night_share
        FROM {log}, LATERAL split_referer(referer), LATERAL decode_time(request_ts) GROUP BY 1, 2""",
        log=Tables(spark, folder).train_log,
    )


WEEKLY_DOMAIN_TRAFFIC_SQL = f"""WITH {TRAIN_CTE}
SELECT date_trunc('week', request_time)::DATE AS week_start, domain AS referer_domain, count(*) AS requests,
    count(DISTINCT user_id) AS users, count(DISTINCT path) AS paths, avg((hour < 6)::INT) AS night_share
FROM train GROUP BY 1, 2"""
