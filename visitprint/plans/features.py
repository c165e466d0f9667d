"""Queries that build per-user features, from individual feature groups to the full feature matrix."""

from pyspark.sql import DataFrame, SparkSession

from visitprint.features import activity, matrix, places, shares, topics
from visitprint.features.layout import FeatureLayout, fit_layout
from visitprint.features.vocabulary import fit_ranked_domains
from visitprint.learning.labels import filter_labelled
from visitprint.operators.workspace import materialize, resolve_output_folder
from visitprint.plans.sql_fragments import (
    DOMAIN_EXPR,
    LABELS_CTE,
    LAYOUT_CTE,
    LEVELS_CTE,
    SCORING_MATRIX_CTES,
    TRAIN_CTE,
    TRAIN_UNPIVOT_CTE,
    TRAIN_MATRIX_CTES,
    VECTORS_CTE,
    category_level_expr,
)
from visitprint.sources.exports import read_features, write_features
from visitprint.sources.folders import write_metadata
from visitprint.sources.schemas import COMPONENTS, select_components
from visitprint.sources.tables import Tables

WIDE_VOCABULARY_SIZE = 1000


def fit_training_layout(tables: Tables) -> FeatureLayout:
    return fit_layout(tables.train_log, select_components(tables.referer_vectors))


def training_matrix(tables: Tables, layout: FeatureLayout) -> DataFrame:
    return matrix.user_features(
        tables.train_log, tables.referer_vectors, tables.geo_info, layout
    )


def roster_matrix(tables: Tables, layout: FeatureLayout) -> DataFrame:
    return matrix.build_scoring_features(
        tables.test_log,
        tables.test_users,
        tables.referer_vectors,
        tables.geo_info,
        layout,
    )


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature matrix for all users in the training log."""
    tables = Tables(spark, folder)
    return training_matrix(tables, fit_training_layout(tables))


USER_FEATURES_SQL = f"WITH {TRAIN_MATRIX_CTES} FROM train_matrix"


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build features for every roster row using the training layout."""
    tables = Tables(spark, folder)
    return roster_matrix(tables, fit_training_layout(tables))


SCORING_FEATURES_SQL = f"WITH {TRAIN_CTE}, {LEVELS_CTE}, {VECTORS_CTE}, {SCORING_MATRIX_CTES} FROM roster_matrix"


def fit_feature_layout(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save the feature layout, then reload it and return its features in order."""
    path = resolve_output_folder(spark, output, "layout")
    fit_layout(Tables(spark, folder).train_log).save(spark, path)
    return FeatureLayout.load(spark, path).to_frame(spark)


FEATURE_LAYOUT_SQL = f"WITH {TRAIN_CTE}, {LEVELS_CTE}, {LAYOUT_CTE} FROM layout"


def assemble_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training set, with a target and feature vector for each labelled user."""
    tables = Tables(spark, folder)
    return _build_labelled_examples(tables, fit_training_layout(tables))


TRAINING_SET_SQL = f"""WITH {TRAIN_MATRIX_CTES}, {TRAIN_UNPIVOT_CTE}, {LAYOUT_CTE}, {LABELS_CTE}
SELECT user_id, target, list(value ORDER BY position) AS features
FROM train_cells JOIN layout USING (slot) JOIN user_labels USING (user_id) GROUP BY ALL"""


def export_train_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the labelled users' features with readable names, then read back and return the non-zero values."""
    tables = Tables(spark, folder)
    path = resolve_output_folder(spark, output, "training features")
    layout = fit_training_layout(tables)
    write_features(_build_labelled_examples(tables, layout), layout.feature_names, path)
    return read_features(spark, path).filter("value != 0")


EXPORTED_FEATURES_SQL = f"""WITH {TRAIN_MATRIX_CTES}, {TRAIN_UNPIVOT_CTE}, {LAYOUT_CTE}, {LABELS_CTE}
SELECT user_id, position, feature, value
FROM train_cells JOIN layout USING (slot) JOIN user_labels USING (user_id) WHERE value != 0"""


def count_user_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Count each user's requests before and after fan-out from the lookup joins."""
    tables = Tables(spark, folder)
    return activity.request_counts(
        tables.train_log, tables.referer_vectors, tables.geo_info
    )


REQUEST_COUNTS_SQL = """
FROM (SELECT user_id, count(*) AS raw_requests FROM train_log GROUP BY ALL) JOIN (
    SELECT user_id, count(*) AS requests_count
    FROM train_log LEFT JOIN referer_vectors USING (referer) LEFT JOIN geo_info USING (geo_id) GROUP BY ALL
) USING (user_id)"""


def _shares_sql(name: str, level_expr: str, levels_query: str) -> str:
    return f"""WITH {TRAIN_CTE}, {LEVELS_CTE},
users AS (SELECT user_id, list({level_expr}) AS seen, count({level_expr}) AS total FROM train GROUP BY user_id)
SELECT user_id, level AS {name}, len(list_filter(seen, lambda value: value = level)) AS requests,
    requests / greatest(total, 1) AS share
FROM (SELECT *, unnest(({levels_query})) AS level FROM users) WHERE user_id IS NOT NULL AND level IS NOT NULL"""


def _category_shares_sql(field: str) -> str:
    return _shares_sql(
        field,
        category_level_expr(field, field),
        f"SELECT list(level) FROM levels WHERE field = '{field}'",
    )


def _calendar_shares_sql(date_part: str) -> str:
    return _shares_sql(
        date_part,
        date_part,
        f"SELECT list(DISTINCT {date_part}) FROM train WHERE user_id IS NOT NULL",
    )


def compute_domain_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's share of requests by domain, grouping those outside the top 10 into one category."""
    return shares.category_shares(Tables(spark, folder).train_log, "domain")


DOMAIN_SHARES_SQL = _category_shares_sql("domain")


def compute_browser_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's share of requests by browser, grouping those outside the top 10 into one category."""
    return shares.category_shares(Tables(spark, folder).train_log, "browser")


BROWSER_SHARES_SQL = _category_shares_sql("browser")


def compute_os_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's share of requests by OS, grouping those outside the top 10 into one category."""
    return shares.category_shares(Tables(spark, folder).train_log, "os")


OS_SHARES_SQL = _category_shares_sql("os")


def compute_device_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's share of requests by device type, as reported in the user-agent records."""
    device_shares = shares.agent_field_shares(
        Tables(spark, folder).train_log, "device.kind"
    )
    return device_shares.withColumnRenamed("level", "device")


_DEVICE_EXPR = "coalesce(record ->> '$.device.kind', 'unknown')"
_DEVICE_LEVEL_EXPR = f"""if({_DEVICE_EXPR} IN (
    SELECT {_DEVICE_EXPR} FROM train GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
), {_DEVICE_EXPR}, 'other')"""
DEVICE_SHARES_SQL = _shares_sql(
    "device",
    _DEVICE_LEVEL_EXPR,
    f"SELECT list(DISTINCT {_DEVICE_LEVEL_EXPR}) FROM train",
)


def compute_hour_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's share of requests by UTC hour of the day."""
    return shares.calendar_shares(Tables(spark, folder).train_log, "hour")


HOUR_SHARES_SQL = _calendar_shares_sql("hour")


def compute_weekday_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's share of requests by UTC day of the week."""
    return shares.calendar_shares(Tables(spark, folder).train_log, "weekday")


WEEKDAY_SHARES_SQL = _calendar_shares_sql("weekday")


def compute_wide_domain_shares(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary of the top 1,000 domains, and return each user's domain shares as a sparse vector."""
    log = Tables(spark, folder).train_log
    domains = fit_ranked_domains(log, WIDE_VOCABULARY_SIZE)
    domain_to_index = {domain: index for index, domain in enumerate(domains)}
    write_metadata(
        spark,
        domain_to_index,
        resolve_output_folder(spark, output, "domain vocabulary"),
    )
    return shares.sparse_domain_shares(log, domains)


WIDE_DOMAIN_SHARES_SQL = f"""WITH {TRAIN_CTE},
cells AS (
    SELECT user_id, least(rank - 1, 1000)::INT AS position, count(*) AS requests
    FROM train_values JOIN train_counts USING (field, value) WHERE field = 'domain' AND user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, list(position ORDER BY position) AS indexes, list(share ORDER BY position) AS shares
FROM (SELECT *, requests / sum(requests) OVER (PARTITION BY user_id) AS share FROM cells) GROUP BY user_id"""


def compute_vector_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, exact median, min, max and standard deviation of each page vector component per user."""
    tables = Tables(spark, folder)
    return topics.vector_stats(tables.train_log, tables.referer_vectors)


VECTOR_STATS_SQL = f"""WITH {VECTORS_CTE}
SELECT user_id, component::INT AS component, count(value) AS value_count, avg(value) AS mean_value,
    median(value) AS median_value, max(value) AS max_value, min(value) AS min_value, stddev_samp(value) AS std_value
FROM (
    SELECT user_id, unnest(range(10)) AS component, unnest([{", ".join(COMPONENTS)}]) AS value
    FROM train_log LEFT JOIN vectors USING (referer) WHERE user_id IS NOT NULL
) GROUP BY ALL"""


def compute_approx_vector_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median of each page vector component per user, using bounded-size sketches."""
    tables = Tables(spark, folder)
    return topics.approx_vector_medians(tables.train_log, tables.referer_vectors)


def impute_page_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the domain's mean vector for each training or test page missing from the lookup table."""
    tables = Tables(spark, folder)
    return topics.impute_vectors(
        tables.train_log.unionByName(tables.test_log), tables.referer_vectors
    )


IMPUTED_VECTORS_SQL = f"""WITH {VECTORS_CTE},
pages AS (
    SELECT referer, {DOMAIN_EXPR} AS domain, count(*) AS requests
    FROM (FROM train_log UNION ALL FROM test_log) ANTI JOIN vectors USING (referer)
    WHERE regexp_matches(referer, 'https://[^/]') GROUP BY ALL
)
SELECT referer, requests, count(*) AS donors, {", ".join(f"avg({name}) AS {name}" for name in COMPONENTS)}
FROM pages JOIN (
    SELECT {DOMAIN_EXPR} AS domain, * EXCLUDE (referer) FROM vectors WHERE regexp_matches(referer, 'https://[^/]')
) USING (domain) GROUP BY referer, requests"""


def build_session_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build session count and length features per user, using a 30-minute inactivity timeout."""
    return activity.session_features(Tables(spark, folder).train_log)


SESSION_FEATURES_SQL = f"""WITH {TRAIN_CTE},
pauses AS (
    SELECT user_id, seconds, seconds - lag(seconds) OVER (PARTITION BY user_id ORDER BY seconds) AS pause
    FROM train WHERE user_id IS NOT NULL AND request_time IS NOT NULL
), sessions AS (
    SELECT user_id, count(*) AS requests, max(seconds) - min(seconds) AS duration
    FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY seconds) AS number FROM pauses)
    GROUP BY user_id, number
)
SELECT user_id, count(*) AS sessions, avg(requests) AS mean_requests, avg(duration) AS mean_seconds,
    max(duration) AS longest_seconds, avg((requests = 1)::INT) AS single_request_share
FROM sessions GROUP BY user_id"""


def compute_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, min, max and range of each user's request timestamps."""
    return activity.time_stats(Tables(spark, folder).train_log)


TIME_STATS_SQL = f"""WITH {TRAIN_CTE}
SELECT user_id, count(seconds) AS value_count, avg(seconds) AS ts_mean, min(seconds) AS ts_min,
    max(seconds) AS ts_max, ts_max - ts_min AS ts_range
FROM train WHERE user_id IS NOT NULL GROUP BY user_id"""


def build_weekly_feature_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Build snapshots of each user's activity and time features as of the end of each week."""
    return activity.weekly_snapshots(Tables(spark, folder).train_log)


WEEKLY_SNAPSHOTS_SQL = f"""WITH {TRAIN_CTE},
timed AS (SELECT *, date_trunc('week', request_time)::DATE AS week FROM train),
weeks AS (SELECT DISTINCT user_id, week AS week_start FROM timed)
SELECT user_id, week_start, count(*) FILTER (week = week_start) AS week_requests, count(*) AS requests_count,
    avg(seconds) AS ts_mean, min(seconds) AS ts_min, max(seconds) AS ts_max,
    [{", ".join(f"avg((hour = {hour})::INT)" for hour in range(24))}] AS hour_freq,
    [{", ".join(f"avg((weekday = {day})::INT)" for day in range(7))}] AS weekday_freq
FROM weeks JOIN timed USING (user_id) WHERE week <= week_start GROUP BY user_id, week_start"""


def build_point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Join each request to its user's latest weekly snapshot as of the request time, to prevent data leakage."""
    log = Tables(spark, folder).train_log
    snapshots = materialize(activity.weekly_snapshots(log).drop("week_requests"))
    return activity.join_snapshots_as_of(
        log.select("user_id", "request_ts", "referer"), snapshots
    )


POINT_IN_TIME_FEATURES_SQL = f"""WITH {TRAIN_CTE}, snapshots AS ({WEEKLY_SNAPSHOTS_SQL}),
last_known AS (
    SELECT user_id, request_time, max(week_start) AS week_start FROM train JOIN snapshots USING (user_id)
    WHERE week_start + INTERVAL 7 DAYS <= request_time GROUP BY ALL
)
SELECT user_id, request_ts, referer, week_start, requests_count, ts_mean, ts_min, ts_max, hour_freq, weekday_freq
FROM train LEFT JOIN last_known USING (user_id, request_time) LEFT JOIN snapshots USING (user_id, week_start)"""


def build_geo_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's primary country and region, and their distinct location and country counts."""
    tables = Tables(spark, folder)
    return places.geo_features(tables.train_log, tables.geo_info)


GEO_FEATURES_SQL = """
WITH pairs AS (FROM train_log JOIN geo_info USING (geo_id) WHERE country_id IS NOT NULL),
main AS (
    SELECT user_id, country_id, count(*) AS main_pairs FROM pairs GROUP BY user_id, country_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, country_id) = 1
), region AS (
    SELECT user_id, region_id FROM pairs JOIN main USING (user_id, country_id) WHERE region_id IS NOT NULL
    GROUP BY user_id, region_id QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, region_id) = 1
), totals AS (
    SELECT user_id, count(*) AS located, count(DISTINCT geo_id) AS places, count(DISTINCT country_id) AS countries
    FROM pairs GROUP BY user_id
)
SELECT user_id, coalesce(located, 0) AS located, coalesce(places, 0) AS places, coalesce(countries, 0) AS countries,
    country_id AS main_country, main_pairs / totals.located AS main_share, region_id AS main_region
FROM (SELECT DISTINCT user_id FROM train_log WHERE user_id IS NOT NULL)
LEFT JOIN totals USING (user_id) LEFT JOIN main USING (user_id) LEFT JOIN region USING (user_id)"""


def compute_local_hour_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's share of requests by local hour, using the time zone of each request's location."""
    tables = Tables(spark, folder)
    return places.local_hour_shares(tables.train_log, tables.geo_info)


LOCAL_HOUR_SHARES_SQL = f"""WITH {TRAIN_CTE},
hours AS (
    SELECT user_id, hour(request_time AT TIME ZONE 'UTC' AT TIME ZONE coalesce(zones.name, 'UTC'))::INT AS local_hour,
        count(*) AS requests
    FROM train LEFT JOIN geo_info USING (geo_id) LEFT JOIN pg_timezone_names() AS zones ON zones.name = timezone
    WHERE user_id IS NOT NULL AND request_time IS NOT NULL GROUP BY ALL
)
SELECT *, requests / sum(requests) OVER (PARTITION BY user_id) AS share FROM hours"""


def _build_labelled_examples(tables: Tables, layout: FeatureLayout) -> DataFrame:
    feature_vectors = training_matrix(tables, layout).select(
        "user_id", matrix.assemble_features(layout)
    )
    return filter_labelled(feature_vectors, tables.train_labels).select(
        "user_id", "target", "features"
    )
