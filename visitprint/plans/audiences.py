"""Audience queries: breakdowns, overlap, funnels and user matching."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitprint.audiences import breakdowns, overlap
from visitprint.audiences.controls import match_controls
from visitprint.audiences.lookalikes import find_lookalikes
from visitprint.features.events import (
    filter_to_roster,
    filter_timed_requests,
    with_time_columns,
)
from visitprint.features.vocabulary import DEFAULT_TOP_N, fit_ranked_domains
from visitprint.functions.referers import referer_domain
from visitprint.functions.times import week_start
from visitprint.learning.baselines import topic_share_fractions
from visitprint.learning.labels import filter_labelled
from visitprint.operators.funnels import count_funnels
from visitprint.operators.workspace import resolve_output_folder
from visitprint.plans.sql_fragments import LABELS_CTE, TOPIC_SCORE_EXPR, TRAIN_CTE
from visitprint.sources.folders import overwrite_table
from visitprint.sources.tables import Tables

NUM_OVERLAP_DOMAINS = 100
FUNNEL_WINDOW = timedelta(weeks=1)

AUDIENCE_MEASURES_SQL = """count(*) AS requests, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (target IS NOT NULL) AS labelled,
    count(DISTINCT user_id) FILTER (target = 1) AS positives, positives / nullif(labelled, 0) AS positive_rate"""


def audience_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic, distinct users and label distribution by country, region and OS, with all subtotals."""
    tables = Tables(spark, folder)
    return breakdowns.subtotals_by_geo_and_os(
        tables.train_log, tables.train_labels, tables.geo_info
    )


AUDIENCE_ROLLUP_SQL = f"""WITH {TRAIN_CTE}, {LABELS_CTE}
SELECT coalesce(nullif(concat_ws('_', if(grouping(country_id) = 0, 'country', NULL),
        if(grouping(region_id) = 0, 'region', NULL), if(grouping(os) = 0, 'os', NULL)), ''), 'total') AS level,
    country_id, region_id, os, {AUDIENCE_MEASURES_SQL}
FROM train LEFT JOIN geo_info USING (geo_id) LEFT JOIN user_labels USING (user_id)
GROUP BY ROLLUP (country_id, region_id), CUBE (os) HAVING count(*) > 0"""


def audience_time_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic, distinct users and label distribution over a cube of UTC weekday and hour."""
    tables = Tables(spark, folder)
    return breakdowns.subtotals_by_weekday_and_hour(
        tables.train_log, tables.train_labels
    )


AUDIENCE_TIME_CUBE_SQL = f"""WITH {TRAIN_CTE}, {LABELS_CTE}
SELECT ['weekday_hour', 'weekday', 'hour', 'total'][grouping(weekday, hour) + 1] AS level, weekday, hour,
    {AUDIENCE_MEASURES_SQL}
FROM train LEFT JOIN user_labels USING (user_id) GROUP BY CUBE (weekday, hour) HAVING count(*) > 0"""


def approx_audience_overlap(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save an audience sketch for each of the top 100 domains and use the sketches to estimate pairwise overlap."""
    log = Tables(spark, folder).train_log
    sketches = overlap.build_audience_sketches(
        log, fit_ranked_domains(log, NUM_OVERLAP_DOMAINS)
    )
    return overlap.estimate_pairwise_overlap(
        overwrite_table(
            sketches, resolve_output_folder(spark, output, "audience summaries")
        )
    )


def approx_weekly_retention(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save weekly audience sketches for the top 10 domains and use them to estimate returning and new users."""
    log = Tables(spark, folder).train_log
    requests_with_week = filter_timed_requests(log).withColumn(
        "week_start", week_start(F.col("request_time"))
    )
    sketches = overlap.build_audience_sketches(
        requests_with_week, fit_ranked_domains(log, DEFAULT_TOP_N), "week_start"
    )
    return overlap.weekly_retention(
        overwrite_table(
            sketches, resolve_output_folder(spark, output, "weekly summaries")
        )
    )


def domain_funnels(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users who reach each funnel step within a week, for every ordered triple of the top 10 domains."""
    log = Tables(spark, folder).train_log
    events = with_time_columns(log).withColumn(
        "domain", referer_domain(F.col("referer"))
    )
    funnels = count_funnels(
        events,
        "user_id",
        "domain",
        "request_time",
        fit_ranked_domains(log, DEFAULT_TOP_N),
        FUNNEL_WINDOW,
    )
    return funnels.withColumnsRenamed(
        {f"step_{step}": f"domain_{step}" for step in (1, 2, 3)}
    )


DOMAIN_FUNNELS_SQL = f"""WITH {TRAIN_CTE},
tops AS (SELECT value AS domain FROM train_counts WHERE field = 'domain' AND rank <= 10),
steps AS (
    SELECT DISTINCT user_id, domain, request_time FROM train JOIN tops USING (domain)
    WHERE user_id IS NOT NULL AND request_time IS NOT NULL
), pairs AS (
    SELECT user_id, a.domain AS domain_1, b.domain AS domain_2, b.request_time AS reached,
        max(a.request_time) + INTERVAL 7 DAYS AS deadline
    FROM steps a JOIN steps b USING (user_id) WHERE a.request_time < b.request_time
    GROUP BY user_id, domain_1, domain_2, reached HAVING reached <= deadline
), triples AS (
    SELECT domain_1, domain_2, domain AS domain_3, count(DISTINCT user_id) AS three
    FROM pairs JOIN steps USING (user_id) WHERE reached < request_time AND request_time <= deadline GROUP BY ALL
)
SELECT domain_1, domain_2, domain_3, coalesce(one, 0) AS users_1, coalesce(two, 0) AS users_2,
    coalesce(three, 0) AS users_3
FROM (FROM tops a(domain_1), tops b(domain_2), tops c(domain_3))
LEFT JOIN (SELECT domain AS domain_1, count(DISTINCT user_id) AS one FROM steps GROUP BY ALL) USING (domain_1)
LEFT JOIN (SELECT domain_1, domain_2, count(DISTINCT user_id) AS two FROM pairs GROUP BY ALL) USING (domain_1, domain_2)
LEFT JOIN triples USING (domain_1, domain_2, domain_3)
WHERE domain_1 != domain_2 AND domain_2 != domain_3 AND domain_1 != domain_3"""


def match_control_users(spark: SparkSession, folder: str) -> DataFrame:
    """Match each class 1 user to the class 0 user with the nearest topic score, within a caliper of 0.01."""
    tables = Tables(spark, folder)
    return match_controls(
        filter_labelled(
            topic_share_fractions(tables.train_log, tables.referer_vectors),
            tables.train_labels,
        )
    )


CONTROL_USERS_SQL = f"""WITH {LABELS_CTE},
scored AS (
    SELECT user_id, target, {TOPIC_SCORE_EXPR} AS probability, count(*) + 2 AS whole, round(probability * whole)::BIGINT AS part
    FROM train_log JOIN user_labels USING (user_id) GROUP BY user_id, target
), pairs AS (
    SELECT own.user_id, own.probability, other.user_id AS other_id, other.probability AS other_probability,
        abs(own.part * other.whole - other.part * own.whole) / other.whole AS gap
    FROM (FROM scored WHERE target = 1) own LEFT JOIN (FROM scored WHERE target = 0) other
        ON 100 * abs(own.part * other.whole - other.part * own.whole) <= own.whole * other.whole
)
SELECT user_id, probability, count(other_id) AS candidates, first(other_id ORDER BY gap, other_id) AS control_id,
    first(other_probability ORDER BY gap, other_id) AS control_probability
FROM pairs GROUP BY user_id, probability"""


def lookalike_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each roster user's 10 nearest labelled neighbours by mean page vector, with their labels."""
    tables = Tables(spark, folder)
    roster_requests = filter_to_roster(tables.test_log, tables.test_users)
    return find_lookalikes(
        roster_requests, tables.train_log, tables.train_labels, tables.referer_vectors
    )
