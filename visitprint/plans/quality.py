"""Data quality queries for the input tables, traffic and features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitprint.features.events import filter_to_roster
from visitprint.learning import labels, scoring
from visitprint.operators.frames import map_concurrently, union_all
from visitprint.operators.workspace import resolve_output_folder
from visitprint.plans.features import (
    roster_matrix,
    fit_training_layout,
    training_matrix,
)
from visitprint.plans.sql_fragments import (
    DOMAIN_EXPR,
    LABELS_CTE,
    SCORING_MATRIX_CTES,
    SCORING_REQUESTS_CTE,
    TRAIN_CTE,
    TRAIN_UNPIVOT_CTE,
    TRAIN_MATRIX_CTES,
    parsed_requests_cte,
)
from visitprint.quality import drift, inputs, traffic
from visitprint.sources.folders import overwrite_table
from visitprint.sources.schemas import COMPONENTS
from visitprint.sources.tables import Tables


def validate_inputs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the rows that the job would drop, default or duplicate, per input and rule, and write the report."""
    tables = Tables(spark, folder)
    reports = {
        "train_log": inputs.validate_log(
            tables.train_log, tables.referer_vectors, tables.geo_info
        ),
        "test_log": inputs.validate_log(
            tables.test_log, tables.referer_vectors, tables.geo_info
        ),
        "train_labels": inputs.validate_keyed_table(tables.train_labels, "user_id"),
        "test_users": inputs.validate_keyed_table(tables.test_users, "user_id"),
        "referer_vectors": inputs.validate_keyed_table(
            tables.referer_vectors, "referer"
        ),
        "geo_info": inputs.validate_keyed_table(tables.geo_info, "geo_id"),
    }
    return overwrite_table(
        _union_reports(reports, "input_name"),
        resolve_output_folder(spark, output, "validation report"),
    )


def _log_rules_sql(table: str, parsed_cte: str) -> str:
    return f"""
SELECT '{table}' AS input_name, count(*) AS checked, count(*) - count(user_id) AS no_user,
    count(*) - count(request_time) AS no_time, count(*) FILTER (NOT parsed) AS bad_agent,
    count(*) - count(*) FILTER (regexp_matches(referer, 'https://[^/]')) AS no_domain,
    count(*) - count(*) FILTER (referer IN (SELECT referer FROM referer_vectors)) AS no_vector,
    count(*) - count(*) FILTER (geo_id IN (SELECT geo_id FROM geo_info)) AS no_geo
FROM {parsed_cte}"""


def _key_rules_sql(table: str, key: str, extra_rules: str = "") -> str:
    return f"""
SELECT '{table}' AS input_name, count(*) AS checked, count(*) - count({key}) AS no_key,
    count({key}) - count(DISTINCT {key}) AS repeated_key, {extra_rules}
FROM {table}"""


INPUT_VIOLATIONS_SQL = f"""WITH {TRAIN_CTE}, {parsed_requests_cte("test", "test_log")},
counts AS (
    {_log_rules_sql("train_log", "train")} UNION ALL BY NAME
    {_log_rules_sql("test_log", "test")} UNION ALL BY NAME
    {_key_rules_sql("test_users", "user_id")} UNION ALL BY NAME
    {_key_rules_sql("referer_vectors", "referer")} UNION ALL BY NAME
    {_key_rules_sql("geo_info", "geo_id")} UNION ALL BY NAME
    {_key_rules_sql("train_labels", "user_id", "count(*) - count(*) FILTER (target IN (0, 1)) AS bad_target")}
)
SELECT input_name, rule, checked, violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (input_name, checked)) INTO NAME rule VALUE violations)"""


def count_duplicate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate training requests per day. Duplicates give a request extra weight in the features."""
    return inputs.repeated_requests(Tables(spark, folder).train_log)


DUPLICATE_REQUESTS_SQL = f"""WITH {TRAIN_CTE}
SELECT request_time::DATE AS request_date, count(*) AS requests, count(*) FILTER (number > 1) AS repeats,
    count(DISTINCT user_id) FILTER (number > 1) AS affected_users, max(number) AS most_copies
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, request_ts, referer, geo_id, user_agent) AS number FROM train)
GROUP BY ALL"""


def compute_vector_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each domain's page vector coverage across both logs, and its most requested page without a vector."""
    tables = Tables(spark, folder)
    return inputs.vector_coverage(
        tables.train_log.unionByName(tables.test_log), tables.referer_vectors
    )


VECTOR_COVERAGE_SQL = f"""
WITH pages AS (
    SELECT referer, count(*) AS requests,
        referer NOT IN (SELECT referer FROM referer_vectors WHERE referer IS NOT NULL) AS uncovered
    FROM (FROM train_log UNION ALL FROM test_log) WHERE referer IS NOT NULL GROUP BY referer
)
SELECT {DOMAIN_EXPR} AS domain, sum(requests)::BIGINT AS requests,
    sum(if(uncovered, requests, 0))::BIGINT AS uncovered_requests, count(*) AS referers,
    count(*) FILTER (uncovered) AS uncovered_referers,
    first(referer ORDER BY requests DESC, referer) FILTER (uncovered) AS top_uncovered
FROM pages GROUP BY ALL"""


def compute_lookup_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate join keys in both lookup tables and the number of extra events each produces."""
    tables = Tables(spark, folder)
    reports = {
        "referer_vectors": inputs.lookup_fanout(
            tables.train_log, tables.referer_vectors, "referer"
        ),
        "geo_info": inputs.lookup_fanout(tables.train_log, tables.geo_info, "geo_id"),
    }
    return _union_reports(reports, "lookup")


LOOKUP_FANOUT_SQL = f"""
WITH entries AS (
    SELECT 'referer_vectors' AS lookup, referer AS lookup_key,
        to_json([{", ".join(f"if(isnan({name}), NULL, {name} + 0)" for name in COMPONENTS)}]) AS entry
    FROM referer_vectors
    UNION ALL SELECT 'geo_info', geo_id, to_json([country_id, region_id, timezone]) FROM geo_info
), uses AS (
    SELECT unnest(['referer_vectors', 'geo_info']) AS lookup, unnest([referer, geo_id]) AS lookup_key FROM train_log
)
SELECT lookup, lookup_key, copies, variants, coalesce(used, 0) AS requests, requests * (copies - 1) AS extra_rows
FROM (SELECT lookup, lookup_key, count(*) AS copies, count(DISTINCT entry) AS variants FROM entries GROUP BY ALL)
LEFT JOIN (SELECT lookup, lookup_key, count(*) AS used FROM uses GROUP BY ALL) USING (lookup, lookup_key)
WHERE copies > 1 AND lookup_key IS NOT NULL"""


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return users with conflicting labels, along with the label used for training."""
    return labels.find_label_conflicts(Tables(spark, folder).train_labels)


LABEL_CONFLICTS_SQL = """
SELECT user_id, count(*) FILTER (sort = 0) AS zeros, count(*) FILTER (sort = 1) AS ones,
    count(*) FILTER (sort = 2) AS unusable, nullif(first(sort ORDER BY row_order), 2) AS used_target
FROM (SELECT *, if(target IN (0, 1), target, 2) AS sort FROM train_labels WHERE user_id IS NOT NULL)
GROUP BY user_id HAVING count(DISTINCT sort) > 1"""


def cold_start_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the roster users who have no requests and are scored on all-zero features."""
    tables = Tables(spark, folder)
    return scoring.cold_start_users(tables.test_users, tables.test_log)


COLD_START_USERS_SQL = """
SELECT user_id, count(*) AS roster_rows, min(row_order) AS first_order
FROM test_users ANTI JOIN test_log USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id"""


def compute_user_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report user overlap between the training log, test log, labels and roster."""
    tables = Tables(spark, folder)
    return inputs.user_overlap(
        tables.train_log, tables.train_labels, tables.test_log, tables.test_users
    )


USER_OVERLAP_SQL = """
SELECT trained IS NOT NULL AS in_train, labelled IS NOT NULL AS in_labels, tested IS NOT NULL AS in_test,
    listed IS NOT NULL AS in_roster, count(*) AS users, coalesce(sum(trained), 0)::BIGINT AS train_requests,
    coalesce(sum(tested), 0)::BIGINT AS test_requests
FROM (SELECT user_id, count(*) AS trained FROM train_log GROUP BY ALL)
FULL JOIN (SELECT user_id, count(*) AS labelled FROM train_labels GROUP BY ALL) USING (user_id)
FULL JOIN (SELECT user_id, count(*) AS tested FROM test_log GROUP BY ALL) USING (user_id)
FULL JOIN (SELECT user_id, count(*) AS listed FROM test_users GROUP BY ALL) USING (user_id)
WHERE user_id IS NOT NULL GROUP BY ALL"""


def heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the top 1% of users by request count, such as crawlers."""
    return traffic.heavy_users(Tables(spark, folder).train_log)


HEAVY_USERS_SQL = f"""WITH {TRAIN_CTE}
SELECT user_id, count(*) AS requests, count(*) / (SELECT count(*) FROM train_log) AS log_share,
    count(DISTINCT referer) AS referers, count(DISTINCT user_agent) AS agents, count(DISTINCT geo_id) AS places,
    count(DISTINCT date_trunc('hour', request_time)) AS active_hours
FROM train WHERE user_id IS NOT NULL GROUP BY user_id
QUALIFY 100 * (rank() OVER (ORDER BY count(*)) - 1) >= 99 * count(*) OVER ()"""


def approx_frequent_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidates for the domain vocabulary, using bounded memory regardless of domain cardinality."""
    return traffic.approx_frequent_domains(Tables(spark, folder).train_log)


def approx_domain_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly and overall distinct users per domain, to distinguish popular domains from crawled ones."""
    return traffic.approx_domain_reach(Tables(spark, folder).train_log)


def domain_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the label distribution of each domain's users with the overall distribution."""
    tables = Tables(spark, folder)
    return traffic.domain_audience(tables.train_log, tables.train_labels)


DOMAIN_AUDIENCE_SQL = f"""WITH {LABELS_CTE}
SELECT {DOMAIN_EXPR} AS domain, count(*) AS requests, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (target IS NOT NULL) AS labelled,
    count(DISTINCT user_id) FILTER (target = 1) AS positives, positives / nullif(labelled, 0) AS positive_rate,
    positive_rate / (SELECT nullif(avg(target), 0) FROM user_labels SEMI JOIN train_log USING (user_id)) AS lift
FROM train_log LEFT JOIN user_labels USING (user_id) WHERE user_id IS NOT NULL GROUP BY 1"""


def compute_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure category drift to check whether the training vocabularies still fit the roster users' requests."""
    tables = Tables(spark, folder)
    return drift.category_drift(
        tables.train_log, filter_to_roster(tables.test_log, tables.test_users)
    )


CATEGORY_DRIFT_SQL = f"""WITH {TRAIN_CTE}, {SCORING_REQUESTS_CTE}
SELECT field, value, train_counts.rank AS train_rank, listed_counts.rank AS test_rank,
    coalesce(train_counts.requests / (SELECT count(*) FROM train), 0) AS train_share,
    coalesce(listed_counts.requests / (SELECT count(*) FROM listed), 0) AS test_share
FROM train_counts FULL JOIN listed_counts USING (field, value) WHERE train_rank <= 10 OR test_rank <= 10"""


def compute_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feature's distribution between training users and roster users."""
    tables = Tables(spark, folder)
    layout = fit_training_layout(tables)
    train, test = map_concurrently(
        spark, lambda build: build(tables, layout), [training_matrix, roster_matrix]
    )
    return drift.feature_drift(train, test, layout)


FEATURE_DRIFT_SQL = f"""WITH {TRAIN_MATRIX_CTES}, {SCORING_MATRIX_CTES}, {TRAIN_UNPIVOT_CTE},
test_cells AS (UNPIVOT roster_matrix ON COLUMNS(* EXCLUDE (row_order, user_id)) INTO NAME slot VALUE value)
SELECT slot, train_mean, test_mean, train_std, test_std, train_zero_share, test_zero_share,
    (test_mean - train_mean) / nullif(train_std, 0) AS shift
FROM (
    SELECT slot, avg(value) AS train_mean, stddev_samp(value) AS train_std, avg((value = 0)::INT) AS train_zero_share
    FROM train_cells GROUP BY slot
) FULL JOIN (
    SELECT slot, avg(value) AS test_mean, stddev_samp(value) AS test_std, avg((value = 0)::INT) AS test_zero_share
    FROM test_cells GROUP BY slot
) USING (slot)"""


def compute_feature_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how strongly each feature correlates with the label."""
    tables = Tables(spark, folder)
    layout = fit_training_layout(tables)
    return drift.feature_separation(
        labels.filter_labelled(training_matrix(tables, layout), tables.train_labels),
        layout,
    )


FEATURE_SEPARATION_SQL = f"""WITH {TRAIN_MATRIX_CTES}, {TRAIN_UNPIVOT_CTE}, {LABELS_CTE}
SELECT slot, avg(value) FILTER (target = 0) AS mean_0, avg(value) FILTER (target = 1) AS mean_1,
    count(*) FILTER (value != 0) AS nonzero_users, nullif(corr(value, target), 'NaN') AS correlation
FROM train_cells JOIN user_labels USING (user_id) GROUP BY slot"""


def compute_feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise feature correlations over all training users to identify redundant features."""
    tables = Tables(spark, folder)
    layout = fit_training_layout(tables)
    return drift.feature_correlations(training_matrix(tables, layout), layout)


FEATURE_CORRELATIONS_SQL = f"""WITH {TRAIN_MATRIX_CTES}, {TRAIN_UNPIVOT_CTE}
SELECT a.slot AS slot_a, b.slot AS slot_b, nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM train_cells AS a JOIN train_cells AS b ON a.user_id = b.user_id AND a.slot < b.slot GROUP BY ALL"""


def compute_approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quantiles of each feature over all training users."""
    tables = Tables(spark, folder)
    layout = fit_training_layout(tables)
    return drift.approx_feature_quantiles(training_matrix(tables, layout), layout)


def _union_reports(reports: dict[str, DataFrame], column: str) -> DataFrame:
    return union_all(
        report.select(F.lit(name).alias(column), "*")
        for name, report in reports.items()
    )
