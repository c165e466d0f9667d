"""DuckDB common table expressions (CTEs) shared by the SQL definitions of several queries."""

from visitprint.sources.schemas import COMPONENTS

DOMAIN_EXPR = (
    "coalesce(nullif(regexp_extract(referer, 'https://([^/]+)', 1), ''), 'unknown')"
)

# Convert a user-agent record to JSON token by token. Only quote and backslash escapes are supported.
USER_AGENT_JSON_EXPR = r"""array_to_string(list_transform(
    regexp_extract_all(user_agent, $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\w+|.$$),
    lambda token: CASE
        WHEN token = 'None' THEN 'null'
        WHEN token IN ('True', 'False') THEN lower(token)
        WHEN length(token) > 1 AND token[1] IN ($$'$$, '"')
            THEN to_json(regexp_replace(token[2:-2], $$\\(['"\\])$$, '\1', 'g'))::VARCHAR
        ELSE token END), '')"""


def parsed_requests_cte(name: str, source: str) -> str:
    """Build CTEs including `name` (`source` rows with parsed fields) and `<name>_values` (unpivoted categories)."""
    return rf"""
{name}_agents AS (
    SELECT user_agent, CASE WHEN json_valid(text) AND ltrim(text) LIKE '{{%' THEN text END AS record
    FROM (SELECT user_agent, {USER_AGENT_JSON_EXPR} AS text FROM (SELECT DISTINCT user_agent FROM {source}))
), {name} AS (
    SELECT *, {DOMAIN_EXPR} AS domain, record IS NOT NULL AS parsed,
        CASE WHEN regexp_matches(referer, 'https://[^/]')
            THEN regexp_extract(referer, 'https://([^/]+)/?(.*)', 2) ELSE 'unknown' END AS path,
        CASE WHEN json_type(record, '$.browser') = 'VARCHAR' THEN record ->> '$.browser' ELSE 'unknown' END AS browser,
        CASE WHEN json_type(record, '$.os') = 'VARCHAR' THEN record ->> '$.os' ELSE 'unknown' END AS os,
        CASE WHEN regexp_full_match(request_ts, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(request_ts AS DOUBLE)) THEN try_cast(request_ts AS DOUBLE) END AS seconds,
        CASE WHEN abs(seconds) <= 9223372036 THEN make_timestamp(floor(seconds * 1e6)::BIGINT) END AS request_time,
        hour(request_time)::INT AS hour, (isodow(request_time) - 1)::INT AS weekday
    FROM {source} LEFT JOIN {name}_agents USING (user_agent)
), {name}_values AS (
    SELECT user_id, unnest(['domain', 'browser', 'os']) AS field, unnest([domain, browser, os]) AS value FROM {name}
), {name}_counts AS (
    SELECT field, value, count(*) AS requests,
        row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) AS rank
    FROM {name}_values GROUP BY field, value
)"""


def enriched_events_sql(source: str) -> str:
    """Build a query that enriches parsed requests with page vectors and geo attributes."""
    return f"""
SELECT user_id, referer, geo_id, domain AS referer_domain, path AS referer_path, browser, os, seconds, request_time,
    hour, weekday, {", ".join(COMPONENTS)}, country_id, region_id, timezone
FROM {source} LEFT JOIN vectors USING (referer) LEFT JOIN geo_info USING (geo_id)"""


def category_level_expr(field: str, value: str) -> str:
    """Build an expression that maps a value to its training vocabulary level, or 'other' if out of vocabulary."""
    return f"if({value} IN (SELECT value FROM train_counts WHERE field = '{field}' AND rank <= 10), {value}, 'other')"


def feature_matrix_cte(name: str, source: str) -> str:
    """Build the CTE `name`, which aggregates the parsed requests in `source` into 119 feature columns per user."""
    slot_exprs = {"requests_count": "count(*)"}
    for field in ("domain", "browser", "os"):
        for index in range(11):
            slot_exprs[f"{field}_freq_{index:02d}"] = (
                f"avg(({field}_top = {field}_levels[{index + 1}])::INT)"
            )
    for component in COMPONENTS:
        for statistic in ("mean", "median", "max", "min", "std"):
            slot_exprs[f"{component}_{statistic}"] = (
                f"{statistic.replace('std', 'stddev_samp')}({component})"
            )
    slot_exprs |= {
        f"ts_{statistic}": f"{statistic}(seconds)"
        for statistic in ("mean", "min", "max")
    }
    slot_exprs["ts_range"] = "max(seconds) - min(seconds)"
    for part, cardinality in (("hour", 24), ("weekday", 7)):
        for value in range(cardinality):
            slot_exprs[f"{part}_freq_{value}"] = (
                f"avg(({part} = {value})::INT) FILTER ({value} IN {part}_levels)"
            )
    return f"""
{name} AS (
    SELECT user_id, {", ".join(f"coalesce({expr}, 0) AS {slot}" for slot, expr in slot_exprs.items())}
    FROM (
        SELECT *, {category_level_expr("domain", "referer_domain")} AS domain_top,
            {category_level_expr("browser", "browser")} AS browser_top, {category_level_expr("os", "os")} AS os_top,
            (SELECT list(level ORDER BY level) FROM levels WHERE field = 'domain') AS domain_levels,
            (SELECT list(level ORDER BY level) FROM levels WHERE field = 'browser') AS browser_levels,
            (SELECT list(level ORDER BY level) FROM levels WHERE field = 'os') AS os_levels,
            (SELECT list(DISTINCT hour) FROM train WHERE user_id IS NOT NULL) AS hour_levels,
            (SELECT list(DISTINCT weekday) FROM train WHERE user_id IS NOT NULL) AS weekday_levels
        FROM ({enriched_events_sql(source)})
    )
    WHERE user_id IS NOT NULL GROUP BY user_id
)"""


TRAIN_CTE = parsed_requests_cte("train", "train_log")
SCORING_REQUESTS_CTE = parsed_requests_cte(
    "listed", "(FROM test_log WHERE user_id IN (SELECT user_id FROM test_users))"
)

LEVELS_CTE = """
levels AS (
    SELECT field, level, (row_number() OVER (PARTITION BY field ORDER BY level) - 1)::INT AS level_index,
        sum(requests)::BIGINT AS requests, count(*) AS merged_values
    FROM (SELECT *, if(rank <= 10, value, 'other') AS level FROM train_counts) GROUP BY field, level
)"""

VECTORS_CTE = f"""
vectors AS (
    SELECT referer, {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in COMPONENTS)}
    FROM referer_vectors
)"""

LABELS_CTE = """
user_labels AS (
    FROM (
        SELECT user_id, first(target ORDER BY row_order) AS target, min(row_order) AS label_order
        FROM train_labels GROUP BY user_id
    ) WHERE user_id IS NOT NULL AND target IN (0, 1)
)"""

TOPIC_SCORE_EXPR = """(1 + count(*) FILTER (
    referer IN (SELECT referer FROM referer_vectors WHERE isfinite(component0) AND component0 > 0)
)) / (count(*) + 2)"""

TRAIN_MATRIX_CTES = f"{TRAIN_CTE}, {LEVELS_CTE}, {VECTORS_CTE}, {feature_matrix_cte('train_matrix', 'train')}"
SCORING_MATRIX_CTES = f"""{SCORING_REQUESTS_CTE}, {feature_matrix_cte("listed_matrix", "listed")},
roster_matrix AS (
    SELECT row_order, user_id, coalesce(COLUMNS(* EXCLUDE (row_order, user_id)), 0)
    FROM test_users LEFT JOIN listed_matrix USING (user_id)
)"""

LAYOUT_CTE = """
layout AS (
    SELECT (row_number() OVER (ORDER BY block_order, item_order) - 1)::INT AS position, block, feature, slot
    FROM (
        SELECT 0 AS block_order, 0 AS item_order, 'activity' AS block, 'requests_count' AS feature, feature AS slot
        UNION ALL
        SELECT list_position(['domain', 'browser', 'os'], field), level_index, field, field || '_freq_' || level,
            printf('%s_freq_%02d', field, level_index) FROM levels
        UNION ALL
        SELECT 4, n, 'vector',
            'component' || n // 5 || ['_mean', '_median', '_max', '_min', '_std'][n % 5 + 1] AS feature, feature
        FROM range(50) AS numbers(n)
        UNION ALL
        SELECT 5, n, 'time', ['mean', 'min', 'max', 'range'][n + 1] AS feature, 'ts_' || feature
        FROM range(4) AS numbers(n)
        UNION ALL
        SELECT DISTINCT 6, hour, 'hour', 'hour_freq_' || hour AS feature, feature
        FROM train WHERE user_id IS NOT NULL AND hour IS NOT NULL
        UNION ALL
        SELECT DISTINCT 7, weekday, 'weekday', 'weekday_freq_' || weekday AS feature, feature
        FROM train WHERE user_id IS NOT NULL AND weekday IS NOT NULL
    )
)"""

TRAIN_UNPIVOT_CTE = "train_cells AS (UNPIVOT train_matrix ON COLUMNS(* EXCLUDE (user_id)) INTO NAME slot VALUE value)"
