"""Queries over the delivered request files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitprint.operators.workspace import materialize, resolve_output_folder
from visitprint.plans.sql_fragments import LABELS_CTE, parsed_requests_cte
from visitprint.sources.deliveries import check_files, parse_deliveries
from visitprint.sources.history_store import HistoryStore
from visitprint.sources.request_store import RequestStore
from visitprint.sources.schemas import REQUEST_COLUMNS
from visitprint.sources.tables import Tables
from visitprint.streaming import bursts
from visitprint.streaming.dedup import deduplicate_lines, classify_lines
from visitprint.streaming.sessions import find_sessions

HISTORY_NAME = "user_history"

# Defines `delivered_lines` (all non-empty lines of every file) and `accepted` (requests parsed from the valid lines).
DELIVERED_LINES_CTE = rf"""
numbered AS (
    SELECT file_id, delivered_at, unnest(lines) || ';' AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM (
        SELECT *, list_filter(
            string_split_regex(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n'), lambda line: line != ''
        ) AS lines FROM log_files
    )
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^";][^;]*|);)*') THEN list_transform(
        regexp_extract_all(line, '("(?:[^"]|"")*"|[^";][^;]*|);', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) END AS fields
    FROM numbered
), delivered_lines AS (
    SELECT *, if(list_has_all(header, {list(REQUEST_COLUMNS)}), 'loaded', 'bad_header') AS status,
        CASE WHEN status != 'loaded' THEN status WHEN fields IS NULL THEN 'broken_quoting'
            WHEN len(fields) > len(header) THEN 'surplus_fields' END AS reason,
        list_transform(
            fields, lambda field: if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan'), NULL, field)
        ) AS cells
    FROM split JOIN (SELECT file_id, fields AS header FROM split WHERE line_no = 0) USING (file_id)
), accepted AS (
    SELECT file_id, delivered_at,
        {", ".join(f"cells[list_position(header, '{name}')] AS {name}" for name in REQUEST_COLUMNS)}
    FROM delivered_lines WHERE line_no > 0 AND reason IS NULL
)"""


def load_log_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all delivered files into a request store, quarantine malformed records and return the stored requests."""
    store = RequestStore(spark, resolve_output_folder(spark, output, "request store"))
    store.add(Tables(spark, folder).log_files)
    return store.read("requests").select("file_id", *REQUEST_COLUMNS)


DELIVERED_REQUESTS_SQL = (
    f"WITH {DELIVERED_LINES_CTE} SELECT * EXCLUDE (delivered_at) FROM accepted"
)


def check_input_files(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly validate the delivered files, reporting the first error and its line for each malformed file."""
    return check_files(Tables(spark, folder).log_files)


def delivery_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Count affected files and rejected lines by delivery date and reason, to help detect a faulty collector."""
    rejected = parse_deliveries(Tables(spark, folder).log_files).filter(
        "reason IS NOT NULL"
    )
    return rejected.groupBy(
        F.col("delivered_at").cast("date").alias("delivery_date"), "reason"
    ).agg(
        F.count_distinct("file_id").alias("files"),
        F.count_if(F.col("line_no") > 0).alias("lines"),
    )


DELIVERY_REJECTIONS_SQL = f"""WITH {DELIVERED_LINES_CTE}
SELECT delivered_at::DATE AS delivery_date, if(line_no IS NULL, 'empty', delivered_lines.reason) AS reason,
    count(DISTINCT file_id) AS files, count(*) FILTER (line_no > 0) AS lines
FROM log_files LEFT JOIN delivered_lines USING (file_id, delivered_at)
WHERE line_no IS NULL OR delivered_lines.reason IS NOT NULL GROUP BY ALL"""


def deduplicate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivered requests with their status, deduplicating on-time requests (batch backfill of the stream)."""
    lines = deduplicate_lines(classify_lines(Tables(spark, folder).log_files))
    return lines.filter("status IS NOT NULL").select(*REQUEST_COLUMNS, "status")


DEDUP_CTES = f"""{DELIVERED_LINES_CTE}, {parsed_requests_cte("delivered", "accepted")},
judged AS (
    SELECT {", ".join(REQUEST_COLUMNS)}, domain, request_time,
        CASE WHEN request_time IS NULL THEN 'no_time' WHEN request_time > delivered_at THEN 'future'
            WHEN request_time < delivered_at - INTERVAL 48 HOURS THEN 'late' ELSE 'kept' END AS status
    FROM delivered
), kept AS (SELECT DISTINCT * FROM judged WHERE status = 'kept')"""

DEDUPLICATED_REQUESTS_SQL = f"""WITH {DEDUP_CTES}
SELECT * EXCLUDE (domain, request_time) FROM (FROM kept UNION ALL FROM judged WHERE status != 'kept')"""


def burst_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each domain's traffic bursts and the requests in each burst window (batch backfill of the stream)."""
    return bursts.find_burst_requests(
        materialize(deduplicate_lines(classify_lines(Tables(spark, folder).log_files)))
    )


BURST_REQUESTS_SQL = f"""WITH {DEDUP_CTES},
hours AS (SELECT domain, date_trunc('hour', request_time) AS burst_start, count(*) AS n FROM kept GROUP BY ALL),
bursts AS (
    FROM hours QUALIFY n >= 2 AND 6 * n > sum(n) OVER (
        PARTITION BY domain ORDER BY burst_start RANGE INTERVAL 24 HOURS PRECEDING
    ) - n
)
SELECT domain, burst_start, n AS burst_requests, user_id, referer, request_time FROM bursts JOIN kept USING (domain)
WHERE burst_start <= request_time AND request_time < burst_start + INTERVAL 2 HOURS"""


def build_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize delivered requests by user, with entry and exit domains (batch backfill of the stream)."""
    return find_sessions(
        deduplicate_lines(classify_lines(Tables(spark, folder).log_files))
    )


USER_SESSIONS_SQL = f"""WITH {DEDUP_CTES},
pauses AS (
    SELECT *, date_trunc('second', request_time) - lag(date_trunc('second', request_time)) OVER (
        PARTITION BY user_id ORDER BY request_time
    ) AS pause
    FROM kept WHERE user_id IS NOT NULL
), sessions AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY user_id ORDER BY request_time) AS number
    FROM pauses
)
SELECT user_id, min(request_time) AS first_time, max(request_time) AS last_time, count(*) AS requests,
    first(domain ORDER BY request_time, domain) AS entry_domain,
    last(domain ORDER BY request_time, domain) AS exit_domain
FROM sessions GROUP BY user_id, number"""


def store_user_histories(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store each user's visits and label in the bucketed `user_history_*` tables and return the joined result.

    A new store is initialized from the training and test logs. Delivered files are merged in two batches, older half
    first, so a failure loses at most half of the work. Rerunning with the same `output` ingests only new files.
    """
    tables = Tables(spark, folder)
    path = resolve_output_folder(spark, output, "history store")
    store = HistoryStore(spark, HISTORY_NAME, path)
    store.start(tables.train_log.unionByName(tables.test_log), tables.train_labels)
    in_older_half = F.col("file_id") <= F.lit(
        tables.log_files.agg(F.percentile_approx("file_id", 0.5)).first()[0]
    )
    for batch_filter in (in_older_half, ~in_older_half):
        store = HistoryStore(spark, HISTORY_NAME, path)
        store.add_files(tables.log_files.filter(batch_filter))
    return store.labelled_visits()


ALL_REQUESTS = (
    "(FROM train_log UNION ALL BY NAME FROM test_log UNION ALL BY NAME FROM accepted)"
)

USER_HISTORIES_SQL = f"""WITH {DELIVERED_LINES_CTE}, {parsed_requests_cte("every", ALL_REQUESTS)}, {LABELS_CTE}
SELECT user_id, referer, count(*) AS requests, min(request_time) AS first_time, max(request_time) AS last_time, target
FROM every LEFT JOIN user_labels USING (user_id) WHERE user_id IS NOT NULL AND referer IS NOT NULL GROUP BY ALL"""
