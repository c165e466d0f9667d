"""SQL UDFs for parsing referers and timestamps when querying the logs in Spark SQL.

They are defined in pure SQL, so Spark inlines them into the calling query. Column pruning, predicate pushdown and code
generation still apply, and no Python worker starts. Each is equivalent to the corresponding column expression.
"""

from pyspark.sql import SparkSession

from visitprint.functions.referers import URL_PATTERN, DOMAIN_PATTERN
from visitprint.functions.times import EPOCH_SQL, MAX_EPOCH_SECONDS
from visitprint.functions.values import DECIMAL_PATTERN, UNKNOWN

# Order matters: later definitions may depend on earlier ones.
FUNCTION_DEFINITIONS = (
    f"""has_domain(referer STRING) RETURNS BOOLEAN
    COMMENT 'Whether the text holds a secure address'
    RETURN coalesce(referer RLIKE r'{DOMAIN_PATTERN}', false)""",
    f"""referer_domain(referer STRING) RETURNS STRING
    COMMENT 'What lies between https:// and the next slash, or {UNKNOWN}'
    RETURN coalesce(nullif(regexp_extract(referer, r'{DOMAIN_PATTERN}', 1), ''), '{UNKNOWN}')""",
    f"""referer_path(referer STRING) RETURNS STRING
    COMMENT 'What follows the domain and its slash, or {UNKNOWN}'
    RETURN if(has_domain(referer), regexp_extract(referer, r'{URL_PATTERN}', 2), '{UNKNOWN}')""",
    f"""epoch_seconds(request_ts STRING) RETURNS DOUBLE
    COMMENT 'Logged text as a finite decimal number, or null'
    RETURN nullif(nullif(
        if(request_ts RLIKE r'{DECIMAL_PATTERN}', try_cast(request_ts AS DOUBLE), NULL), double('inf')
    ), double('-inf'))""",
    f"""epoch_to_timestamp(seconds DOUBLE) RETURNS TIMESTAMP_NTZ
    COMMENT 'The UTC time of epoch seconds, floored to microseconds; null outside the supported span'
    RETURN if(abs(seconds) <= {MAX_EPOCH_SECONDS}, timestampadd(
        MICROSECOND, try_cast(rint(seconds * 1e6) AS BIGINT) - bigint(rint(seconds * 1e6) / 1e6 > seconds), {EPOCH_SQL}
    ), NULL)""",
    """request_time(request_ts STRING) RETURNS TIMESTAMP_NTZ
    COMMENT 'The UTC time of logged epoch text, or null'
    RETURN epoch_to_timestamp(epoch_seconds(request_ts))""",
    """hour_start(moment TIMESTAMP_NTZ) RETURNS TIMESTAMP_NTZ
    COMMENT 'The beginning of the clock hour'
    RETURN timestampadd(HOUR, hour(moment), CAST(date(moment) AS TIMESTAMP_NTZ))""",
    """week_start(moment TIMESTAMP_NTZ) RETURNS DATE
    COMMENT 'The Monday of the week'
    RETURN date_sub(date(moment), weekday(moment))""",
    """split_referer(referer STRING) RETURNS TABLE (referer_domain STRING, referer_path STRING)
    COMMENT 'One row with both parts of an address'
    RETURN SELECT referer_domain(referer), referer_path(referer)""",
    """decode_time(request_ts STRING)
    RETURNS TABLE (seconds DOUBLE, request_time TIMESTAMP_NTZ, hour INT, weekday INT)
    COMMENT 'One row with the number, UTC time, hour and weekday (Monday is 0) of logged epoch text'
    RETURN SELECT seconds, moment, hour(moment), weekday(moment)
    FROM (SELECT seconds, epoch_to_timestamp(seconds) AS moment FROM (SELECT epoch_seconds(request_ts) AS seconds))""",
)


def register_functions(spark: SparkSession, persistent: bool = False) -> None:
    """Register the UDFs for this session or, if `persistent`, in the current database for all users of the catalog."""
    for definition in FUNCTION_DEFINITIONS:
        spark.sql(
            f"CREATE OR REPLACE {'' if persistent else 'TEMPORARY'} FUNCTION {definition}"
        )
