"""Session settings that control when an operator switches to its strategy for large data."""

from pyspark.sql import SparkSession

BROADCAST_LIMIT_SETTING = "spark.visitprint.broadcastLimitBytes"
GROUP_LIMIT_SETTING = "spark.visitprint.maxGroupRows"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size of a broadcast lookup in bytes, or 0 if broadcast joins are disabled."""
    if get_auto_broadcast_threshold(spark) < 0:
        return 0
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(64 * 2**20)))


def get_auto_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a task may hold at once."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, "32768"))
