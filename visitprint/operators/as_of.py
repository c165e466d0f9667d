"""As-of join: match each fact to the version of its key that was current at the fact's time.

No pairs are materialized. Facts and versions are unioned and sorted by time, and each fact takes the last preceding
version, which costs one shuffle. A hot key would land in a single task, so its history is split into time buckets,
each seeded with the latest version from earlier buckets. A bucket that is still skewed, for example when a third of
all facts share a timestamp, is salted: its facts are spread across salt values and its versions replicated to each.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitprint.operators.axes import Distance, to_axis_distance, to_axis_position
from visitprint.operators.frames import union_all
from visitprint.operators.limits import group_limit
from visitprint.operators.lookups import WAYS, LookupJoin, find_hot_keys, lookup_join
from visitprint.operators.workspace import checkpoint


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    valid_from: str,
    bucket: Distance,
    strict: bool = False,
    forward: bool = False,
    tolerance: Distance | None = None,
) -> DataFrame:
    """Return each fact once, with the non-key columns of its key's latest version where `valid_from` <= `time`.

    `strict` excludes exact time matches, `forward` selects the earliest version at or after `time`, and `tolerance`
    limits the distance to the version. Version columns are null for unmatched facts; a null key or time never
    matches. Ties between versions with the same time go to the greatest, compared in column order.

    Times are numbers, dates or timestamps. `bucket` never affects the result: choose a width at which one key's
    versions fit easily in a task. `versions` is read up to three times, so materialize it first if it is expensive.
    """
    sign = -1 if forward else 1
    fact_cols, version_cols = (
        [name for name in df.columns if name != key] for df in (facts, versions)
    )

    def get_sort_key(df: DataFrame, name: str) -> Column:
        return (sign * to_axis_position(df[name], df.schema[name].dataType)).alias("at")

    version = F.struct(
        get_sort_key(versions, valid_from), F.struct(*version_cols).alias("row")
    ).alias("version")
    keyed_facts = facts.select(
        facts[key].alias("key"),
        get_sort_key(facts, time),
        F.struct(*fact_cols).alias("fact"),
    )
    keyed_versions = versions.select(
        versions[key].alias("key"), get_sort_key(versions, valid_from), version
    ).dropna(subset=["key", "at"])

    tiebreaker = F.asc_nulls_first("version") if strict else F.asc_nulls_last("version")
    window = (
        Window.partitionBy("key", "bucket", "lane")
        .orderBy("at", tiebreaker)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = _assign_buckets_and_lanes(keyed_facts, keyed_versions, bucket).withColumn(
        "match", F.last("version", ignorenulls=True).over(window)
    )
    if tolerance is not None:
        within_tolerance = F.col("at") - F.col("match.at") <= F.lit(
            to_axis_distance(tolerance)
        )
        matched = matched.withColumn("match", F.when(within_tolerance, F.col("match")))
    restored_cols = (
        (F.col("key") if name == key else F.col("fact")[name]).alias(name)
        for name in facts.columns
    )
    return matched.filter("version IS NULL").select(*restored_cols, "match.row.*")


def _assign_buckets_and_lanes(
    facts: DataFrame, versions: DataFrame, bucket_width: Distance
) -> DataFrame:
    """Union facts and versions, assigning a `bucket` and `lane` (salt) that each fact shares with its matching version."""
    key_lookup = LookupJoin(
        "key", find_hot_keys(facts.select("key").union(versions.select("key")), "key")
    )
    if key_lookup.hot.isEmpty():
        return union_all([facts, versions]).withColumns(
            {"bucket": F.lit(0), "lane": F.lit(0)}
        )
    is_hot = F.col(WAYS) > 1
    bucket = F.when(
        is_hot, F.floor(F.col("at") / F.lit(to_axis_distance(bucket_width)))
    )
    facts, versions = (
        key_lookup.with_ways(df).withColumn("bucket", bucket)
        for df in (facts, versions)
    )
    buckets = checkpoint(
        _summarize_buckets(facts.filter(is_hot), versions.filter(is_hot))
    )
    seed_versions = buckets.select("key", "bucket", "version.at", "version").filter(
        "version IS NOT NULL"
    )
    return _salt_skewed_buckets(
        union_all([facts, versions, seed_versions]).drop(WAYS),
        buckets.filter("lanes > 1"),
    )


def _summarize_buckets(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the initial `version` and salt count (`lanes`) of each bucket with facts. Replicas never outnumber facts."""
    fact_counts = facts.groupBy("key", "bucket").agg(F.count("*").alias("facts"))
    version_stats = versions.groupBy("key", "bucket").agg(
        F.count("*").alias("versions"), F.max("version").alias("latest")
    )
    prior_buckets = (
        Window.partitionBy("key")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_salts = F.ceil(
        F.col("facts") / F.greatest("versions", F.lit(group_limit(facts.sparkSession)))
    )
    return (
        fact_counts.join(version_stats, ["key", "bucket"], "full")
        .select(
            "key",
            "bucket",
            "facts",
            n_salts.alias("lanes"),
            F.max("latest").over(prior_buckets).alias("version"),
        )
        .filter("facts > 0")
    )


def _salt_skewed_buckets(df: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    if skewed_buckets.isEmpty():
        return df.withColumn("lane", F.lit(0))
    bucket_hash = F.xxhash64("key", "bucket")
    n_salts = F.coalesce("lanes", F.lit(1))
    salt_counts = skewed_buckets.groupBy(bucket_hash.alias("cell")).agg(
        F.max("lanes").alias("lanes")
    )
    # The input partition id spreads facts with the same time across salts and is stable across task retries.
    fact_salt = F.array(F.pmod(F.xxhash64("at", "origin"), n_salts))
    salts = F.when(F.col("version").isNull(), fact_salt).otherwise(
        F.sequence(F.lit(0), n_salts - 1)
    )
    joined = lookup_join(
        df.withColumns({"cell": bucket_hash, "origin": F.spark_partition_id()}),
        salt_counts,
        "cell",
    )
    return joined.withColumn("lane", F.explode(salts))
