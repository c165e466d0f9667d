"""Skew-aware joins between a large fact table and a lookup table.

A lookup below Spark's auto-broadcast threshold uses a plain join. Any other is measured, and broadcast only if it fits
the broadcast limit. Larger lookups use a salted shuffle join, which spreads the rows of each hot key (a front page, a
crawler, null) over a number of tasks proportional to its share of the rows.

Scanning a derived table for hot keys can be expensive. In that case, pass a cheaper DataFrame with a similar key
distribution as `traffic`. It affects only load balancing, never the result.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from visitprint.operators.limits import (
    get_auto_broadcast_threshold,
    get_broadcast_limit,
    group_limit,
)
from visitprint.operators.sketches import estimate_frequent_values
from visitprint.operators.workspace import checkpoint

ROW_OVERHEAD_BYTES = 32
FIELD_OVERHEAD_BYTES = 12
MIN_SHARES, MAX_SHARES = 64, 10_000

KEY_HASH = "_key_hash"
WAYS = "_ways"
SALT = "_salt"
PART = "_part"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-aware left, inner, semi or anti join against a lookup with few rows per key."""
    if _is_auto_broadcast(lookup):
        return facts.join(lookup, key, how)
    return LookupJoin.choose(facts if traffic is None else traffic, lookup, key).apply(
        facts, lookup, how
    )


def fanout_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Run a left or inner `lookup_join` against a lookup with any number of rows per key.

    The lookup rows of a skewed key are split into buckets, and the matching fact rows are replicated to each bucket.
    """
    if _is_auto_broadcast(lookup):
        return facts.join(lookup, key, how)
    strategy = LookupJoin.choose(facts if traffic is None else traffic, lookup, key)
    if (
        strategy.hot is None
        or (skewed_keys := _find_skewed_lookup_keys(lookup, key)).isEmpty()
    ):
        return strategy.apply(facts, lookup, how)
    bucket = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "_parts")
    bucketed_lookup = checkpoint(
        lookup_join(lookup, skewed_keys, key).withColumn(PART, bucket).drop("_parts")
    )
    key_buckets = (
        bucketed_lookup.filter(F.col(PART).isNotNull()).select(key, PART).distinct()
    )
    replicated_facts = lookup_join(facts, key_buckets, key, traffic=traffic)
    return strategy.apply(
        replicated_facts.fillna({PART: 0}),
        bucketed_lookup.fillna({PART: 0}),
        how,
        also_on=[PART],
    ).drop(PART)


def flag_matches(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    flag_col: str,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether the row's key is in the lookup. Duplicate lookup keys add no rows."""
    keys = lookup.select(key, F.lit(True).alias(flag_col)).distinct()
    return lookup_join(facts, keys, key, traffic=traffic).fillna({flag_col: False})


@dataclass(frozen=True)
class LookupJoin:
    """A join strategy, reusable for lookups of the same size: broadcast if `hot` is None, otherwise salted."""

    key: str
    hot: DataFrame | None

    @classmethod
    def choose(cls, facts: DataFrame, lookup: DataFrame, key: str) -> "LookupJoin":
        return cls(key, None if fits_broadcast(lookup) else find_hot_keys(facts, key))

    def apply(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        how: str = "left",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        if self.hot is None:
            return facts.join(F.broadcast(lookup), [self.key, *also_on], how)
        return (
            self._salted(facts)
            .join(self._copied(lookup), [self.key, SALT, *also_on], how)
            .drop(SALT)
        )

    @contextmanager
    def repeated(self, facts: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that inner-joins `facts` to a lookup. Within the context, `facts` is shuffled at most once."""
        if self.hot is None:
            yield lambda lookup: self.apply(facts, lookup, "inner")
            return
        join_keys = [self.key, SALT]
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        cached_facts = (
            self._salted(facts)
            .repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        try:
            # Spark only knows the partitioning and sort order of a cached DataFrame once it is materialized.
            cached_facts.count()
            yield lambda lookup: cached_facts.join(
                self._copied(lookup).hint("merge"), join_keys
            ).drop(SALT)
        finally:
            cached_facts.unpersist()

    def with_ways(self, df: DataFrame) -> DataFrame:
        """Add `WAYS`, the number of salt buckets for the row's key."""
        hashed_df = df.withColumn(KEY_HASH, _key_hash(self.key))
        return (
            hashed_df.join(F.broadcast(self.hot), KEY_HASH, "left")
            .fillna({WAYS: 1})
            .drop(KEY_HASH)
        )

    def _salted(self, facts: DataFrame) -> DataFrame:
        # Salt by input partition ID, which also spreads identical rows and is stable across task retries.
        return (
            self.with_ways(facts)
            .withColumn(SALT, F.spark_partition_id() % F.col(WAYS))
            .drop(WAYS)
        )

    def _copied(self, lookup: DataFrame) -> DataFrame:
        return (
            self.with_ways(lookup)
            .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.col(WAYS) - 1)))
            .drop(WAYS)
        )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup's estimated in-memory size is within the broadcast limit.

    On-disk size is a poor guide, because URLs compress well.
    """
    limit = get_broadcast_limit(lookup.sparkSession)
    if limit <= 0 or not all(
        isinstance(field.dataType, AtomicType) for field in lookup.schema
    ):
        return False
    row_bytes = F.lit(
        ROW_OVERHEAD_BYTES + FIELD_OVERHEAD_BYTES * len(lookup.columns)
    ).cast("long")
    for field in lookup.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def find_hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return the hash and salt bucket count of each key with more than one task's share of the rows.

    Uses a frequent-items sketch in a single pass. The result has at most `MAX_SHARES` rows, so it can be broadcast.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shares = min(max(num_partitions, MIN_SHARES), MAX_SHARES)
    frequent_keys = estimate_frequent_values(
        facts, _key_hash(key), num_shares, tracked=8 * num_shares
    )
    hot_keys = frequent_keys.selectExpr(
        f"item AS {KEY_HASH}", f"int(ceil(share * {num_shares})) AS {WAYS}"
    )
    # Checkpoint because the sketch is nondeterministic, and both sides of the join must see the same hot keys.
    return checkpoint(hot_keys.filter(F.col(WAYS) > 1))


def _find_skewed_lookup_keys(lookup: DataFrame, key: str) -> DataFrame:
    num_buckets = F.ceil(F.count(key) / group_limit(lookup.sparkSession)).alias(
        "_parts"
    )
    return checkpoint(lookup.groupBy(key).agg(num_buckets).filter("_parts > 1"))


def _key_hash(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"))


def _is_auto_broadcast(lookup: DataFrame) -> bool:
    estimated_bytes = int(
        str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= get_auto_broadcast_threshold(lookup.sparkSession)
