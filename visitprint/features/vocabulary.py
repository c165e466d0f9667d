"""Vocabularies of the most frequent domains, browsers and operating systems, plus an 'other' bucket.

Vocabularies are fitted on all requests, before any join fan-out. 'unknown' is ranked like any other value. A literal
'other' is also ranked, then merged into the bucket. Ties are broken by value in ascending code-point order.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitprint.features.events import parse_requests, with_user_agent_columns
from visitprint.functions.referers import referer_domain
from visitprint.operators.ordering import add_row_numbers, top_n_per_group
from visitprint.operators.workspace import checkpoint

DEFAULT_TOP_N = 10
OTHER_LEVEL = "other"

# Maps each categorical field to its event column.
FIELD_COLUMNS = {"domain": "referer_domain", "browser": "browser", "os": "os"}
FIELDS = tuple(FIELD_COLUMNS)


def value_counts(
    log: DataFrame, fields: Sequence[str] = FIELDS, **extra_fields: Column
) -> DataFrame:
    """Count `requests` per `field` and `value` in a single scan. User agents are parsed only after aggregation."""
    values = {name: value.cast("string") for name, value in extra_fields.items()}
    if "domain" in fields:
        values["domain"] = referer_domain(F.col("referer"))
    if agent_fields := [field for field in fields if field != "domain"]:
        values["agent"] = F.col("user_agent")
    unpivoted = log.select(
        *(value.alias(name) for name, value in values.items())
    ).unpivot([], None, "field", "value")
    counts = unpivoted.groupBy("field", "value").agg(F.count("*").alias("requests"))
    if not agent_fields:
        return counts
    is_agent = F.col("field") == "agent"
    parsed = F.array(
        *(
            F.struct(F.lit(field).alias("field"), F.col(field).alias("value"))
            for field in agent_fields
        )
    )
    exploded = with_user_agent_columns(
        counts.withColumn("user_agent", F.when(is_agent, F.col("value")))
    ).select(
        "requests",
        F.inline(
            F.when(is_agent, parsed).otherwise(F.array(F.struct("field", "value")))
        ),
    )
    return exploded.groupBy("field", "value").agg(F.sum("requests").alias("requests"))


def frequency_sort_order() -> list[Column]:
    return [F.desc("requests"), F.asc("value")]


def rank_values(
    counts: DataFrame, partition_by: Sequence[str] = ("field",)
) -> DataFrame:
    """Add each value's frequency `rank`, its `share` of the requests and the cumulative share as `coverage`."""
    ranked = add_row_numbers(
        counts, partition_by, frequency_sort_order(), "rank", totals=["requests"]
    )
    return ranked.selectExpr(
        *counts.columns,
        "rank",
        "requests / requests_total AS share",
        "requests_running / requests_total AS coverage",
    )


def category_levels(
    counts: DataFrame, top_n: int = DEFAULT_TOP_N, **top_n_overrides: int
) -> DataFrame:
    """Return the `level`s of each `field` after bucketing. One extra value is ranked to detect if 'other' is used."""
    limit = F.coalesce(
        *(F.when(F.col("field") == field, n) for field, n in top_n_overrides.items()),
        F.lit(top_n),
    )
    ranked = top_n_per_group(
        counts,
        ["field"],
        frequency_sort_order(),
        max([top_n, *top_n_overrides.values()]) + 1,
    )
    return ranked.select(
        "field",
        F.when(F.col("rank") <= limit, F.col("value"))
        .otherwise(OTHER_LEVEL)
        .alias("level"),
    )


def group_levels_by_field(
    pairs: Iterable[Sequence], fields: Sequence[str]
) -> dict[str, list]:
    """Group (field, level) pairs into a sorted list of distinct levels per field."""
    distinct_pairs = set(map(tuple, pairs))
    return {
        field: sorted(level for name, level in distinct_pairs if name == field)
        for field in fields
    }


def fit_levels(
    log: DataFrame, fields: Sequence[str] = FIELDS, top_n: int = DEFAULT_TOP_N
) -> dict[str, list[str]]:
    """Fit each field's vocabulary as a sorted list of at most `top_n` + 1 levels."""
    return group_levels_by_field(
        category_levels(value_counts(log, fields), top_n).collect(), fields
    )


def bucket_categories(value: Column, levels: Sequence[str]) -> Column:
    """Replace values that are not in `levels` with 'other'."""
    return F.when(value.isin(*levels), value).otherwise(OTHER_LEVEL)


def level_index(value: Column, levels: Sequence[str]) -> Column:
    """Return the index of the value's bucket in `levels`, or -1 for an 'other' bucket unseen in training."""
    position = F.array_position(F.lit(list(levels)).cast("array<string>"), value)
    other_index = levels.index(OTHER_LEVEL) if OTHER_LEVEL in levels else -1
    return F.coalesce(F.nullif(position, F.lit(0)) - 1, F.lit(other_index)).cast("int")


def with_bucketed_categories(
    log: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add `domain_top`, `browser_top` and `os_top` by bucketing each request's values with the fitted vocabularies."""
    buckets = [
        bucket_categories(F.col(column), levels[field]).alias(f"{field}_top")
        for field, column in FIELD_COLUMNS.items()
    ]
    return parse_requests(log).select(*log.columns, *buckets)


def top_categories(log: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return every level with its index, its request count and the number of original values merged into it."""
    counts = checkpoint(value_counts(log))
    levels = group_levels_by_field(category_levels(counts, top_n).collect(), FIELDS)

    def encode_value(encoder: Callable[[Column, Sequence[str]], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("field") == name, encoder(F.col("value"), levels[name]))
                for name in FIELDS
            )
        )

    keys = [
        "field",
        encode_value(bucket_categories).alias("level"),
        encode_value(level_index).alias("level_index"),
    ]
    return counts.groupBy(*keys).agg(
        F.sum("requests").alias("requests"), F.count("*").alias("merged_values")
    )


def fit_ranked_domains(log: DataFrame, size: int) -> list[str]:
    """Return the top `size` domains in descending order of request count."""
    return [
        row.value
        for row in value_counts(log, ["domain"])
        .orderBy(*frequency_sort_order())
        .limit(size)
        .collect()
    ]
