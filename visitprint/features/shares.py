"""Per-user request distributions over categories, hours and weekdays."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitprint.features.events import drop_null_keys, parse_requests, with_time_columns
from visitprint.features.layout import fit_calendar
from visitprint.features.vocabulary import (
    FIELD_COLUMNS,
    DEFAULT_TOP_N,
    category_levels,
    fit_levels,
    level_index,
    group_levels_by_field,
)
from visitprint.functions.agents import user_agent_field
from visitprint.functions.referers import referer_domain
from visitprint.operators.frames import create_small_dataframe
from visitprint.operators.lookups import lookup_join


def crosstab_aggregates(
    column: str, codes: Iterable[int], weight: str = "1"
) -> list[Column]:
    """Build the aggregates `<column>_counts` (one count per code) and `<column>_total` for an integer column.

    The total includes every row with a non-null code, even one not in `codes`. Both use partial aggregation, so a hot
    key such as a crawler shuffles only one row per task. Any number of crosstabs can share one `groupBy`.
    """
    counts = ", ".join(
        f"coalesce(sum({weight}) FILTER (WHERE {column} = {code}), 0)" for code in codes
    )
    return [
        F.expr(f"cast(array({counts}) AS array<bigint>) AS {column}_counts"),
        F.expr(
            f"coalesce(sum({weight}) FILTER (WHERE {column} IS NOT NULL), 0) AS {column}_total"
        ),
    ]


def row_share_sql(count: str, total: str) -> str:
    """Return SQL for a count's share of its total. A total of 0 gives 0."""
    return f"{count} / greatest({total}, 1)"


def category_shares(
    log: DataFrame, field: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each user's `requests` and `share` for every level of 'domain', 'browser' or 'os', including zeros."""
    levels = fit_levels(log, [field], top_n)[field]
    encoded = parse_requests(drop_null_keys(log)).withColumn(
        "code", level_index(F.col(FIELD_COLUMNS[field]), levels)
    )
    return _explode_shares(
        encoded, range(len(levels)), F.lit(levels).cast("array<string>"), field
    )


def agent_field_shares(
    log: DataFrame, field: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each user's `requests` and `share` for every `level` of a user-agent field, such as 'device.kind'."""
    value = user_agent_field(F.col("user_agent"), field)
    agents = (
        log.groupBy("user_agent")
        .count()
        .withColumns({"field": F.lit(field), "value": value})
    )
    counts = agents.groupBy("field", "value").agg(F.sum("count").alias("requests"))
    levels = group_levels_by_field(category_levels(counts, top_n).collect(), [field])[
        field
    ]
    encoded = drop_null_keys(log).withColumn("code", level_index(value, levels))
    return _explode_shares(
        encoded, range(len(levels)), F.lit(levels).cast("array<string>"), "level"
    )


def calendar_shares(log: DataFrame, part: str) -> DataFrame:
    """Return each user's `requests` and `share` per observed UTC 'hour' or 'weekday', ignoring null timestamps."""
    levels = fit_calendar(log)[part]
    encoded = with_time_columns(drop_null_keys(log)).withColumn("code", F.col(part))
    return _explode_shares(encoded, levels, F.lit(levels).cast("array<int>"), part)


def sparse_domain_shares(log: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Return each user's domain shares in sparse form: ascending `indexes` into `domains` and their `shares`.

    Out-of-vocabulary domains all map to index `len(domains)`, so the vocabulary size bounds each user's arrays.
    """
    vocabulary = create_small_dataframe(
        log.sparkSession, enumerate(domains), "index int, domain string"
    )
    requests = drop_null_keys(log).select(
        "user_id", referer_domain(F.col("referer")).alias("domain")
    )
    return (
        lookup_join(requests, vocabulary, "domain")
        .fillna({"index": len(domains)})
        .groupBy("user_id", "index")
        .count()
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("index", "count"))).alias("cells"),
            F.sum("count").alias("total"),
        )
        .selectExpr(
            "user_id",
            "cells.index AS indexes",
            "transform(cells, cell -> cell.count / total) AS shares",
        )
    )


def _explode_shares(
    encoded: DataFrame, codes: Iterable[int], labels: Column, label_column: str
) -> DataFrame:
    crosstab = encoded.groupBy("user_id").agg(*crosstab_aggregates("code", codes))
    exploded = crosstab.select(
        "user_id",
        "code_total",
        F.posexplode("code_counts").alias("position", "requests"),
    )
    share = F.expr(row_share_sql("requests", "code_total")).alias("share")
    return exploded.select(
        "user_id", F.get(labels, "position").alias(label_column), "requests", share
    )
