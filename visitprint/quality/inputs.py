"""Input profiling and data quality checks for rows that the job silently drops, defaults or duplicates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.features.events import drop_null_keys, parse_requests, with_time_columns
from visitprint.functions.referers import has_domain, referer_domain
from visitprint.operators.frames import union_all
from visitprint.operators.lookups import flag_matches
from visitprint.operators.ordering import most_frequent
from visitprint.sources.schemas import REQUEST_COLUMNS


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count, exact distinct count and total text length for each column of each table."""
    cell_dfs = []
    for input_name, df in tables.items():
        # Adding 0 normalizes -0.0 to 0.0 before numbers are compared as strings.
        stack_args = ", ".join(
            (
                f"'{name}', true, {name}"
                if sql_type == "string"
                else f"'{name}', false, string({name} + 0)"
            )
            for name, sql_type in df.dtypes
        )
        stack_expr = (
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, is_text, value)"
        )
        cell_dfs.append(
            df.select(F.lit(input_name).alias("input_name"), F.expr(stack_expr))
        )
        column_names = F.explode(F.lit(df.columns)).alias("column_name")
        cell_dfs.append(
            df.sparkSession.range(1, numPartitions=1).select(
                F.lit(input_name).alias("input_name"), column_names
            )
        )
    # The placeholder rows have a null `is_text`, so they aren't counted but keep an empty table's columns in the output.
    group_keys = ("input_name", "column_name")
    value_counts = (
        union_all(cell_dfs)
        .groupBy(*group_keys, "is_text", "value")
        .agg(F.count("is_text").alias("n"))
    )
    return value_counts.groupBy(*group_keys).agg(
        F.expr("sum(n) AS row_count"),
        F.expr("sum(if(value IS NULL, n, 0)) AS missing"),
        F.expr("count(value) AS distinct_values"),
        F.expr(
            "sum(if(is_text AND value IS NOT NULL, n * length(value), 0)) AS characters"
        ),
    )


def flag_missing_data(
    log: DataFrame, vectors: DataFrame, geo: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Add the boolean columns `no_user`, `no_domain`, `no_vector` and `no_geo` to every request."""
    traffic = log if traffic is None else traffic
    flagged_df = flag_matches(log, vectors, "referer", "has_vector", traffic)
    missing_flags = {
        "no_user": F.col("user_id").isNull(),
        "no_domain": ~has_domain(F.col("referer")),
        "no_vector": ~F.col("has_vector"),
        "no_geo": ~F.col("has_geo"),
    }
    return (
        flag_matches(flagged_df, geo, "geo_id", "has_geo", traffic)
        .withColumns(missing_flags)
        .drop("has_vector", "has_geo")
    )


def validate_log(log: DataFrame, vectors: DataFrame, geo: DataFrame) -> DataFrame:
    """Validate a request log in one scan, returning the `checked` and `violations` row counts for each `rule`."""
    flagged_df = flag_missing_data(parse_requests(log), vectors, geo, traffic=log)
    rules = {
        flag: f"count_if({flag})"
        for flag in ("no_user", "no_domain", "no_vector", "no_geo")
    }
    rules |= {
        "no_time": "count_if(request_time IS NULL)",
        "bad_agent": "count_if(NOT parsed)",
    }
    return _count_rule_violations(flagged_df, rules)


def validate_keyed_table(df: DataFrame, key: str) -> DataFrame:
    """Count null keys, duplicate keys and invalid `target` values (if that column exists), in `validate_log` format."""
    rules = {
        "no_key": f"count_if({key} IS NULL)",
        "repeated_key": f"count({key}) - count(DISTINCT {key})",
    }
    if "target" in df.columns:
        rules["bad_target"] = "count_if(target IS NULL OR target NOT IN (0, 1))"
    return _count_rule_violations(df, rules)


def repeated_requests(log: DataFrame) -> DataFrame:
    """Count exact duplicate requests and affected users per UTC day (null for requests without a timestamp)."""
    distinct_requests = with_time_columns(
        log.groupBy(*REQUEST_COLUMNS).agg(F.count("*").alias("copies"))
    )
    return distinct_requests.groupBy(
        F.col("request_time").cast("date").alias("request_date")
    ).agg(
        F.expr("sum(copies) AS requests"),
        F.expr("sum(copies - 1) AS repeats"),
        F.expr("count(DISTINCT if(copies > 1, user_id, NULL)) AS affected_users"),
        F.expr("max(copies) AS most_copies"),
    )


def lookup_fanout(log: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Report each duplicate lookup key's row count (`copies`), distinct rows (`variants`) and rows added by a join."""
    normalized_exprs = [
        f"nanvl({name}, NULL) AS {name}" if sql_type == "double" else name
        for name, sql_type in lookup.dtypes
    ]
    duplicate_keys = (
        drop_null_keys(lookup, join_key)
        .selectExpr(*normalized_exprs)
        .groupBy(*lookup.columns)
        .count()
        .groupBy(join_key)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("variants"))
        .filter("copies > 1")
    )
    return duplicate_keys.join(
        log.groupBy(join_key).count(), join_key, "left"
    ).selectExpr(
        f"{join_key} AS lookup_key",
        "copies",
        "variants",
        "coalesce(count, 0) AS requests",
        "requests * (copies - 1) AS extra_rows",
    )


def vector_coverage(log: DataFrame, vectors: DataFrame) -> DataFrame:
    """Count the requests and pages without a vector per domain, and report the most requested of those pages."""
    page_counts = drop_null_keys(log, "referer").groupBy("referer").count()
    covered_pages = (
        vectors.select("referer").distinct().withColumn("covered", F.lit(True))
    )
    return (
        page_counts.join(covered_pages, "referer", "left")
        .withColumn("uncovered", F.when(F.col("covered").isNull(), F.col("referer")))
        .groupBy(referer_domain(F.col("referer")).alias("domain"))
        .agg(
            F.sum("count").alias("requests"),
            F.expr("sum(if(covered, 0, count)) AS uncovered_requests"),
            F.count("*").alias("referers"),
            F.count("uncovered").alias("uncovered_referers"),
            most_frequent("count", "uncovered")["uncovered"].alias("top_uncovered"),
        )
    )


def user_overlap(
    train_log: DataFrame, labels: DataFrame, test_log: DataFrame, test_users: DataFrame
) -> DataFrame:
    """Count users and requests by the combination of inputs each user appears in. Uses a union to avoid joins."""
    inputs = {
        "train": train_log,
        "labels": labels,
        "test": test_log,
        "roster": test_users,
    }
    tagged_users = union_all(
        df.select("user_id", F.lit(name).alias("input")) for name, df in inputs.items()
    )
    count_exprs = [F.count_if(F.col("input") == name).alias(name) for name in inputs]
    user_counts = drop_null_keys(tagged_users).groupBy("user_id").agg(*count_exprs)
    return user_counts.groupBy(
        *((F.col(name) > 0).alias(f"in_{name}") for name in inputs)
    ).agg(
        F.count("*").alias("users"),
        F.sum("train").alias("train_requests"),
        F.sum("test").alias("test_requests"),
    )


def _count_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    counts = df.selectExpr(
        "count(*) AS checked",
        *(f"{count_expr} AS {rule}" for rule, count_expr in rules.items()),
    )
    return counts.unpivot("checked", list(rules), "rule", "violations").select(
        "rule", "checked", "violations"
    )
