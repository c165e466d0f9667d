"""Helpers for comparing Spark results with DuckDB reference queries or brute-force implementations."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from visitprint.sources.tables import SCHEMAS

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
}


def connect(folder: str):
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_duckdb_sql(sql: str, folder: str) -> list[tuple]:
    return connect(folder).sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    connection = connect(folder)
    sql_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
    assert result_df.dtypes == [
        (name, DUCKDB_TYPES[sql_type]) for name, sql_type, *_ in sql_schema
    ]
    assert_same_rows(result_df.collect(), connection.sql(sql).fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of queries executed in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(count)
        return [executions.apply(index) for index in range(executions.size())]

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions(1)), default=-1
    )
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions(100)
        if execution.executionId() > baseline_id
    ]


def brute_force_auc(scores) -> float:
    """Compute ROC AUC from (target, score) rows by comparing every positive-negative pair."""
    targets, values = np.array(list(scores)).T
    return float(
        (
            np.sign(
                np.subtract.outer(values[targets == 1], values[targets == 0])
            ).mean()
            + 1
        )
        / 2
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by exact-valued columns first, so floating-point error cannot reorder rows that have a key."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value:.5e}" if isinstance(value, float) else "" for value in row
    ]


def _close(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
