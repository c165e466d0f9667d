"""Test that the SQL functions match the equivalent column expressions."""

import pytest
from pyspark.sql import functions as F

from tests.samples import REFERERS, TIMESTAMPS
from visitprint.cli import main
from visitprint.features.events import with_time_columns
from visitprint.functions.referers import has_domain, split_referer
from visitprint.functions.sql import register_functions
from visitprint.functions.times import hour_start, week_start
from visitprint.operators.frames import create_small_dataframe

PARSED_COLUMNS = "referer_domain, referer_path, seconds, request_time, hour, weekday"


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    register_functions(spark)
    times = [*TIMESTAMPS, "1.000001", "-0.0000005", "1e999", "1e30", "1710037800"]
    rows = [(i, time, REFERERS[i % len(REFERERS)], "x") for i, time in enumerate(times)]
    path = str(tmp_path_factory.mktemp("sql") / "log")
    create_small_dataframe(
        spark, rows, "id int, request_ts string, referer string, unread string"
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def decoded(log):
    return with_time_columns(log.withColumns(split_referer(F.col("referer"))))


def test_scalar_functions_match_column_expressions(spark, log, decoded):
    sql_df = spark.sql(
        """SELECT id, has_domain(referer), referer_domain(referer), referer_path(referer), epoch_seconds(request_ts),
            request_time(request_ts), hour_start(request_time(request_ts)), week_start(request_time(request_ts))
        FROM {log}""",
        log=log,
    )
    time = F.col("request_time")
    columns = PARSED_COLUMNS.split(", ")[:4]
    expected_df = decoded.select(
        "id", has_domain(F.col("referer")), *columns, hour_start(time), week_start(time)
    )
    assert sorted(sql_df.collect()) == sorted(expected_df.collect())


def test_table_functions_compile_to_plain_projection(spark, log, decoded):
    query = f"SELECT id, {PARSED_COLUMNS} FROM {{log}}, LATERAL split_referer(referer), LATERAL decode_time(request_ts)"
    sql_df = spark.sql(query, log=log)
    assert sorted(sql_df.collect()) == sorted(
        decoded.select("id", *PARSED_COLUMNS.split(", ")).collect()
    )
    plan = sql_df._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Join", "Exchange", "unread"))


def test_cli_runs_sql_on_tables(spark, awkward_folder, tmp_path):
    statement = "SELECT DISTINCT referer_domain(referer) AS domain FROM train_log WHERE user_id = 'once'"
    assert (
        main(
            [
                "sql",
                statement,
                "--tables",
                awkward_folder,
                "--result",
                str(tmp_path / "rows"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "rows")).collect() == [("a.test",)]
