"""End-to-end CLI tests using one delimited file per input, as a user would supply them."""

import csv

import pytest

from tests.samples import EDGE_CASE_TABLES, write_parquet
from visitprint import jobs
from visitprint.cli import main
from visitprint.features.layout import FeatureLayout
from visitprint.learning.boosting import BoostingSettings
from visitprint.operators.workspace import get_shared_folder
from visitprint.sources.folders import list_names
from visitprint.sources.schemas import JOB_INPUT_SCHEMAS, REQUESTS_SCHEMA, ROW_ORDER

MULTILINE_ARGS = ["--multiline", "train_log", "test_log", "referer_vectors"]


@pytest.fixture
def inputs(tmp_path):
    """Write the six input files. Labels and test users rely on line order instead of a row order column."""
    (tmp_path / "inputs").mkdir()
    for table_name, file_name in jobs.INPUT_FILES.items():
        rows = [
            tuple(JOB_INPUT_SCHEMAS[table_name].types),
            *EDGE_CASE_TABLES[table_name],
        ]
        if ROW_ORDER in rows[0]:
            rows = [row[1:] for row in [rows[0], *sorted(rows[1:])]]
        with open(tmp_path / "inputs" / file_name, "w", newline="") as file:
            csv.writer(
                file, delimiter=";", quoting=csv.QUOTE_ALL, lineterminator="\n"
            ).writerows(rows)
    return tmp_path / "inputs"


def read_export(folder, delimiter):
    part_files = sorted(folder.glob("part-*"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(open(path, newline=""), delimiter=delimiter)
    ]


def test_job_runs_resumes_and_retrains_when_training_inputs_change(
    spark, inputs, tmp_path, caplog
):
    output_dir = tmp_path / "output"
    command = [
        "run",
        "--inputs",
        str(inputs),
        "--output",
        str(output_dir),
        "--max-rounds",
        "5",
        "--min-leaf-users",
        "1",
    ]
    command += MULTILINE_ARGS
    assert main(command) == 0
    predictions = read_export(output_dir / "predictions", ";")
    expected_user_ids = [
        "u4",
        "",
        "new",
        "u1",
        "",
        "",
        'q";,',
        "crawler",
        "u4",
        "new",
        " ",
        "timeless",
        "",
    ]
    assert [row["user_id"] for row in predictions] == expected_user_ids
    assert {row["target"] for row in predictions} <= {"0", "1"}
    features = read_export(output_dir / "train_features", ",")
    assert sorted(row["user_id"] for row in features) == [
        " ",
        "U1",
        "crawler",
        'q";,',
        "timeless",
        "u1",
        "é",
    ]
    assert "component0_median" in features[0] and "target" not in features[0]
    assert "ROC AUC" in caplog.text and "They begin" in caplog.text

    caplog.clear()
    with open(inputs / "test_users.csv", "a") as test_users_file:
        test_users_file.write("u5\n")
    assert main(command) == 0
    assert "Resuming" in caplog.text and "Kept round" not in caplog.text
    assert read_export(output_dir / "predictions", ";")[:-1] == predictions

    caplog.clear()
    with open(inputs / "train_labels.csv", "a") as labels_file:
        labels_file.write("u5;1\n")
    assert main(command) == 0
    assert "Kept round" in caplog.text


def test_job_cleans_up_intermediate_tables(spark, inputs, tmp_path):
    existing_names = set(list_names(spark, get_shared_folder(spark)))
    paths = jobs.input_paths(str(inputs))
    settings = BoostingSettings(max_rounds=2)
    predictions_df = jobs.train_and_score(
        spark, paths, str(tmp_path / "output"), settings, MULTILINE_ARGS[1:]
    )
    assert all(
        name.startswith("rdd-")
        for name in set(list_names(spark, get_shared_folder(spark))) - existing_names
    )
    assert predictions_df.count() == len(EDGE_CASE_TABLES["test_users"])


def test_job_fails_before_training_on_malformed_input(spark, inputs, tmp_path, capsys):
    # Append a deliberately truncated record with an unclosed quote.
    with open(inputs / "test_users.csv", "a") as test_users_file:
        test_users_file.write('"cut off\nu5\n')
    assert (
        main(
            [
                "run",
                "--inputs",
                str(inputs),
                "--output",
                str(tmp_path / "output"),
                *MULTILINE_ARGS,
            ]
        )
        == 1
    )
    assert "test_users.csv has a broken quote" in capsys.readouterr().err
    assert [path.name for path in (tmp_path / "output").iterdir()] == ["tables"]


def test_job_fails_fast_on_missing_input_file(spark, inputs, tmp_path, capsys):
    command = ["run", "--inputs", str(inputs), "--output", str(tmp_path / "output")]
    assert main([*command, "--geo-info", str(tmp_path / "absent.csv")]) == 1
    assert "geo_info is missing" in capsys.readouterr().err
    assert not (tmp_path / "output").exists()


def test_cli_runs_query_ingest_and_stream_commands(spark, awkward_folder, tmp_path):
    table_args = ["--tables", awkward_folder]
    assert (
        main(
            [
                "query",
                "cold_start_users",
                *table_args,
                "--result",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "query",
                "cold_start_users",
                *table_args,
                "--output",
                str(tmp_path / "unused"),
            ]
        )
        == 1
    )
    assert (
        main(
            [
                "query",
                "fit_feature_layout",
                *table_args,
                "--output",
                str(tmp_path / "layout"),
            ]
        )
        == 0
    )
    assert (
        FeatureLayout.load(spark, str(tmp_path / "layout")).feature_names[0]
        == "requests_count"
    )
    assert spark.read.parquet(str(tmp_path / "report")).collect() == [("new", 2, 5)]
    assert main(["ingest", *table_args, "--store", str(tmp_path / "daily")]) == 0
    assert spark.read.parquet(str(tmp_path / "daily/requests")).count() == 5
    write_parquet(
        tmp_path / "feed/first.parquet",
        EDGE_CASE_TABLES["test_log"],
        REQUESTS_SCHEMA.ddl,
    )
    stream_args = [
        "--feed",
        str(tmp_path / "feed"),
        "--store",
        str(tmp_path / "events"),
    ]
    assert main(["stream", "scores", *table_args, *stream_args]) == 1
    assert main(["stream", "events", *table_args, *stream_args]) == 0
    assert not spark.read.parquet(str(tmp_path / "events/table")).isEmpty()
