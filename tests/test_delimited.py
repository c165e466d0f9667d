"""Tests for reading and writing delimited files. The edge-case and malformed inputs are synthetic."""

import csv
import random

import pytest

from tests.comparison import assert_same_rows, executed_plans
from tests.samples import LOG_HEADER, INF, NAN, make_requests_df
from visitprint.errors import InputError, StorageError
from visitprint.operators.frames import create_small_dataframe
from visitprint.quality.inputs import profile_columns
from visitprint.sources.delimited import (
    RECORD_LIMIT_SETTING,
    read_delimited,
    write_delimited,
)
from visitprint.sources.schemas import (
    LABELS_SCHEMA,
    REQUESTS_SCHEMA,
    TEST_USERS_SCHEMA,
    VECTORS_SCHEMA,
)
from visitprint.sources.tables import Tables

SINGLE_LINE_TEXTS = [
    " a ",
    "a;b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "#first",
    "жук🐞",
]
SINGLE_LINE_TEXTS += ["na", " NA", "\t", "\0", "x" * 9000]
MULTILINE_TEXTS = [
    "two\nlines",
    "carriage\rreturn",
    "both\r\nkinds",
    "\n",
    f"\n{LOG_HEADER}\n",
]


def records(folder, delimiter):
    return [
        list(csv.reader(open(path, newline=""), delimiter=delimiter))
        for path in sorted(folder.glob("part-*"))
    ]


@pytest.mark.parametrize(
    "texts",
    [
        SINGLE_LINE_TEXTS,
        SINGLE_LINE_TEXTS + MULTILINE_TEXTS,
        ["only\ra return", "ends\r"],
    ],
    ids=["single lines", "line breaks", "carriage returns"],
)
def test_strings_round_trip(spark, tmp_path, texts):
    rows = [(text,) * 5 for text in texts] * 2 + [
        (None,) * 5,
        tuple(LOG_HEADER.split(";")),
    ]
    write_delimited(make_requests_df(spark, rows).repartition(3), str(tmp_path / "log"))
    loaded_df = read_delimited(spark, str(tmp_path / "log"), REQUESTS_SCHEMA)
    assert_same_rows(loaded_df.collect(), rows)


def test_numbers_round_trip_with_subset_of_component_columns(spark, tmp_path):
    values = [0.1 + 0.2, -1e-300, 1e21, INF, -INF]
    rows = [(value, "r") for value in [*values, NAN, None]]
    write_delimited(
        create_small_dataframe(spark, rows, "component3 double, referer string"),
        str(tmp_path / "vectors"),
    )
    loaded_df = read_delimited(spark, str(tmp_path / "vectors"), VECTORS_SCHEMA)
    assert loaded_df.dtypes == [("referer", "string"), ("component3", "double")]
    assert sorted((row.component3 for row in loaded_df.collect()), key=str) == sorted(
        [*values, None, None], key=str
    )


def test_resolves_columns_by_name_in_each_file(spark, tmp_path):
    (tmp_path / "a 1%[x].csv").write_text(
        "\N{BYTE ORDER MARK}user_id;target\r\nu1;1.0\r\n\r\nNA;junk\r\n"
    )
    (tmp_path / "b.csv").write_text(
        '\nnote;"target";user_id\nx;0;"null"\ny;1.5;u2\nshort\n'
    )
    (tmp_path / "c.csv").write_text('\N{BYTE ORDER MARK}"user_id";target\n"u\n3";1\n')
    loaded_df = read_delimited(spark, str(tmp_path), LABELS_SCHEMA, multiline=True)
    assert sorted(loaded_df.collect()) == [
        (1, "u1", 1),
        (2, None, None),
        (3, None, 0),
        (4, "u2", None),
        (5, None, None),
        (6, "u\n3", 1),
    ]


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "lines, fault",
    [
        (['u;1;"https://cut off'], "broken quote"),
        (['u;1;"https://cut off', "u;2", 'u;3;"https://cut off too'], "broken quote"),
        (['u;1;"closed" early'], "broken quote"),
        (["u;1;https://a/p;q;17;{}"], "surplus field"),
    ],
    ids=["open quote", "two cut-off lines", "text after a quote", "surplus field"],
)
def test_malformed_file_error_reports_file_name_and_cause(
    spark, tmp_path, lines, fault, multiline
):
    (tmp_path / "fine.csv").write_text("\n".join([LOG_HEADER, *["u;0"] * 100]))
    (tmp_path / "faulty.csv").write_text("\n".join([LOG_HEADER, "u;0", *lines, "u;4"]))
    with pytest.raises(
        InputError, match=f"faulty.csv has a {fault} in the record that starts: u;1;"
    ):
        read_delimited(spark, str(tmp_path), REQUESTS_SCHEMA, multiline=multiline)


def test_reads_mid_field_quotes_literally_and_detects_multiline_records(
    spark, tmp_path
):
    (tmp_path / "stray.csv").write_text('note;user_id\nsix";u1\n"a;""b";u"2\n')
    (tmp_path / "turned.csv").write_text("user_id;note\nu3;x\n")
    assert sorted(
        read_delimited(spark, str(tmp_path), TEST_USERS_SCHEMA).collect()
    ) == [(1, "u1"), (2, 'u"2'), (3, "u3")]
    (tmp_path / "wrapped.csv").write_text('note;user_id;more\nsix";"u\n4";six"\n')
    assert max(read_delimited(spark, str(tmp_path), TEST_USERS_SCHEMA).collect()) == (
        4,
        "u\n4",
    )


def test_distinguishes_oversized_record_from_unclosed_quote(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "300", RECORD_LIMIT_SETTING: "500"})
    for suffix, expected_error in [
        ('"\nu2', "a record that is too large"),
        ("u2", "a broken quote"),
    ]:
        (tmp_path / "roster.csv").write_text('user_id\n"' + "long\n" * 150 + suffix)
        with pytest.raises(InputError, match=f"roster.csv has {expected_error}"):
            read_delimited(spark, str(tmp_path), TEST_USERS_SCHEMA, multiline=True)


def test_preserves_quoted_line_breaks_across_input_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    rng = random.Random(0)
    values = [
        "".join(rng.choices('\n\n";ab', k=rng.choice([1, 4, 9]))) for _ in range(300)
    ] + ["long\n" * 150]
    rng.shuffle(values)
    with open(tmp_path / "roster.csv", "w", newline="") as file:
        csv.writer(file, delimiter=";").writerows(
            [("user_id", "note"), *zip(values, reversed(values))]
        )
    assert sorted(
        read_delimited(
            spark, str(tmp_path), TEST_USERS_SCHEMA, multiline=True
        ).collect()
    ) == list(enumerate(values, 1))


def test_files_with_same_header_are_read_once_without_shuffle(spark, tmp_path):
    for name in "abc":
        (tmp_path / f"{name}.csv").write_text(f"\n{LOG_HEADER}\n{name};1\n")
    with executed_plans(spark) as plans:
        loaded_df = read_delimited(spark, str(tmp_path), REQUESTS_SCHEMA)
    assert sorted(row.user_id for row in loaded_df.collect()) == ["a", "b", "c"]
    header_plan, read_plan = plans
    assert "CollectLimit" in header_plan and "Exchange" not in read_plan


def test_preserves_row_order_across_input_splits(
    spark, as_if_large, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    users = [f"user{i * 7919 % 500}" for i in range(500)]
    (tmp_path / "roster.csv").write_text("\n".join(["user_id", *users]))
    assert sorted(
        read_delimited(spark, str(tmp_path / "roster.csv"), TEST_USERS_SCHEMA).collect()
    ) == list(enumerate(users, 1))


def test_reports_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="absent.csv does not exist"):
        read_delimited(spark, str(tmp_path / "absent.csv"), LABELS_SCHEMA)
    (tmp_path / "good.csv").write_text("")
    with pytest.raises(InputError, match="no header"):
        read_delimited(spark, str(tmp_path), LABELS_SCHEMA)
    (tmp_path / "good.csv").write_text("user_id;target\nu1;1\n")
    (tmp_path / "wrong.csv").write_text("user_id;Target\nuser_id;target\n")
    with pytest.raises(
        InputError, match="wrong.csv lacks the required columns: target"
    ):
        read_delimited(spark, str(tmp_path), LABELS_SCHEMA)


def test_tables_are_validated_and_cast_to_schema(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    with pytest.raises(InputError, match="test_users is missing"):
        tables.read("test_users")
    tables.write("test_users", spark.range(1).selectExpr("id AS user_id"))
    with pytest.raises(InputError, match="row_order"):
        tables.read("test_users")
    tables.write(
        "test_users",
        spark.range(1).selectExpr("17 AS user_id", "1 AS row_order", "2 AS unused"),
    )
    assert tables.test_users.collect() == [(1, "17")]


def test_profile_columns_returns_exact_statistics(spark):
    df = create_small_dataframe(
        spark,
        [("🐞é", 0.0), ("🐞é", -0.0), ("", 1.5), (None, None)],
        "text string, number double",
    )
    assert sorted(profile_columns({"filled": df, "empty": df.limit(0)}).collect()) == [
        ("empty", "number", 0, 0, 0, 0),
        ("empty", "text", 0, 0, 0, 0),
        ("filled", "number", 4, 1, 2, 0),
        ("filled", "text", 4, 1, 2, 4),
    ]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(StorageError, match="notes.txt"):
            write_delimited(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
