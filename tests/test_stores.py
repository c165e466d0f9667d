"""Test file ingestion and the stores that tolerate reruns and interruptions."""

import csv
import io
import random
from datetime import date

import pytest

from tests.comparison import assert_same_rows
from tests.samples import EDGE_CASE_TABLES, DAY, MONDAY_EPOCH
from visitprint.operators.frames import create_small_dataframe
from visitprint.plans.deliveries import check_input_files, load_log_files
from visitprint.sources.request_store import RequestStore
from visitprint.sources.schemas import DELIVERIES_SCHEMA, REQUEST_COLUMNS
from visitprint.sources.tables import Tables

EXPECTED_ACCEPTED_ROWS = [
    (20, "u1", str(MONDAY_EPOCH), "https://a.test/x", "1", "{}"),
    (20, "u1", str(MONDAY_EPOCH), "https://a.test/x", "1", "{}"),
    (20, "u2", "bad", None, None, None),
    (19, "u;3", str(MONDAY_EPOCH - DAY), 'say "hi"', None, " x "),
    (19, "u4", None, None, None, None),
    (18, "u5", str(MONDAY_EPOCH + DAY), "r", "2", 'a"b'),
    (18, None, None, None, None, None),
    (17, "u3", str(MONDAY_EPOCH + 2 * DAY), None, None, None),
]
EXPECTED_LEDGER = [
    (20, "loaded", 3, 0),
    (19, "loaded", 2, 0),
    (18, "loaded", 2, 0),
    (17, "loaded", 1, 4),
    (16, "bad_header", 0, 2),
    (15, "bad_header", 0, 1),
    (14, "loaded", 0, 0),
    *((file_id, "empty", 0, 0) for file_id in (13, 12, 11)),
]
EXPECTED_DAILY_STATS = [
    (date(2023, 12, 31), 1, 1, 1, 1),
    (date(2024, 1, 1), 2, 1, 1, 0),
    (date(2024, 1, 2), 1, 1, 1, 0),
    (date(2024, 1, 3), 1, 1, 1, 0),
]


@pytest.fixture
def files(spark):
    return create_small_dataframe(
        spark, EDGE_CASE_TABLES["log_files"], DELIVERIES_SCHEMA.ddl
    )


def raise_interrupted(*_):
    raise InterruptedError


def test_lines_are_accepted_or_quarantined_with_reason(spark, files, tmp_path):
    store = RequestStore(spark, str(tmp_path))
    assert store.read("requests").isEmpty()
    store.add(files.unionByName(files.filter("file_id >= 17")))
    store.add(files)
    assert_same_rows(
        store.read("requests").select("file_id", *REQUEST_COLUMNS).collect(),
        EXPECTED_ACCEPTED_ROWS,
    )
    assert_same_rows(store.read("ledger").collect(), EXPECTED_LEDGER)
    quarantined = sorted(store.read("quarantine").collect())
    assert [row[:3] for row in quarantined if row.line_no == 0] == [
        *((file_id, 0, "empty") for file_id in (11, 12, 13)),
        *((file_id, 0, "bad_header") for file_id in (15, 16)),
    ]
    assert [row[1:] for row in quarantined if row.file_id == 17] == [
        (1, "surplus_fields", "u1;1;2;3;4;surplus"),
        (2, "broken_quoting", '"u1"x;1'),
        (3, "broken_quoting", f'u2;{MONDAY_EPOCH};"cut off'),
        (5, "broken_quoting", '"'),
    ]


def test_loading_into_same_store_is_idempotent(spark, awkward_folder, tmp_path):
    for _ in range(2):
        assert_same_rows(
            load_log_files(spark, awkward_folder, str(tmp_path)).collect(),
            EXPECTED_ACCEPTED_ROWS,
        )


def reference_csv_parse(text: str | None) -> tuple:
    """Return (status, error line number, record count) using Python's CSV reader in strict mode."""
    reader = csv.reader(
        io.StringIO((text or "").removeprefix("\N{BYTE ORDER MARK}")),
        delimiter=";",
        strict=True,
    )
    header, record_count, line_no = None, 0, 1
    try:
        for record in reader:
            if record and header is None:
                header = record
                if not set(REQUEST_COLUMNS) <= set(header):
                    return "missing_column", line_no, 0
            elif record:
                record_count += 1
                if len(record) > len(header):
                    return "surplus_field", line_no, 0
            line_no = reader.line_num + 1
    except csv.Error:
        return "broken_quote", line_no, 0
    return "ok" if header else "empty", None, record_count


@pytest.mark.parametrize(
    "folder_fixture", ["medium_folder", "awkward_folder", "empty_folder"]
)
def test_file_validation_matches_strict_csv_reader(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    expected = [
        (row.file_id, *reference_csv_parse(row.file_text))
        for row in Tables(spark, folder).log_files.collect()
    ]
    assert_same_rows(check_input_files(spark, folder).collect(), expected)


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def count_segments(df) -> int:
    return len({path.rsplit("/", 1)[0] for path in df.inputFiles()})
