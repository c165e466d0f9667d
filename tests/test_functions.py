"""Tests for column expressions. The malformed strings are synthetic inputs that exercise the parsers."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from visitprint.features.events import filter_timed_requests, with_time_columns
from visitprint.functions.agents import expand_user_agent, parse_user_agent
from visitprint.functions.referers import referer_domain, referer_path
from visitprint.functions.times import (
    hour_start,
    valid_timezone_or_null,
    to_local_time,
    week_start,
)
from visitprint.functions.values import finite, threshold_label
from visitprint.operators.frames import create_small_dataframe

UNPARSED_AGENT = (False, "unknown", "unknown")


def evaluate_expression(spark, column_fn, values, sql_type="string"):
    df = create_small_dataframe(
        spark, enumerate(values), f"position int, value {sql_type}"
    )
    return [
        result
        for _, result in sorted(
            df.select("position", column_fn(F.col("value"))).collect()
        )
    ]


def test_parse_user_agent_extracts_browser_and_os(spark):
    cases = {
        "{'browser': 'Alder', 'os': None}": (True, "Alder", "unknown"),
        "{'m': True, 'browser': 'None Such', 'os': ' Oak '}": (
            True,
            "None Such",
            " Oak ",
        ),
        '{"os": "", "browser": "Ash\'s"}': (True, "Ash's", ""),
        r"{'browser': 'a\x41\101\u00e9\t\d\\', 'os': '\ud83c\udf32'}": (
            True,
            "aAAé\t\\d\\",
            "🌲",
        ),
        r"{'browser': '\ud800'}": (True, "\N{REPLACEMENT CHARACTER}", "unknown"),
        "{'browser': 'first', 'browser': 'last'}": (True, "last", "unknown"),
        "{'browser': 7, 'os': ['Oak']}": (True, "unknown", "unknown"),
        "{'shell': {'browser': 'Inner'}, 'note': \"'os': 'Oak'\"}": (
            True,
            "unknown",
            "unknown",
        ),
        " {'browser': u'Alder', 'size': (1, -2.5e3),}\n": (True, "Alder", "unknown"),
        "{}": (True, "unknown", "unknown"),
        "{'browser': 'Ald": UNPARSED_AGENT,
        "{'browser': 'Alder'} junk": UNPARSED_AGENT,
        "{'browser': open('x')}": UNPARSED_AGENT,
        "{[1]: 2}": UNPARSED_AGENT,
        "{**{}}": UNPARSED_AGENT,
        "{'a', 'b'}": UNPARSED_AGENT,
        "{'a': '\0'}": UNPARSED_AGENT,
        "{'a': " * 5000: UNPARSED_AGENT,
        "['Alder']": UNPARSED_AGENT,
        "Alder/5.0 (Oak)": UNPARSED_AGENT,
        "": UNPARSED_AGENT,
        None: UNPARSED_AGENT,
    }
    assert [
        tuple(row) for row in evaluate_expression(spark, parse_user_agent, cases)
    ] == list(cases.values())


SCALARS = st.none() | st.booleans() | st.integers() | st.text()
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=5,
)
RECORDS = st.dictionaries(st.sampled_from(["browser", "os", "device"]), VALUES)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(RECORDS, min_size=10, max_size=20))
def test_parse_user_agent_handles_arbitrary_serialized_records(spark, records):
    expected = [
        (
            True,
            *(
                value if isinstance(value := record.get(key), str) else "unknown"
                for key in ("browser", "os")
            ),
        )
        for record in records
    ]
    assert [
        tuple(row)
        for row in evaluate_expression(spark, parse_user_agent, map(repr, records))
    ] == expected


def test_expand_user_agent_flattens_nested_records(spark):
    record = "{'é': 'x', 'd': {'s': {'w': 1.50, 'h': -1e3}, 'e': {}, 't': True}, 'n': 1, 'n': None, 'l': [{'k': 1}]}"
    key_collision = "{'a.b': 1, 'a': {'b': 1}}"
    flattened, deduplicated, malformed, missing = evaluate_expression(
        spark, expand_user_agent, [record, key_collision, "{'a", None]
    )
    assert set(map(tuple, flattened)) == {
        ("é", "text", "x"),
        ("d.s.w", "number", "1.50"),
        ("d.s.h", "number", "-1e3"),
        ("d.t", "boolean", "True"),
        ("n", "none", ""),
        ("l", "list", ""),
    }
    assert deduplicated == [("a.b", "number", "1")]
    assert malformed == missing == []


def test_referers_split_into_domain_and_path(spark):
    cases = {
        "https://a.test/x/y?q=1": ["a.test", "x/y?q=1"],
        "https://a.test": ["a.test", ""],
        "https://a.test/": ["a.test", ""],
        "https://a.test:8443?q=1": ["a.test:8443?q=1", ""],
        "http://r.test/?u=https://b.test/z": ["b.test", "z"],
        "https:///https://b.test//z ": ["b.test", "/z "],
        "https://a.test/x\ry\N{LINE SEPARATOR}z\nrest": [
            "a.test",
            "x\ry\N{LINE SEPARATOR}z",
        ],
        **dict.fromkeys(
            ["http://a.test/x", "HTTPS://a.test", "https://", "", None],
            ["unknown", "unknown"],
        ),
    }
    assert evaluate_expression(
        spark, lambda url: F.array(referer_domain(url), referer_path(url)), cases
    ) == [*cases.values()]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_request_timestamps_are_parsed_as_utc(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    invalid_timestamps = [
        "bad",
        "12d",
        "NaN",
        "Infinity",
        "1e999",
        "0x1f",
        "1,5",
        "١٢",
        "-",
        ".",
        "",
        None,
    ]
    cases = {
        "0": (0, datetime(1970, 1, 1), 0, 3),
        "-1": (-1, datetime(1969, 12, 31, 23, 59, 59), 23, 2),
        "-1e-30": (-1e-30, datetime(1969, 12, 31, 23, 59, 59, 999999), 23, 2),
        "1.000001": (1.000001, datetime(1970, 1, 1, 0, 0, 1, 1), 0, 3),
        ".0000019": (1.9e-6, datetime(1970, 1, 1, 0, 0, 0, 1), 0, 3),
        "\t+1704067200.9 \n": (
            1704067200.9,
            datetime(2024, 1, 1, 0, 0, 0, 900000),
            0,
            0,
        ),
        "1.7E+9": (1.7e9, datetime(2023, 11, 14, 22, 13, 20), 22, 1),
        "9223372036": (9223372036, datetime(2262, 4, 11, 23, 47, 16), 23, 4),
        "9223372036.5": (9223372036.5, None, None, None),
        "1704067200000": (1704067200000, None, None, None),
        "1e300": (1e300, None, None, None),
        **dict.fromkeys(invalid_timestamps, (None, None, None, None)),
    }
    log_df = create_small_dataframe(
        spark, [[raw_ts] for raw_ts in cases], "request_ts string"
    ).repartition(2)
    assert {
        raw_ts: tuple(parts) for raw_ts, *parts in with_time_columns(log_df).collect()
    } == cases
    assert {row.request_ts for row in filter_timed_requests(log_df).collect()} == {
        raw_ts for raw_ts in cases if cases[raw_ts][1]
    }


def test_timestamp_truncation_ignores_session_timezone_dst_gap(spark):
    dst_gap_timestamps = [datetime(2024, 3, 10, 2, 30, 5)]
    assert evaluate_expression(
        spark, hour_start, dst_gap_timestamps, "timestamp_ntz"
    ) == [datetime(2024, 3, 10, 2)]
    assert evaluate_expression(
        spark, week_start, dst_gap_timestamps, "timestamp_ntz"
    ) == [datetime(2024, 3, 4).date()]


def test_local_time_applies_dst_and_requires_exact_timezone_names(spark):
    def get_local_hours(zone):
        timestamps = [
            F.expr(f"TIMESTAMP_NTZ'2024-03-{day} 12:20:00'") for day in ("09", "11")
        ]
        return F.array(
            *(
                F.hour(to_local_time(ts, valid_timezone_or_null(spark, zone)))
                for ts in timestamps
            )
        )

    cases = {
        "America/New_York": [7, 8],
        "Asia/Kathmandu": [18, 18],
        "EST": [7, 7],
        "Etc/GMT-3": [15, 15],
    }
    cases |= dict.fromkeys(
        ["asia/tokyo", "+03:00", "PST", "Nowhere/Town", "", None], [12, 12]
    )
    assert evaluate_expression(spark, get_local_hours, cases) == list(cases.values())


def test_non_finite_values_become_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate_expression(spark, finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_positive_label_requires_probability_above_threshold(spark):
    assert evaluate_expression(spark, threshold_label, [0.5, 0.500001], "double") == [
        0,
        1,
    ]
