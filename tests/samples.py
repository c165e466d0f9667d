"""Small test datasets. All users, URLs and malformed records are synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitprint.operators.frames import create_small_dataframe
from visitprint.sources.schemas import REQUESTS_SCHEMA
from visitprint.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
MONDAY_EPOCH = 1704067200
HOUR, DAY = 3600, 86400
LOG_HEADER = "user_id;request_ts;referer;geo_id;user_agent"


def make_user_agent(browser, os_name) -> str:
    return repr({"browser": browser, "os": os_name})


def request(
    user_id,
    timestamp=MONDAY_EPOCH,
    referer="https://a.test/x",
    geo_id="1",
    user_agent=make_user_agent("Alder", "Oak"),
) -> tuple:
    return (
        user_id,
        None if timestamp is None else str(timestamp),
        referer,
        geo_id,
        user_agent,
    )


def make_requests_df(spark, rows):
    return create_small_dataframe(spark, rows, REQUESTS_SCHEMA.ddl)


def write_parquet(path: Path, rows, ddl: str) -> None:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir: Path, rows_by_table: dict) -> str:
    """Write every table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(
            output_dir / f"{name}.parquet", rows_by_table.get(name, []), schema.ddl
        )
    return str(output_dir)


USER_IDS = [
    None,
    "",
    " ",
    "NA",
    "u1",
    "U1",
    "u1 ",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    'q";,',
    "u2",
    "u3",
    "u4",
    "u5",
]
TIMESTAMPS = [
    *(
        None,
        "",
        "bad",
        "12d",
        "NaN",
        "Infinity",
        "0x1f",
        "2024-01-01",
        "0",
        "-1",
        "1.7e9",
        " 1704067200 ",
    ),
    *(
        "1704067200000",
        "9223372036",
        "-9223372036",
        "9223372037",
        "+1704067200.5",
        "4102444800",
        "1710052200",
    ),
    *(str(MONDAY_EPOCH + step * 29 * HOUR) for step in range(20)),
]
REFERERS = [
    *(
        None,
        "",
        "http://a.test/x",
        "HTTPS://a.test",
        "https://",
        "https://other",
        "https://Other/",
        "https://unknown",
    ),
    *(
        "https://a.test",
        "https://a.test/x",
        "https://A.test/x",
        'https://b.test/p;q="1",2',
        "https://жук.test/🐞",
    ),
    *(
        "http://r.test/?u=https://b.test/z",
        'https://c d,".test:8443?q=1',
        "https://a.test/two\nlines",
    ),
    *(f"https://site{i}.test/page" for i in range(8)),
]
USER_AGENTS = [
    *(
        None,
        "",
        "{}",
        "[1, 2]",
        "Alder/5.0",
        "{'browser': 'Ald",
        "{'browser': 7, 'os': ['Oak']}",
    ),
    """{"browser": "Ash's", "os": None, 'shell': {'browser': 'Inner', 'flags': {}, 'size': {'w': 480}}}""",
    r"""{'note': 'a \'os\': "None" \\', 'touch': True, 'browser': 'None Such', 'os': ''}""",
    *(
        make_user_agent(name, name.upper())
        for name in ("other", "Other", "unknown", "Alder", "alder", "B.2", "🌲", "ｚ")
    ),
    *(make_user_agent(f"Birch {i}", "Oak") for i in range(4)),
]
GEO_IDS = [None, "1", "1.0", "2", "3", "4", "5", "6", "99"]


def _random_log(seed: int, n_rows: int) -> list[tuple]:
    """Generate requests with edge-case values and exact duplicates. About a third come from one crawler."""
    choice = random.Random(seed).choice
    user_ids = USER_IDS + ["crawler"] * (len(USER_IDS) // 2)
    rows = [
        (
            choice(user_ids),
            choice(TIMESTAMPS),
            choice(REFERERS),
            choice(GEO_IDS),
            choice(USER_AGENTS),
        )
        for _ in range(n_rows)
    ]
    return rows + rows[:10] + [("timeless", None, None, None, None), request("once")]


def _random_vectors(seed: int) -> list[tuple]:
    choice = random.Random(seed).choice
    values = [None, NAN, INF, -INF, 0.0, *(step / 8 for step in range(-20, 21, 3))]
    rows = [
        (referer, *(choice(values) for _ in range(10)))
        for referer in REFERERS[:-3] + REFERERS[8:11]
    ]
    return (
        rows + rows[9:12] + [(REFERERS[-1], *[None] * 10), (REFERERS[-1], *[NAN] * 10)]
    )


DELIVERY_CONTENTS = [
    f"{LOG_HEADER}\nu1;{MONDAY_EPOCH};https://a.test/x;1;{{}}\nu1;{MONDAY_EPOCH};https://a.test/x;1;{{}}\nu2;bad;NA;;None",
    f'\N{BYTE ORDER MARK}\r\n{LOG_HEADER}\r\n\r\n"u;3";{MONDAY_EPOCH - DAY};"say ""hi""";"NULL"; x \r\nu4\r\n',
    f'extra;user_agent;geo_id;referer;request_ts;"user_id";user_id\nx;a"b;2;r;{MONDAY_EPOCH + DAY};u5;ignored\n;;;;;;\n',
    f'{LOG_HEADER}\nu1;1;2;3;4;surplus\n"u1"x;1\nu2;{MONDAY_EPOCH};"cut off\nu3;{MONDAY_EPOCH + 2 * DAY}\n"',
    "user_id;request_ts;referer;user_agent\nu1;1;r;a\nu2;2;r;a\n",
    f'"{LOG_HEADER}\nu1;1;r;g;a',
    LOG_HEADER,
    "\n\r\n",
    "",
    None,
]

_LABELS = [
    (None, 1),
    ("", 0),
    (" ", 1),
    ("NA", 0),
    ("u1", 1),
    ("u1", 0),
    ("U1", 0),
    ("U1", 0),
    ("u2", None),
]
_LABELS += [
    ("u2", 1),
    ("u3", 2),
    ("u3", 0),
    ("é", 1),
    ('q";,', 0),
    ("crawler", 1),
    ("timeless", 0),
    ("absent", 1),
]
_ROSTER = [
    "u4",
    None,
    "new",
    "u1",
    "",
    "NA",
    'q";,',
    "crawler",
    "u4",
    "new",
    " ",
    "timeless",
    None,
]

EDGE_CASE_TABLES = {
    "train_log": _random_log(1, 400),
    "test_log": _random_log(2, 150),
    "train_labels": [(3 * i - 5, *label) for i, label in enumerate(_LABELS)][::-1],
    "test_users": [(7 * i - 9, user_id) for i, user_id in enumerate(_ROSTER)][::-1],
    "referer_vectors": _random_vectors(3),
    "geo_info": [
        (None, "c0", "r0", "UTC"),
        ("1", "c1", "r1", "America/New_York"),
        ("1", "c1", "r1", "America/New_York"),
        ("2", "c1", None, "Asia/Kathmandu"),
        ("2", "c2", "r2", "Australia/Adelaide"),
        ("3", None, "r3", "Nowhere/Town"),
        ("4", "c2", None, "+03:00"),
        ("5", "C1", "r5", None),
        ("6", "c1", "r0", "asia/tokyo"),
    ],
    "log_files": [
        (20 - i, datetime(2024, 1, 1 + i // 3, 5), text)
        for i, text in enumerate(DELIVERY_CONTENTS)
    ],
}
