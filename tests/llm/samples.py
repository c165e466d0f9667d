"""Small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitprint.operators.frames import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key n_words kept group lines line position dropped spans item_ids found set_id label root size stays "
    "blob findings token_ids decoded n_tokens start shard origin blocks host path rule token verdict _salt a.b"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One  two\tthree\r\nfour",
    "İstanbul ΟΔΟΣ Straße ǅ ÉCOLE é ́x ﬁn",
    "no break em line\x85next\x1cfile\x1funit zero​width",
    "😀 日本語のテキスト 𝒳 \x00 nul ﻿ \U0010ffff",
    "It's we'll THEY'RE 'tis ''s 12345 3.14 a_b [x] `y` <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> </w>",
    "a" * 5000,
    "ab " * 3000,
)


def prose(seed, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random words. Texts from different seeds have no passages in common."""
    rng = Random(seed)
    words = [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows, coalesced to three partitions."""
    full_rows = [
        (*row, "en", "web")[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return create_small_dataframe(spark, full_rows, DOCUMENT_SCHEMA).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, duplicates, an id with two texts, and null ids and group keys."""
    shared_text = prose("shared", 40)
    return [
        *((100 + i, text, "en", "web") for i, text in enumerate(EDGE_CASE_TEXTS)),
        (200, prose("long", 40_000), "en", "web"),
        (201, shared_text, "en", "web"),
        (201, shared_text, "en", "web"),
        (201, prose("same id", 40), "de", None),
        (None, shared_text, None, None),
        (None, prose("no id", 40), None, "web"),
        (None, None, None, None),
        (-(2**63), shared_text.upper(), "en", "web"),
        (2**63 - 1, shared_text + " tail", "en", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_id_and_text(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.select("doc_id", "text").collect()]
