"""Parse user-agent records, which are logged as Python dict literals.

`from_json` cannot parse this format: `None`, `True`, tuples and several escape sequences are not valid JSON. The
column has low cardinality, so each task dictionary-encodes its Arrow batches and parses each distinct record once.
"""

import ast
import warnings
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from visitprint.functions.values import UNKNOWN

PARSE_CACHE_SIZE = 50_000

AGENT_TYPE = pa.struct(
    [("parsed", pa.bool_()), ("browser", pa.string()), ("os", pa.string())]
)
FIELDS_TYPE = pa.list_(
    pa.struct([("field", pa.string()), ("kind", pa.string()), ("value", pa.string())])
)


def parse_user_agent(user_agent: Column) -> Column:
    """Parse a user-agent record into a non-null struct of `parsed`, `browser` and `os`.

    `parsed` is true if the whole string is a single dict literal. `browser` and `os` hold the values of those
    top-level keys, or 'unknown' if the record is malformed or the value is missing or not a string.
    """
    return _decode_distinct(_parse_browser_and_os, AGENT_TYPE, user_agent)


def expand_user_agent(user_agent: Column) -> Column:
    """Flatten a record with arbitrary keys into an array of (`field`, `kind`, `value`) structs, one per value.

    Nested keys are joined by dots. `kind` is 'text', 'number', 'boolean', 'none' or 'list'. Numbers keep their
    original formatting, and lists are not flattened.
    """
    return _decode_distinct(_flatten_fields, FIELDS_TYPE, user_agent)


def user_agent_field(user_agent: Column, field: str) -> Column:
    """Extract the text, number or boolean at a dotted path such as 'device.kind' as a string, or else 'unknown'."""

    def extract_field(text: str) -> str:
        values = (
            value
            for name, kind, value in _flatten_fields(text)
            if name == field and kind not in ("none", "list")
        )
        return next(values, UNKNOWN)

    return _decode_distinct(extract_field, pa.string(), user_agent)


def _decode_distinct(
    decode: Callable[[str], object], result_type: pa.DataType, column: Column
) -> Column:
    @F.arrow_udf(from_arrow_type(result_type))
    def decode_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_decode = lru_cache(PARSE_CACHE_SIZE)(decode)
        for batch in batches:
            encoded = batch.fill_null("").dictionary_encode()
            with warnings.catch_warnings(action="ignore", category=SyntaxWarning):
                decoded = [
                    cached_decode(text) for text in encoded.dictionary.to_pylist()
                ]
            yield pa.array(decoded, result_type).take(encoded.indices)

    return decode_records(column)


def _parse_dict_literal(text: str) -> tuple[ast.Dict | None, dict]:
    """Return the AST node and value of a dict literal, or (None, {}) if invalid. The input is never executed."""
    try:
        node = ast.parse(text, mode="eval").body
        return (
            (node, ast.literal_eval(node)) if isinstance(node, ast.Dict) else (None, {})
        )
    except (
        SyntaxError,
        ValueError,
        TypeError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return None, {}


def _parse_browser_and_os(text: str) -> tuple[bool, str, str]:
    node, record = _parse_dict_literal(text.strip(" \t\r\n"))
    names = (record.get("browser"), record.get("os"))
    return node is not None, *(
        _sanitize_surrogates(name) if isinstance(name, str) else UNKNOWN
        for name in names
    )


def _flatten_fields(text: str) -> list[tuple[str, str, str]]:
    text = text.strip(" \t\r\n")
    node, _ = _parse_dict_literal(text)
    return sorted(set(_iter_leaf_fields(text, node, ""))) if node else []


def _iter_leaf_fields(
    text: str, record: ast.Dict, prefix: str
) -> Iterator[tuple[str, str, str]]:
    for key, node in dict(
        zip(map(ast.literal_eval, record.keys), record.values)
    ).items():
        field = _sanitize_surrogates(f"{prefix}{key}")
        match ast.literal_eval(node):
            case dict():
                yield from _iter_leaf_fields(text, node, f"{field}.")
            case None:
                yield field, "none", ""
            case bool() as value:
                yield field, "boolean", str(value)
            case int() | float() | complex():
                yield field, "number", ast.get_source_segment(text, node)
            case list() | tuple() | set():
                yield field, "list", ""
            case value:
                yield field, "text", _sanitize_surrogates(str(value))


def _sanitize_surrogates(text: str) -> str:
    """Combine escaped surrogate pairs and replace unpaired surrogates, which UTF-8 cannot encode."""
    return (
        text
        if text.isascii()
        else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    )
