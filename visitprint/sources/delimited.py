"""Strict parsing of delimited UTF-8 files with a header, mapped to a declared schema by column name.

Spark's CSV reader silently maps columns by position, drops extra fields and lets an unclosed quote consume the text
after it. Files are therefore read as lines, split across tasks, and parsed by `visitprint.sources.fields`. A malformed
quote or an extra field fails the read. Files that all share a header are read once. Otherwise an extra pass finds each
file's header and joins it to that file's lines. Quoted line breaks require a shuffle, so multiline parsing is used as
a fallback when line-by-line parsing fails.
"""

import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitprint.errors import InputError
from visitprint.functions.values import MISSING_TOKENS, nullify_tokens, to_number
from visitprint.operators.frames import map_concurrently
from visitprint.operators.lookups import lookup_join
from visitprint.operators.ordering import add_row_numbers
from visitprint.operators.workspace import materialize
from visitprint.sources.fields import (
    SEPARATOR,
    field_value,
    parse_header,
    join_quoted_lines,
    split_fields,
)
from visitprint.sources.folders import exists, create_overwrite_writer
from visitprint.sources.schemas import JOB_INPUT_SCHEMAS, ROW_ORDER, InputSchema
from visitprint.sources.tables import Tables

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

POSITION_COLUMNS = ("file", "block", "position")
BROKEN_QUOTE = "broken_quote"
MISSING_COLUMN = "missing_column"
SURPLUS_FIELD = "surplus_field"
INPUT_ERROR_PATTERN = re.compile("Faulty input: (.*?) End of fault.", re.DOTALL)
MALFORMED_QUOTE_MESSAGE = "has a broken quote in the record that starts: "
MAX_PREVIEW_CHARS = 80

# A record must fit in one task's memory. Records that span input splits and exceed this limit raise an explicit error.
RECORD_LIMIT_SETTING = "spark.visitprint.maxRecordBytes"
RECORD_LIMIT = 2**28


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: InputSchema,
    sep: str = SEPARATOR,
    null_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool = False,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Read a file or folder into the declared schema and persist it with `store`. Headers may differ between files.

    Quoted fields may contain line breaks; set `multiline` to save time if they are expected. Short records are padded,
    and `null_tokens` and unparseable numbers become null. If the schema declares `row_order` and any file lacks it, it
    is generated by numbering the records from 1, with files sorted by name.
    """

    def apply_schema(records: DataFrame, coverage: Mapping[str, float]) -> DataFrame:
        types = {
            name: sql_type for name, sql_type in schema.types.items() if coverage[name]
        }
        field_indexes = {
            name: F.array_position("header", name).cast("int") - 1 for name in types
        }
        df = (
            records.select(
                *POSITION_COLUMNS,
                *(
                    F.get("fields", index).alias(name)
                    for name, index in field_indexes.items()
                ),
            )
            .withColumns({name: field_value(F.col(name)) for name in types})
            .withColumns(
                {name: nullify_tokens(F.col(name), null_tokens) for name in types}
            )
            .withColumns(
                {
                    name: _cast_field(F.col(name), sql_type)
                    for name, sql_type in types.items()
                }
            )
        )
        if coverage.get(ROW_ORDER, 1) < 1:
            df = add_row_numbers(
                materialize(df.drop(ROW_ORDER)), [], POSITION_COLUMNS, ROW_ORDER
            )
        return store(schema.conform(df, path))

    return consume_records(
        spark,
        path,
        replace(schema, optional={*schema.optional, ROW_ORDER}),
        apply_schema,
        sep,
        multiline,
    )


def consume_records(
    spark: SparkSession,
    path: str,
    schema: InputSchema,
    consume: Callable[[DataFrame, Mapping[str, float]], DataFrame],
    sep: str = SEPARATOR,
    multiline: bool = False,
) -> DataFrame:
    """Call `consume` with the data records and the fraction of files that contain each declared column.

    Each record has its position columns, raw `fields` and its file's `header` names. Parse errors are raised lazily,
    so `consume` must materialize its result. It is called again if the headers turn out to differ or records span
    multiple lines.
    """
    if not exists(spark, path):
        raise InputError(f"{path} does not exist")
    records = _read_records(spark, path, sep, multiline)
    first_header = (
        records.filter("block = 0")
        .select(parse_header(F.col("text"), sep).alias("names"))
        .first()
    )
    if first_header is None:
        raise InputError(f"{path} holds no header line")

    def validate_and_consume(
        records_with_headers: DataFrame, coverage: Mapping[str, float]
    ) -> DataFrame:
        try:
            return consume(
                _validate_records(records_with_headers, schema.required, sep), coverage
            )
        except (PySparkException, Py4JJavaError) as error:
            if error_match := INPUT_ERROR_PATTERN.search(str(error)):
                raise InputError(error_match[1]) from None
            raise

    def consume_with_per_file_headers() -> DataFrame:
        first_records = get_first_records(records)
        names = F.array_compact(parse_header(F.col("first_text"), sep))
        coverage_df = first_records.agg(
            *(
                F.avg(F.array_contains(names, name).cast("int")).alias(name)
                for name in schema.types
            )
        )
        return validate_and_consume(
            with_per_file_headers(records, first_records, sep),
            coverage_df.first().asDict(),
        )

    if multiline:
        return consume_with_per_file_headers()
    # An error may only mean that a file has a different header or a quoted line break, so only the last attempt raises.
    if first_header.names is not None:
        try:
            return validate_and_consume(
                _with_shared_header(records, first_header.names),
                {name: name in first_header.names for name in schema.types},
            )
        except InputError as input_error:
            if MALFORMED_QUOTE_MESSAGE not in str(input_error):
                with suppress(InputError):
                    return consume_with_per_file_headers()
    return consume_records(spark, path, schema, consume, sep, multiline=True)


def get_first_records(records: DataFrame) -> DataFrame:
    """Return the position and text of each file's first record."""
    first_record = F.min(F.struct("block", "position", "text")).alias("first")
    first_records = records.groupBy("file").agg(first_record).select("file", "first.*")
    return materialize(
        first_records.toDF("file", "first_block", "first_position", "first_text")
    )


def with_per_file_headers(
    records: DataFrame, first_records: DataFrame, sep: str = SEPARATOR
) -> DataFrame:
    """Add `header`, the column names from each file's first record, and an `is_header` flag marking that record."""
    return lookup_join(records, first_records, "file").select(
        *records.columns,
        parse_header(F.col("first_text"), sep).alias("header"),
        F.expr("block = first_block AND position = first_position").alias("is_header"),
    )


def with_parse_errors(
    records_with_headers: DataFrame,
    required_columns: Sequence[str],
    sep: str = SEPARATOR,
) -> DataFrame:
    """Add each record's `fields` and a `fault` error code, which is null for valid records."""
    # Exploding a one-element array blocks predicate pushdown, which would evaluate the split again in later filters.
    split_df = records_with_headers.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("text"), sep)))
    )
    return split_df.withColumn(
        "fault",
        F.when(F.col("fields").isNull(), BROKEN_QUOTE)
        .when(
            F.col("is_header") & (F.size(_find_missing_columns(required_columns)) > 0),
            MISSING_COLUMN,
        )
        .when(F.size("fields") > F.size("header"), SURPLUS_FIELD),
    )


def write_delimited(df: DataFrame, path: str, sep: str = SEPARATOR) -> None:
    """Write a folder of delimited files, each with a header, overwriting any previous output."""
    create_overwrite_writer(df, path).csv(path, sep=sep, **CSV_OPTIONS)


def require_inputs(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Fail fast if any of the named inputs doesn't exist."""
    for name, path in paths.items():
        if not exists(spark, path):
            raise InputError(f"The input {name} is missing: {path} does not exist")


def load_inputs(
    paths: Mapping[str, str], tables: Tables, multiline: Collection[str] = ()
) -> None:
    """Convert the delimited files of each named input to a typed table, so that later passes never parse text.

    `multiline` names the inputs known to contain quoted line breaks.
    """
    require_inputs(tables.spark, paths)

    def load_input(name: str) -> None:
        store = partial(tables.write, name)
        read_delimited(
            tables.spark,
            paths[name],
            JOB_INPUT_SCHEMAS[name],
            multiline=name in multiline,
            store=store,
        )

    map_concurrently(tables.spark, load_input, paths)


def _read_records(
    spark: SparkSession, path: str, sep: str, multiline: bool
) -> DataFrame:
    """Read non-empty records with their position columns. Hadoop's line reader drops a leading byte order mark."""
    position_exprs = (
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    )
    records = (
        spark.read.text(path, lineSep="\n")
        .select(*position_exprs, "value")
        .toDF(*POSITION_COLUMNS, "text")
    )
    if multiline:
        max_bytes = int(spark.conf.get(RECORD_LIMIT_SETTING, str(RECORD_LIMIT)))
        records = materialize(join_quoted_lines(records, sep, max_bytes))
        if oversized := records.filter("oversized").select("file").first():
            raise InputError(
                f"{oversized.file} has a record that is too large: raise {RECORD_LIMIT_SETTING} from {max_bytes}"
            )
    text = F.col("text")
    trimmed = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return records.filter(~text.isin("", "\r")).withColumn("text", trimmed)


def _with_shared_header(records: DataFrame, column_names: list[str]) -> DataFrame:
    """Like `with_per_file_headers`, without the extra pass. Assumes a shared header, which `_validate_records` checks."""

    @F.arrow_udf("boolean")
    def is_first_record(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch in batches:
            file_hashes = batch.to_numpy()
            yield pa.array(
                (file_hashes != np.append(previous_hash, file_hashes[:-1]))
                & (file_hashes != 0)
            )
            previous_hash = file_hashes[-1]

    first_block_file_hash = F.when(F.col("block") == 0, F.xxhash64("file")).otherwise(0)
    is_header = is_first_record.asNondeterministic()(first_block_file_hash)
    return records.withColumns(
        {"header": F.lit(column_names).cast("array<string>"), "is_header": is_header}
    )


def _validate_records(
    records_with_headers: DataFrame, required_columns: Sequence[str], sep: str
) -> DataFrame:
    error_code = F.col("fault")
    preview = F.left("text", F.lit(MAX_PREVIEW_CHARS))
    missing_columns = F.array_join(_find_missing_columns(required_columns), ", ")
    error_message = (
        F.when(
            error_code == BROKEN_QUOTE,
            F.concat(F.lit(MALFORMED_QUOTE_MESSAGE), preview),
        )
        .when(
            F.col("is_header")
            & (F.transform("fields", field_value) != F.col("header")),
            "has another header",
        )
        .when(
            error_code == MISSING_COLUMN,
            F.concat(F.lit("lacks the required columns: "), missing_columns),
        )
        .when(
            error_code == SURPLUS_FIELD,
            F.concat(F.lit("has a surplus field in the record that starts: "), preview),
        )
    )
    raise_expr = F.raise_error(
        F.format_string("Faulty input: %s %s End of fault.", "file", error_message)
    )
    is_data = F.when(error_message.isNull(), ~F.col("is_header")).otherwise(raise_expr)
    return (
        with_parse_errors(records_with_headers, required_columns, sep)
        .filter(is_data)
        .select(*POSITION_COLUMNS, "header", "fields")
    )


def _find_missing_columns(required_columns: Sequence[str]) -> Column:
    return F.array_except(F.lit(list(required_columns)).cast("array<string>"), "header")


def _cast_field(text: Column, sql_type: str) -> Column:
    if sql_type == "double":
        return F.coalesce(
            to_number(text),
            F.when(text.rlike(r"(?i)\A[+-]?inf(inity)?\z"), text.try_cast("double")),
        )
    if sql_type in ("int", "bigint"):
        # Tools that store nullable integers as floats write them as "1.0".
        return F.regexp_replace(text, r"\.0*\s*\z", "").try_cast(sql_type)
    return text.try_cast(sql_type)
