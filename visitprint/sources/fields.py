"""Column expressions for parsing delimited text.

A field that starts with a double quote ends at its closing quote, with embedded quotes doubled. Other quotes are literal.
"""

import re

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SEPARATOR = ";"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
QUOTED_FIELD_PREFIX_PATTERN = '"(?:[^"]++|"")*+'


def strip_bom(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_fields(record: Column, sep: str = SEPARATOR) -> Column:
    """Split a record into raw fields, keeping quotes. Return null if a quote is unclosed or closes mid-field."""
    terminated_record = F.concat(record, F.lit(sep))
    field_pattern = _build_field_pattern(sep)
    sep_pattern = re.escape(sep)
    no_field_is_quoted = ~record.startswith('"') & ~record.contains(f'{sep}"')
    fields = F.regexp_extract_all(
        terminated_record, F.lit(rf"\G({field_pattern}){sep_pattern}")
    )
    return F.when(no_field_is_quoted, F.split(record, sep_pattern)).when(
        terminated_record.rlike(rf"\A(?:(?:{field_pattern}){sep_pattern})*+\z"), fields
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null unless it is quoted."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def parse_header(record: Column, sep: str = SEPARATOR) -> Column:
    return F.transform(split_fields(record, sep), field_value)


def join_quoted_lines(
    lines: DataFrame, sep: str = SEPARATOR, max_bytes: int = 2**31
) -> DataFrame:
    """Merge lines (`file`, `block`, `position`, `text`) into records, each with the position of its first line.

    Blocks are consecutive input splits of a file. One task merges the lines of each block, and only a row or two per
    block go to the per-file task that merges records across blocks. A record that crosses a block boundary is truncated
    if it is unclosed or exceeds `max_bytes` (`oversized`), so a huge file cannot end up in a single value.
    """
    block_keys = ["file", "block"]
    file_window = Window.partitionBy("file").orderBy("block", "piece")
    lines = _with_quote_state(lines, sep)
    fragment_index = _sum_preceding(
        F.col("ends").cast("int"), Window.partitionBy(*block_keys).orderBy("position")
    )
    fragments = (
        lines.withColumn("piece", fragment_index)
        .groupBy(
            *block_keys,
            "piece",
            (F.col("entered_open") & (F.col("piece") == 0)).alias("continues"),
        )
        .agg(
            F.min("position").alias("position"),
            _concat_lines("position"),
            F.max("ends").alias("ends"),
        )
    )
    is_complete = F.col("ends") & ~F.col("continues")
    partial_records = fragments.filter(~is_complete).withColumn(
        "record", _sum_preceding(F.col("ends").cast("int"), file_window)
    )
    record_window = Window.partitionBy("file", "record")
    is_closed = F.max("ends").over(record_window)
    record_bytes = F.sum(F.octet_length("text")).over(record_window)
    merged_records = (
        partial_records.withColumns(
            {"closed": is_closed, "oversized": is_closed & (record_bytes > max_bytes)}
        )
        .filter("closed AND NOT oversized OR NOT continues")
        .groupBy("file", "record", "oversized")
        .agg(
            F.min("block").alias("block"),
            F.min_by("position", "block").alias("position"),
            _concat_lines("block"),
        )
    )
    columns = [*block_keys, "position", "text", "oversized"]
    return (
        fragments.filter(is_complete)
        .withColumn("oversized", F.lit(False))
        .select(columns)
        .union(merged_records.select(columns))
    )


def _with_quote_state(lines: DataFrame, sep: str) -> DataFrame:
    """Add the flags `ends` (the line ends its record) and `entered_open` (its block starts inside a quoted field).

    Each line preserves the in-quotes state, toggles it, or resets it to a fixed value. The state is therefore the last
    reset value plus the toggles since, modulo 2. Window functions compute it within each block, then across blocks.
    """
    open_quote_pattern = rf"\A(?:(?:{_build_field_pattern(sep)}){re.escape(sep)})*+{QUOTED_FIELD_PREFIX_PATTERN}\z"
    opens_quote = F.col("opens")
    stays_open = F.col("stays_open")
    block_window = Window.partitionBy("file", "block").orderBy("position")
    base_on_reset = F.when(
        opens_quote == stays_open, opens_quote.cast("int") - F.col("flips")
    )
    lines = (
        lines.withColumn("opens", F.col("text").rlike(open_quote_pattern))
        .withColumn(
            "stays_open", F.concat(F.lit('"'), "text").rlike(open_quote_pattern)
        )
        .withColumn(
            "flips", F.sum((opens_quote & ~stays_open).cast("int")).over(block_window)
        )
        .withColumn("base", F.last(base_on_reset, ignorenulls=True).over(block_window))
    )
    file_window = Window.partitionBy("file").orderBy("block")
    previous_base = F.last(F.col("base") - F.col("earlier"), ignorenulls=True).over(
        _preceding_rows_window(file_window)
    )
    block_start_states = (
        lines.groupBy("file", "block")
        .agg(F.max("flips").alias("flips"), F.max_by("base", "position").alias("base"))
        .withColumn("earlier", _sum_preceding(F.col("flips"), file_window))
        .select(
            "file",
            "block",
            ((F.zeroifnull(previous_base) + F.col("earlier")) % 2).alias("entry"),
        )
    )
    return lines.join(block_start_states, ["file", "block"]).withColumns(
        {
            "ends": (F.coalesce("base", "entry") + F.col("flips")) % 2 == 0,
            "entered_open": F.col("entry") == 1,
        }
    )


def _build_field_pattern(sep: str) -> str:
    return f'{QUOTED_FIELD_PREFIX_PATTERN}"|[^"{re.escape(sep)}][^{re.escape(sep)}]*+|'


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.zeroifnull(F.sum(value).over(_preceding_rows_window(window)))


def _concat_lines(order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, "text")))["text"], "\n"
    ).alias("text")
