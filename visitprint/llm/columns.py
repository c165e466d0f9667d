"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def input_row_struct() -> Column:
    """Nest all columns in the struct `row` to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def row_key() -> Column:
    """Build a non-null join key that two rows share only if they have the same id and text."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64(text_or_empty())
    ).alias("row_key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def replace_text(df: DataFrame, is_changed: Column, new_text: Column) -> DataFrame:
    """Unnest the input columns from `row`, updating `text` and, if present, `n_chars` where `is_changed` is true."""
    row = F.col("row")
    updated_row = row.withField("text", new_text)
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", F.length(new_text).cast(row_schema["n_chars"].dataType)
        )
    return df.select(F.inline(F.array(F.when(is_changed, updated_row).otherwise(row))))
