"""Remove lines duplicated across documents, such as menus and licence notices, using only built-in functions.

Lines are shuffled as 128-bit hashes. Documents per hash are counted with partial aggregation, and the joins salt hot
keys, so a line present in every document does not skew a single task. Texts are shuffled at most once, for the join
with the line positions to drop.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.llm.columns import (
    ascii_lower,
    input_row_struct,
    row_key,
    text_or_empty,
    replace_text,
)
from visitprint.operators.lookups import lookup_join
from visitprint.operators.workspace import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_LENGTH = 20
MIN_DOCUMENTS = 3


def dedup_lines(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return each input `row` with `n_lines`, `n_dropped` and `kept_text` (the remaining lines, in order).

    Lines are compared after trimming whitespace and ASCII lowercasing. A line of at least `min_length` characters
    that appears in at least `min_documents` documents is kept only in the document with the largest id, which retains
    all its occurrences. Rows with the same id count as one document. Rows with a null id are not counted, but still
    have shared lines removed. A null or empty text is treated as one empty line.
    """
    occurrences = materialize(_hash_lines(documents, min_length))
    line_stats = occurrences.groupBy("line_hash").agg(
        F.count_distinct("doc_id").alias("n_documents"), F.max("doc_id").alias("keeper")
    )
    shared_lines = materialize(
        line_stats.filter(F.col("n_documents") >= min_documents).drop("n_documents")
    )
    duplicates = lookup_join(occurrences, shared_lines, "line_hash", "inner").filter(
        "NOT doc_id <=> keeper"
    )
    positions_to_drop = duplicates.groupBy("row_key").agg(
        F.collect_set("position").alias("dropped")
    )

    rows = lookup_join(
        documents.select(input_row_struct(), row_key()),
        positions_to_drop,
        "row_key",
        traffic=occurrences,
    )
    lines = F.col("lines")
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    kept_positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    # Exploding a one-element array prevents the optimizer from inlining the split into the lambda below.
    return rows.withColumn(
        "lines", F.explode(F.array(F.split(text_or_empty("row.text"), "\n")))
    ).select(
        "row",
        F.size(lines).cast("long").alias("n_lines"),
        F.size(dropped).cast("long").alias("n_dropped"),
        F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        ).alias("kept_text"),
    )


def drop_shared_lines(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove the lines that `dedup_lines` drops, preserving all input rows and columns. A null text stays null."""
    deduplicated = dedup_lines(documents, min_length, min_documents)
    return replace_text(deduplicated, F.col("n_dropped") > 0, F.col("kept_text"))


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    keyed = documents.select(
        "doc_id", row_key(), F.split(text_or_empty(), "\n").alias("lines")
    )
    lines = keyed.select(
        "doc_id", "row_key", F.posexplode("lines").alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_length
    )
    return trimmed.withColumn(
        "line_hash", F.unhex(F.md5(ascii_lower(F.col("line"))))
    ).drop("line")
