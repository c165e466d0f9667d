"""Corpus pipeline: quality filtering, line deduplication, near-duplicate removal, decontamination and BPE encoding.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and `benchmark`
tables, and processes the full output of the previous stage. All stages except the last return the columns of `docs`.

Every stage processes texts of any length without truncation and returns empty output for empty input. Extra columns
may have any name: the first four stages pass them through unchanged, and the last drops them.
"""

from pyspark.sql import DataFrame, SparkSession

from visitprint.llm.decontamination import decontaminate
from visitprint.llm.jaccard import drop_near_duplicates
from visitprint.llm.line_dedup import drop_shared_lines
from visitprint.llm.quality import drop_low_quality
from visitprint.llm.queries import encode_and_decode, read_table
from visitprint.operators.workspace import create_temporary_folder, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    A value equal to a threshold passes. Duplicate rows are counted individually and pass or fail together.
    """
    return drop_low_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents. Every row is retained, even if all its lines are removed.

    The document with the largest id keeps the line. Null and empty texts are unchanged.
    """
    return drop_shared_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates. Texts without words are all kept.

    The similarity threshold is inclusive, ties on id are broken by a hash of the text, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest. Texts without words are all kept.

    A document is contaminated if at least 5% of its words are matched. Duplicate rows get the same result.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null or empty text yields no ids.

    Duplicate rows are encoded individually.
    """
    return encode_and_decode(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results as Parquet to the shared directory."""
    *upstream_stages, (_, final_stage) = STAGES
    return final_stage(
        spark, _run_and_store_stages(spark, upstream_stages, sf_dir), sf_dir
    )


def _run_and_store_stages(spark: SparkSession, stages: list, sf_dir: str) -> DataFrame:
    """Run and materialize `stages` on `documents`. Each intermediate corpus is deleted once the next is written."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    path = f"{create_temporary_folder(spark, name)}/documents"
    with temporary_tables(spark):
        stage(
            spark, _run_and_store_stages(spark, upstream_stages, sf_dir), sf_dir
        ).write.parquet(path)
    return spark.read.parquet(path)
