"""Run each corpus operator with its default settings on a full table from a folder of `<name>.parquet` tables.

The results are compact reports with one row per input row. Long outputs are hashed so that runs can be compared.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitprint.llm.bpe import round_trip
from visitprint.llm.decontamination import find_contamination
from visitprint.llm.extraction import extract_main_text, train_block_tree
from visitprint.llm.jaccard import find_near_duplicate_groups
from visitprint.llm.line_dedup import dedup_lines
from visitprint.llm.periodic_runs import find_runs, most_repeated_run
from visitprint.llm.pieces import round_trip_pieces
from visitprint.llm.quality import evaluate_quality
from visitprint.llm.records import read_records, write_records
from visitprint.llm.starter_pages import generate_starter_pages
from visitprint.llm.token_counts import count_tokens
from visitprint.llm.tokenizer_files import resolve_tokenizer_path
from visitprint.llm.url_filter import RULE_SCHEMA, evaluate_urls
from visitprint.llm.whitening import fit_whitening, identity_error, whiten
from visitprint.operators.frames import create_small_dataframe
from visitprint.operators.workspace import resolve_output_folder

BPE_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"
END_ID = 1

URL_RULES = (
    ("site", "net/", "block"),
    ("site", "example.net/en/", "allow"),
    ("site", "example.com/de/", "block"),
    ("site", "org/fr/", "allow"),
    ("pattern", "casino", "block"),
    ("pattern", "poker", "block"),
    ("pattern", "free-bet*", "block"),
    ("pattern", "cheap-pill*", "block"),
    ("pattern", "adult-*", "block"),
    ("pattern", "porn", "block"),
    ("pattern", "xxx", "block"),
    ("pattern", "spam-*", "block"),
    ("pattern", "ads-track*", "block"),
    ("pattern", "/wp-login.php", "block"),
    ("pattern", "adult-education", "allow"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's base counts, whether it is kept, and which signals fall outside its group's thresholds."""
    evaluated = evaluate_quality(read_table(spark, folder, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    reasons = F.array_join("out_of_range", ",").alias("reasons")
    return evaluated.select("row.doc_id", *count_cols, "base_failed", "kept", reasons)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which benchmark items they match."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using a decision tree trained on the starter pages."""
    extracted = extract_main_text(
        read_table(spark, folder, "pages"),
        train_block_tree(generate_starter_pages(spark)),
    )
    return extracted.select(
        "row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shingle count and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def token_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token records to the new folder `output`, then read back and summarize each record."""
    output = resolve_output_folder(spark, output, "token records")
    write_records(
        read_table(spark, folder, "documents"),
        output,
        resolve_tokenizer_path(BPE_FILE),
        END_ID,
    )

    @F.arrow_udf("bigint")
    def crc32(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists],
            pa.int64(),
        )

    return read_records(spark, output).select(
        "doc_id",
        "start",
        _array_size("token_ids").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's total and dropped line counts, with a digest of the remaining text."""
    deduplicated = dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


SHARED_LINES_SQL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS row_number, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), exploded AS (
    SELECT row_number, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM numbered
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM exploded
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_number, doc_id
"""


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the token count of each document's best unigram segmentation."""
    return count_tokens(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(PIECE_FILE)
    ).select("doc_id", "n_tokens")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each page's URL is allowed, with the site `rule` or `pattern` that determined the verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return evaluate_urls(
        pages, create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    ).selectExpr(
        "row.page_id",
        "host",
        "path",
        "if(kind = 'site', rule, NULL) AS rule",
        "verdict",
        "if(kind = 'pattern', rule, NULL) AS pattern",
    )


def bpe_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return encode_and_decode(read_table(spark, folder, "documents")).drop("token_ids")


def encode_and_decode(documents: DataFrame) -> DataFrame:
    """Return the `bpe_report` columns for the given documents, followed by `token_ids`."""
    return _select_digests(
        round_trip(documents.select("doc_id", "text"), resolve_tokenizer_path(BPE_FILE))
    )


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top 32 whitened components of each valid embedding, one row per component, with fit diagnostics."""
    return summarize_whitening(read_table(spark, folder, "embeddings"))


def summarize_whitening(embeddings: DataFrame) -> DataFrame:
    """Return the `whitening_report` rows for the given embeddings. `deviation` is null if it overflows 64 bits."""
    model = fit_whitening(embeddings)
    deviation = F.col("deviation").try_cast("long").alias("deviation")
    whitened = whiten(embeddings.select("vec_id", "embedding"), model).select(
        "row.vec_id", deviation, "whitened"
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(identity_error(embeddings, model)).alias("identity_error"),
    )


def piece_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SentencePiece token count (including EOS), with digests of its ids and decoded text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return _select_digests(
        round_trip_pieces(documents, resolve_tokenizer_path(PIECE_FILE), end=True)
    ).drop("token_ids")


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Report each document's periodic run count and most repeated run, with digests of its runs and collapsed text."""
    with_runs = find_runs(documents.select("doc_id", "text")).withColumn(
        "best", most_repeated_run(F.col("runs"))
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    normalized_text = F.trim(F.regexp_replace("collapsed", r"\s{2,}|[\x09-\x0D]", " "))
    return with_runs.select(
        "row.doc_id",
        _array_size("runs").alias("n_runs"),
        *("best.start", "best.length", "best.period"),
        F.expr("1000 * best.length div best.period AS exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def _select_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
