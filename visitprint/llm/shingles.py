"""Build document shingle sets, reduced to the shingles they share with other sets.

Only shingles in at least two distinct sets contribute to an overlap, and shingles with identical posting lists always
count together. A single shuffle of packed hashes therefore compresses each set into a short list of *runs*: groups of
shingles with the same posting list, whose `weight` is their shingle count. The overlap of two sets is the total weight
of their shared runs. Texts are scanned twice and never shuffled. Duplicates share a `set_id` and are counted once.

Shingles are 64-bit hashes. A collision only matters if a one-shingle difference moves a pair across a threshold.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from visitprint.llm.columns import row_key, text_or_empty
from visitprint.llm.tasks import bounded_slices
from visitprint.operators.workspace import materialize

CHUNK_BYTES = 2**23
POSTINGS_PER_BUCKET = 2**22
MIN_BUCKETS = 256
# A shingle is hot if its postings would fill an eighth of a bucket. At most `MAX_HOT_SHINGLES` are treated as hot.
HOT_SHINGLES_PER_BUCKET = 8
MAX_HOT_SHINGLES = 2**20
MIN_CHUNK_REPEATS = 3

SUMMARY_COLUMNS = {
    "n_shingles": "bigint",
    "set_id": "bigint",
    "spare_id": "bigint",
    "repeats": "array<struct<shingle: bigint, holders: bigint>>",
}
SHARED_SHINGLES_SCHEMA = (
    "set_id bigint, holders bigint, signature bigint, run bigint, weight bigint"
)


class ShingleSets(NamedTuple):
    """`members` has one row per document: `doc_id`, `row_key`, `n_shingles` and `set_id` (null if it has no shingles).

    `runs` has one row per set and run: `set_id`, `run` (minimum shingle hash), `weight` and `holders` (set count).
    """

    members: DataFrame
    runs: DataFrame


def build_shingle_sets(documents: DataFrame, shingle_size: int) -> ShingleSets:
    """Build sets of `shingle_size`-word shingles, splitting on ASCII whitespace and lowercasing ASCII letters.

    A text with fewer words produces a single shingle containing all of them.
    """
    texts_df = documents.select(
        "doc_id", row_key(), text_or_empty().cast("binary").alias("text")
    )
    summary_df = materialize(_summarize_shingles(texts_df, shingle_size))
    sets_df = summary_df.groupBy("set_id").agg(
        F.max("n_shingles").alias("size"),
        (F.min("spare_id") != F.max("spare_id")).alias("ambiguous"),
    )
    # With tens of billions of sets, a few dozen 64-bit ids collide. Those sets use the other half of their digest.
    n_postings, colliding_ids = sets_df.selectExpr(
        "zeroifnull(sum(size))", "collect_list(if(ambiguous, set_id, NULL))"
    ).first()
    set_id = F.when(F.col("set_id").isin(colliding_ids), F.col("spare_id")).otherwise(
        F.col("set_id")
    )
    members_df = summary_df.select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, set_id).alias("set_id"),
    )

    n_buckets = max(MIN_BUCKETS, ceil(n_postings / POSTINGS_PER_BUCKET))
    hot_shingles = _find_hot_shingles(
        summary_df,
        min(HOT_SHINGLES_PER_BUCKET * n_buckets, MAX_HOT_SHINGLES),
        n_postings,
    )
    packed_df = _pack_postings(
        texts_df.select("text"), shingle_size, n_buckets, hot_shingles, colliding_ids
    )
    shared_df = packed_df.groupBy("bucket").applyInPandas(
        lambda rows: _find_shared_shingles(rows, hot_shingles), SHARED_SHINGLES_SCHEMA
    )
    run_groups = shared_df.repartition("set_id").groupBy(
        "set_id", "holders", "signature"
    )
    return ShingleSets(
        members_df,
        run_groups.agg(F.min("run").alias("run"), F.sum("weight").alias("weight")).drop(
            "signature"
        ),
    )


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the distinct shingle hashes of a text in ascending order."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - shingle_size, 0) + 1
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_size, len(words))):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + n_shingles]
        )
    shingles = np.sort(shingles.view(np.int64))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def digest_set(shingles: np.ndarray) -> bytes:
    return xxh3_128_digest(shingles.tobytes())


class _ShingleChunk:
    """Shingle sets for a chunk of consecutive rows. `distinct` holds the deduplicated sets, keyed by digest."""

    def __init__(self, rows: pa.RecordBatch, shingle_size: int):
        self.rows = rows
        self.sets = [
            hash_shingles(text, shingle_size) for text in rows["text"].to_pylist()
        ]
        self.digests = list(map(digest_set, self.sets))
        self.distinct = dict(zip(self.digests, self.sets))
        self.postings = np.concatenate(list(self.distinct.values()))


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[_ShingleChunk]:
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            yield _ShingleChunk(batch[row_slice], shingle_size)


def _split_digests(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T


def _summarize_shingles(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Compute each row's shingle count and digest. The first row of a chunk also lists the chunk's frequent shingles."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, shingle_size):
            shingles, set_counts = np.unique(chunk.postings, return_counts=True)
            is_frequent = set_counts >= MIN_CHUNK_REPEATS
            counts = pa.StructArray.from_arrays(
                [shingles[is_frequent], set_counts[is_frequent]], ["shingle", "holders"]
            )
            repeats = pa.ListArray.from_arrays(
                [0] + [len(counts)] * len(chunk.sets), counts
            )
            values = [
                list(map(len, chunk.sets)),
                *_split_digests(chunk.digests),
                repeats,
            ]
            yield pa.record_batch(
                [chunk.rows["doc_id"], chunk.rows["row_key"], *values], schema.names
            )

    summary_columns = (
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in SUMMARY_COLUMNS.items()
    )
    schema = texts_df.select("doc_id", "row_key", *summary_columns).schema
    return texts_df.mapInArrow(summarize_batches, schema)


def _find_hot_shingles(
    summary_df: DataFrame, max_shingles: int, n_postings: int
) -> pd.Series:
    """Return estimated set counts for up to `max_shingles` hot shingles. The selection affects skew, not results."""
    counts_df = (
        summary_df.select(F.inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
    )
    hot_shingles = (
        counts_df.where(F.col("holders") > n_postings / max_shingles)
        .orderBy(F.desc("holders"))
        .limit(max_shingles)
        .toArrow()
    )
    return pd.Series(
        hot_shingles["holders"].to_numpy(), hot_shingles["shingle"].to_numpy()
    )


def _pack_postings(
    texts_df: DataFrame,
    shingle_size: int,
    n_buckets: int,
    hot_shingles: pd.Series,
    colliding_ids: list[int],
) -> DataFrame:
    """Pack shingles and set ids into two arrays per chunk and bucket. Bucket hot shingles by set id to avoid skew."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, shingle_size):
            ids, fallback_ids = _split_digests(chunk.distinct)
            sizes = list(map(len, chunk.distinct.values()))
            shingles = chunk.postings
            set_ids = np.repeat(
                np.where(np.isin(ids, colliding_ids), fallback_ids, ids), sizes
            )
            bucket_ids = (
                np.where(pd.Index(shingles).isin(hot_shingles.index), set_ids, shingles)
                % n_buckets
            )
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
            columns = [
                bucket_ids[order[starts]],
                _to_binary_array(shingles[order], starts),
                _to_binary_array(set_ids[order], starts),
            ]
            yield pa.record_batch(columns, ["bucket", "shingle", "set_id"])

    return texts_df.mapInArrow(
        pack_batches, "bucket bigint, shingle binary, set_id binary"
    )


def _to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _find_shared_shingles(
    packed_pdf: pd.DataFrame, hot_shingles: pd.Series
) -> pd.DataFrame:
    """Compute partial runs for one bucket, using the sum of set ids as the signature of a shingle's posting list.

    A hot shingle's postings are spread across buckets, so each hot shingle forms its own run.
    """
    postings = pd.DataFrame(
        {
            name: np.frombuffer(b"".join(packed_pdf[name]), np.int64)
            for name in ("shingle", "set_id")
        }
    )
    postings = postings[
        postings.shingle.duplicated(keep=False)
        | postings.shingle.isin(hot_shingles.index)
    ].drop_duplicates()
    set_ids_by_shingle = postings.groupby("shingle", sort=False).set_id
    estimated_counts = hot_shingles.reindex(postings.shingle, fill_value=0).to_numpy()
    postings = postings.assign(
        holders=np.where(
            estimated_counts > 0, estimated_counts, set_ids_by_shingle.transform("size")
        ),
        signature=np.where(
            estimated_counts > 0, postings.shingle, set_ids_by_shingle.transform("sum")
        ),
    )
    run_groups = postings[postings.holders > 1].groupby(
        ["set_id", "holders", "signature"], sort=False, as_index=False
    )
    return run_groups.agg(run=("shingle", "min"), weight=("shingle", "size"))
