"""Store token ids as length-delimited binary records, with a separate index for random access.

Record layout (all fields little-endian):

    uint64 length | uint32 masked CRC-32 of the length | `length` bytes of ids | uint32 masked CRC-32 of the ids

Token ids take two bytes each if the vocabulary allows, and four otherwise. Folder layout:

    data-ID/records/part-NNNNN.rec   shard files, numbered in `doc_id` order
    data-ID/index/                   Parquet: document, shard, byte offset and token count of each record
    data-ID/shards/                  Parquet: per-shard totals and the cumulative token count of preceding shards
    manifest/                        data folder name, token id dtype and end-of-document token id

Each run writes to a unique data folder and commits the manifest last, so output from a failed run is never read.
Tasks read and write shards directly, so the folder must be on a file system accessible to both Spark and PyArrow.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitprint.errors import StorageError
from visitprint.llm.columns import text_or_empty
from visitprint.llm.tasks import (
    SLICE_BYTES,
    bounded_slices,
    cache_per_worker,
    slice_by_text_size,
)
from visitprint.llm.tokenizer_files import make_library_encoder
from visitprint.operators.lookups import lookup_join
from visitprint.sources.folders import (
    get_hadoop_path,
    has_metadata,
    list_names,
    qualify_path,
    read_metadata,
    write_metadata,
)

LENGTH_BYTES, CHECKSUM_BYTES = 8, 4
HEADER_BYTES = LENGTH_BYTES + CHECKSUM_BYTES
FRAME_OVERHEAD_BYTES = HEADER_BYTES + CHECKSUM_BYTES
# Standard CRC masking constant. Masking keeps checksums reliable when the data itself contains checksums.
MASK_DELTA = 0xA282EAD8
INDEX_COLUMNS = ("shard", "offset", "start_in_shard", "n_tokens")
OUTPUT_NAME_PATTERN = re.compile("manifest|data-[0-9a-f]{32}")
TEMP_FILE_PREFIX = ".attempt-"
BUFFER_BYTES = 2**20
READ_SLICE_TOKENS = 2**20


class _RecordExtent(NamedTuple):
    """A record's byte range within its shard. `row` is its position in the batch of index entries."""

    shard: int
    start: int
    end: int
    row: int


def write_records(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize every text, append `end_id` and write one record per row, in ascending `doc_id` order.

    A null text produces a record containing only `end_id`. Null ids sort last, and ties are broken by text hash.
    Texts are never split across records. By default, Spark chooses the number of shards. `folder` must be new,
    empty or contain only output from a failed run.
    """
    spark = documents.sparkSession
    if has_metadata(spark, f"{folder}/manifest") or not all(
        map(OUTPUT_NAME_PATTERN.fullmatch, list_names(spark, folder))
    ):
        raise StorageError(
            f"Refusing to write records into {folder}, which is not empty"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_token_id < 2**16 else "<u4"
    end_id_bytes = np.array([end_id], id_type).tobytes()
    get_encoder = cache_per_worker(spark, lambda: make_library_encoder(tokenizer_json))
    data_folder_name = f"data-{uuid4().hex}"
    data_path = qualify_path(spark, f"{folder}/{data_folder_name}")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encode = get_encoder()
        shard = TaskContext.get().partitionId()
        file_system, path = _resolve_shard_path(data_path, shard)
        shard_folder = path.rpartition("/")[0]
        file_system.create_dir(shard_folder)
        # Each task attempt writes identical bytes to its own hidden temp file, so failures leave no partial shard.
        temp_path = f"{shard_folder}/{TEMP_FILE_PREFIX}{uuid4().hex}"
        byte_offset = token_offset = 0
        with file_system.open_output_stream(
            temp_path, buffer_size=BUFFER_BYTES
        ) as stream:
            for batch in chain([first_batch], batches):
                for texts, doc_ids in slice_by_text_size(
                    [batch["text"], batch["doc_id"]], SLICE_BYTES
                ):
                    entries = np.empty((len(INDEX_COLUMNS), len(texts)), np.int64)
                    for i, token_ids in enumerate(
                        encode(texts).to_numpy(zero_copy_only=False)
                    ):
                        entries[:, i] = (
                            shard,
                            byte_offset,
                            token_offset,
                            len(token_ids) + 1,
                        )
                        byte_offset += stream.write(
                            frame_record(
                                token_ids.astype(id_type).tobytes() + end_id_bytes
                            )
                        )
                        token_offset += len(token_ids) + 1
                    yield pa.record_batch(
                        [doc_ids, *entries], ["doc_id", *INDEX_COLUMNS]
                    )
        file_system.move(temp_path, path)

    texts_df = documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
    # The input partition id only breaks ties between identical rows, so large groups of duplicates can span shards.
    keyed_df = texts_df.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    partitioned_df = (
        keyed_df.repartitionByRange(shards, *sort_keys)
        if shards
        else keyed_df.repartitionByRange(*sort_keys)
    )
    schema = texts_df.select(
        "doc_id", *(F.lit(0).cast("long").alias(name) for name in INDEX_COLUMNS)
    ).schema
    index_df = (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(write_shard, schema)
    )
    index_df.write.parquet(f"{data_path}/index")
    _shard_totals(spark.read.parquet(f"{data_path}/index")).write.parquet(
        f"{data_path}/shards"
    )
    _remove_partial_shards(spark, f"{data_path}/records")
    write_metadata(
        spark,
        {"data": data_folder_name, "id_type": id_type, "end_id": end_id},
        f"{folder}/manifest",
    )


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read every record by byte offset and return its `doc_id`, `start` (global token offset) and `token_ids`.

    Rows are returned in write order, or in a reproducible random order if `shuffle_seed` is set. Only the index is
    shuffled. The read fails if a record does not pass length or checksum validation.
    """
    manifest = read_metadata(spark, f"{folder}/manifest")
    id_type = np.dtype(manifest["id_type"])
    data_path = qualify_path(spark, f"{folder}/{manifest.get('data', '')}")
    shards_df = spark.read.parquet(f"{data_path}/shards").select(
        "shard", "tokens_before"
    )
    index_df = lookup_join(spark.read.parquet(f"{data_path}/index"), shards_df, "shard")
    index_df = index_df.withColumn(
        "start", F.col("tokens_before") + F.col("start_in_shard")
    )
    sort_keys = (
        ["start"]
        if shuffle_seed is None
        else [F.xxhash64(F.lit(shuffle_seed), "start"), "start"]
    )

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                batch["n_tokens"].to_numpy(), READ_SLICE_TOKENS
            ):
                token_ids = pa.array(
                    _read_entries(data_path, batch[row_slice], id_type),
                    pa.list_(pa.int32()),
                )
                yield batch[row_slice].select(["doc_id", "start"]).append_column(
                    "token_ids", token_ids
                )

    schema = index_df.select(
        "doc_id", "start", F.lit(None).cast("array<int>").alias("token_ids")
    ).schema
    sorted_df = index_df.repartitionByRange(
        max(shards_df.count(), 1), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(fetch_records, schema)


def frame_record(payload: bytes) -> bytes:
    """Serialize a payload as a length-prefixed record with masked checksums."""
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return (((checksum >> 15 | checksum << 17) + MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        CHECKSUM_BYTES, "little"
    )


def _read_entries(
    data_path: str, entries: pa.RecordBatch, id_type: np.dtype
) -> list[np.ndarray]:
    """Return the token ids for each index entry, in input order. Each shard is opened once and read in offset order."""
    columns = (entries[name].to_pylist() for name in ("shard", "offset", "n_tokens"))
    extents = sorted(
        _RecordExtent(
            shard,
            offset,
            offset + FRAME_OVERHEAD_BYTES + n_tokens * id_type.itemsize,
            row,
        )
        for row, (shard, offset, n_tokens) in enumerate(zip(*columns))
    )
    token_ids = [None] * len(entries)
    for shard, shard_extents in groupby(extents, key=lambda extent: extent.shard):
        file_system, path = _resolve_shard_path(data_path, shard)
        with file_system.open_input_file(path) as file:
            for extent, record in _read_extents(file, shard_extents):
                payload = record[HEADER_BYTES:-CHECKSUM_BYTES]
                if (
                    len(record) != extent.end - extent.start
                    or frame_record(payload) != record
                ):
                    raise StorageError(
                        f"The record at byte {extent.start} of {path} is damaged"
                    )
                token_ids[extent.row] = np.frombuffer(payload, id_type).astype(np.int32)
    return token_ids


def _read_extents(
    file: pa.NativeFile, extents: Iterable[_RecordExtent]
) -> Iterator[tuple[_RecordExtent, bytes]]:
    """Read extents sorted by offset, coalescing adjacent ones because each object store read costs a request."""
    contiguous_groups: list[list[_RecordExtent]] = []
    for extent in extents:
        if not contiguous_groups or contiguous_groups[-1][-1].end != extent.start:
            contiguous_groups.append([])
        contiguous_groups[-1].append(extent)
    for group in contiguous_groups:
        base_offset = group[0].start
        content = file.read_at(group[-1].end - base_offset, base_offset)
        yield from (
            (extent, content[extent.start - base_offset : extent.end - base_offset])
            for extent in group
        )


def _shard_totals(index_df: DataFrame) -> DataFrame:
    totals_df = index_df.groupBy("shard").agg(
        F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    )
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return totals_df.withColumn(
        "tokens_before", F.zeroifnull(F.sum("n_tokens").over(preceding_window))
    )


def _remove_partial_shards(spark: SparkSession, shard_folder: str) -> None:
    """Delete temp files left in this run's shard folder by failed task attempts."""
    for name in list_names(spark, shard_folder):
        if name.startswith(TEMP_FILE_PREFIX):
            file_system, path = get_hadoop_path(spark, f"{shard_folder}/{name}")
            file_system.delete(path, False)


def _resolve_shard_path(data_path: str, shard: int) -> tuple[FileSystem, str]:
    uri = f"{data_path}/records/part-{shard:05d}.rec"
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
