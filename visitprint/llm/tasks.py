"""Utilities for running Python functions on Arrow batches inside Spark tasks, with bounded memory use."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import starmap
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2**23
ROW_SLICE_BYTES = 2**21
MAX_CACHED_WORDS = 750_000
MAX_CACHED_BYTES = 2**25

Helper = TypeVar("Helper")


class WordCache:
    """Evaluates a vectorized function once per distinct word and caches the results across batches.

    Once full, the cache retains its earliest entries, which tend to be the most frequent words.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self.compute = compute
        self.words = pa.array([], pa.binary())
        self.results = compute(self.words)

    def __call__(self, words: pa.Array) -> pa.Array:
        # Cached words are rehashed with every batch, so cap the number of entries used at the batch size.
        n_cached = min(len(self.words), len(words))
        encoded = pa.concat_arrays([self.words[:n_cached], words]).dictionary_encode()
        results = pa.concat_arrays(
            [self.results[:n_cached], self.compute(encoded.dictionary[n_cached:])]
        )
        n_cacheable = (
            pc.binary_length(encoded.dictionary[:MAX_CACHED_WORDS])
            .to_numpy()
            .cumsum()
            .searchsorted(MAX_CACHED_BYTES)
        )
        if n_cacheable > len(self.words):
            self.words, self.results = (
                encoded.dictionary[:n_cacheable],
                results[:n_cacheable],
            )
        return results.take(encoded.indices[n_cached:])


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Helper]
) -> Callable[[], Helper]:
    """Wrap `factory` to run once per Python worker rather than once per task, so caches stay warm between tasks."""
    # A worker keeps its own copy of a broadcast value for as long as its tasks use that broadcast.
    worker_cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Helper:
        if not worker_cache.value:
            worker_cache.value.append(factory())
        return worker_cache.value[0]

    return get_or_create


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each with a total size of at most `limit` plus the size of one item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def map_text_batches(
    spark: SparkSession,
    factory: Callable[[], Callable],
    return_type: str,
    text: Column,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply the function built by `factory` to Arrow arrays of non-null texts, also passing any `extra_columns`."""
    get_function = cache_per_worker(spark, factory)

    @F.arrow_udf(DataType.fromDDL(return_type))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from starmap(
                get_function(), slice_by_text_size(batch.flatten(), slice_bytes)
            )

    # Mark the UDF as nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return apply.asNondeterministic()(F.struct(text, *extra_columns))


def map_text_rows(
    spark: SparkSession,
    factory: Callable[[], Callable],
    return_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply the function built by `factory` to each row's Python values, using `map_text_batches`."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_per_row(func: Callable, *columns: pa.Array) -> pa.Array:
        chunks = (
            [column.to_pylist() for column in chunk]
            for chunk in slice_by_text_size(columns, ROW_SLICE_BYTES)
        )
        return pa.concat_arrays(
            [pa.array(list(map(func, *chunk)), arrow_type) for chunk in chunks]
        )

    return map_text_batches(
        spark,
        lambda: partial(apply_per_row, factory()),
        return_type,
        text,
        *extra_columns,
    )


def slice_by_text_size(
    columns: Sequence[pa.Array], target_bytes: int
) -> Iterator[list[pa.Array]]:
    """Yield column slices with about `target_bytes` of text each. The first column must contain non-null texts."""
    for row_slice in bounded_slices(
        pc.binary_length(columns[0]).to_numpy(), target_bytes
    ):
        yield [column[row_slice] for column in columns]
    pa.default_memory_pool().release_unused()
