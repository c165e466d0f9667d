"""Prefilter rows before a shuffle with a blocked Bloom filter (Putze, Sanders and Singler, 2007).

The filter is a table of native Spark bitmaps, one per block, so building and probing it need only built-in functions.
"""

from functools import reduce
from math import ceil, log
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The size of the bitmaps returned by `bitmap_construct_agg`.
BLOCK_BITS = 2**15
BITS_PER_KEY = 16
MAX_PROBES = 4
MAX_FILTER_BYTES = 2**26


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key_col: str, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep rows whose `key_col` is in `keys_df` without shuffling `df`, at a false positive rate of about 0.25%.

    At most `max_bytes` are broadcast. The false positive rate rises beyond `max_bytes` / 2 keys: at the default size
    it is 2.5% for 70 million keys and 50% for 400 million. Null is matched like any other key.
    """
    n_keys = max(keys_df.count(), 1)
    n_blocks = max(
        1, min(ceil(n_keys * BITS_PER_KEY / BLOCK_BITS), 8 * max_bytes // BLOCK_BITS)
    )
    n_probes = max(1, min(round(log(2) * n_blocks * BLOCK_BITS / n_keys), MAX_PROBES))
    block_id = F.pmod(F.xxhash64(key_col), F.lit(n_blocks))
    bit_positions = [
        F.pmod(F.xxhash64(key_col, F.lit(probe)), F.lit(BLOCK_BITS))
        for probe in range(n_probes)
    ]
    key_bits_df = keys_df.select(
        block_id.alias("_block"), F.explode(F.array(*bit_positions)).alias("bit")
    )
    bitmaps_df = key_bits_df.groupBy("_block").agg(
        F.bitmap_construct_agg("bit").alias("_bitmap")
    )
    might_contain = reduce(
        and_, map(_is_bit_set, bit_positions), block_id == F.col("_block")
    )
    return df.join(F.broadcast(bitmaps_df), might_contain).drop(*bitmaps_df.columns)


def _is_bit_set(bit: Column) -> Column:
    byte = F.substring(F.col("_bitmap"), F.shiftright(bit, 3).cast("int") + 1, 1)
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
