"""A set of 64-bit keys as a bit array of fixed size: small enough for every task, at any number of keys.

A key that was put in is always found. Others are found by chance, the more
often the fuller the array, so users of the filter check what it lets through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the array. The driver and each task hold an eighth of it in bytes.
BITS = 1 << 26
_BLOCK_BYTES = 4096


def place(key: Column, bits: int = BITS) -> Column:
    """A key's place in the array."""
    return F.pmod(key, F.lit(bits))


def collect_bits(places: DataFrame, bits: int = BITS) -> np.ndarray:
    """Array with the bits at ``places`` (one long column, nulls ignored) set; Spark fills it in blocks of 4 KB."""
    column = F.col(places.columns[0])
    blocks = (places.where(column.isNotNull()).groupBy(F.bitmap_bucket_number(column + 1).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(column + 1)).alias("bits")))
    out = np.zeros(-(-bits // (8 * _BLOCK_BYTES)) * _BLOCK_BYTES, np.uint8)
    for block, content in blocks.collect():
        first = (block - 1) * _BLOCK_BYTES
        out[first:first + _BLOCK_BYTES] = np.frombuffer(bytes(content), np.uint8)
    return out


def is_set(array: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bit at each place is set."""
    places = places.astype(np.int64)
    return (array[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
