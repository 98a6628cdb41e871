"""A filter of fixed size for keys that a later join needs.

The table has 2**23 bits (1 MB) whatever it is built from. A key that was put
in is always found; others may be found by chance, and more so the more keys
there are. It only thins out rows ahead of an exact join and decides nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def bit_table(keys: DataFrame) -> np.ndarray:
    """Bits of a one-column table of 64-bit integers. Its groups are at most 256, so what reaches the driver is bounded."""
    place = keys.select((F.pmod(F.col(keys.columns[0]), F.lit(BITS)) + 1).alias("place")).where("place is not null")
    found = place.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    table = np.zeros(BITS // 8, np.uint8)
    for row in found:  # Spark numbers buckets of 32,768 places from 1, the first place being 1
        own = np.frombuffer(bytes(row.bits), np.uint8)
        table[(row.bucket - 1) * len(own):row.bucket * len(own)] = own
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key whether it may have been put in."""
    place = keys.astype(np.int64, copy=False) & np.int64(BITS - 1)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
