"""Find the rows whose key may occur again, without moving whole rows.

Only hashes of keys are grouped. Those seen twice or more set bits in a table
of fixed size, which every task gets. A row whose bit is not set has its key to
itself; the others may be checked exactly, and are few where few keys repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table (8 MB), in buckets of 32,768.
PLACES = 1 << 26


def with_repeat_mark(rows: DataFrame, keys: Sequence[Column], mark: str) -> DataFrame:
    """Add a boolean column: false only where no other row has the same keys (NULL = NULL)."""
    place = F.pmod(F.col("_hash"), F.lit(PLACES)) + 1
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    again = hashed.groupBy("_hash").agg(F.count("*").alias("_count")).where("_count > 1")
    bits = again.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    found = hashed.withColumns({"_bucket": F.bitmap_bucket_number(place), "_position": F.bitmap_bit_position(place)}).join(F.broadcast(bits), "_bucket", "left")
    byte = F.conv(F.hex(F.expr("substring(_bits, int(_position div 8) + 1, 1)")), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, int(_position % 8))")) != 0
    return found.withColumn(mark, F.coalesce(is_set, F.lit(False))).select(*rows.columns, mark)
