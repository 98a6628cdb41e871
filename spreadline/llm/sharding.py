"""Deal rows into shards of bounded size by extendible hashing.

A directory maps leading bits of a row's hash to shards. It starts with one
shard. A shard beyond the byte limit splits on its next bit, others stay as
they are, so shards differ in depth and each fits the limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadline.session import checkpoint_dir

#: Bits by which the directory may grow in one pass over the sizes.
BITS_PER_PASS = 10
HASH_BITS = 128


def _address(key: Column) -> Column:
    """128 bits as text: 64 of the key, then 64 of the row, which part rows of one key."""
    return F.concat(*(F.lpad(F.bin(F.xxhash64(x)), 64, "0") for x in (key, F.monotonically_increasing_id())))


def _directory(sizes: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Tables of (leading bits, shard, shard_bytes), each with its number of leading bits."""
    found, depth = [], 0
    while True:
        end = min(depth + BITS_PER_PASS, HASH_BITS)
        cells = sizes.groupBy(F.substring("address", 1, end).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
        nodes = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(depth), F.lit(end))).alias("depth")).withColumn(
            "node", F.expr("substring(cell, 1, depth)"))
        weighed = nodes.groupBy("node", "depth").agg(F.sum("n_bytes").alias("node_bytes"))
        # Sums only fall with depth, so the first node that fits is the shard of all cells below it.
        leaves = nodes.join(weighed, ["node", "depth"]).where((F.col("node_bytes") <= limit) | (F.col("depth") == end)).groupBy("cell").agg(
            F.min_by(F.struct(F.col("node").alias("shard"), F.col("node_bytes").alias("shard_bytes")), "depth").alias("leaf")).select("cell", "leaf.*").checkpoint()
        if end == HASH_BITS:
            return [*found, (end, leaves)]
        found.append((end, leaves.where(F.col("shard_bytes") <= limit)))
        large = leaves.where(F.col("shard_bytes") > limit).select("cell")
        if large.isEmpty():
            return found
        sizes = sizes.join(large, F.substring("address", 1, end) == F.col("cell"), "left_semi")
        if sizes.groupBy(F.substring("address", 1, end)).count().where("count > 1").isEmpty():
            return [*found, (end, leaves.where(F.col("shard_bytes") > limit))]  # single rows beyond the limit can't be split
        depth = end


def assign_shards(rows: DataFrame, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size of the text), ``shard`` and ``shard_bytes`` to every row.

    ``shard`` is the shard's hash prefix, empty if all rows fit one shard.
    Shards hold ``limit`` bytes at most; only a single larger text is a shard
    beyond it, by itself. A key with more rows than fit is split among shards.
    Null texts have no bytes, null ids count as one key. Repeated rows stay;
    earlier columns of the added names are replaced. ``rows`` must come in the
    same order each time it is read, as stored tables do.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.drop("shard", "shard_bytes").withColumns({
        "n_bytes": F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long"), "_address": _address(F.col(id_column))})
    directory = _directory(rows.select(F.col("_address").alias("address"), "n_bytes").checkpoint(), limit)
    for k, (bits, leaves) in enumerate(directory):
        own = leaves.select(F.col("cell").alias(f"_cell{k}"), F.struct("shard", "shard_bytes").alias(f"_leaf{k}"))
        rows = rows.join(own, F.substring("_address", 1, bits) == F.col(f"_cell{k}"), "left").drop(f"_cell{k}")
    leaf = reduce(F.coalesce, [F.col(f"_leaf{k}") for k in range(len(directory))])
    return rows.withColumns({"shard": leaf["shard"], "shard_bytes": leaf["shard_bytes"]}).drop("_address", *(f"_leaf{k}" for k in range(len(directory))))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard of ``assign_shards`` as a folder of one file, at a new path."""
    sharded.withColumn("shard", F.concat(F.lit("s"), "shard")).repartition("shard").write.partitionBy("shard").parquet(path)
