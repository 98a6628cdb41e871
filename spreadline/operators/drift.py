"""How far the distributions of features moved between two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spreadline import session as ss


def feature_drift(rows: DataFrame, trained: Column, features: Sequence[str]) -> DataFrame:
    """Compare each feature's values where ``trained`` is true with those where it is false.

    One row per feature: rows, share of missing (NULL or NaN) values and mean of
    each side, and the Kolmogorov-Smirnov distance: the greatest difference, over
    all x, between the two shares of values up to x. Shares are NULL for a side
    without rows, means and the distance for one without values.

    Equal values are counted before anything is sorted. The sort spreads over
    range partitions, which pass on only their sums.
    """
    ss.checkpoint_dir(rows.sparkSession)
    values = rows.select(trained.alias("trained"), *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in features])
    counts = values.unpivot("trained", list(features), "feature", "value").groupBy("feature", "value").agg(
        F.count_if("trained").alias("train"), F.count_if(~F.col("trained")).alias("scored"))
    placed = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    known = placed.where("value is not null")

    def of_side(side: str) -> list[Column]:
        n, value = F.col(side), F.col("value")
        present = F.sum(F.when(value.isNotNull(), n))
        return [F.sum(n).alias(f"{side}_rows"), present.alias(f"{side}_values"),
                F.try_divide(F.sum(F.when(value.isNull(), n).otherwise(0)), F.sum(n)).alias(f"{side}_missing"),
                F.try_divide(F.sum(F.when(n > 0, value * n)), present).alias(f"{side}_mean")]

    sides = placed.groupBy("feature").agg(*of_side("train"), *of_side("scored"))
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = known.groupBy("feature", "part").agg(F.sum("train").alias("a"), F.sum("scored").alias("b")).select(
        "feature", "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "ab"])
    so_far = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = known.select("feature", "part", F.sum("train").over(so_far).alias("a"), F.sum("scored").over(so_far).alias("b"))
    gap = F.abs(F.try_divide(F.col("a") + F.col("a_before"), "train_values") - F.try_divide(F.col("b") + F.col("b_before"), "scored_values"))
    distances = running.join(starts, ["feature", "part"]).join(sides, "feature").groupBy("feature").agg(F.max(gap).alias("distance"))
    listed = rows.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return listed.join(sides, "feature", "left").join(distances, "feature", "left").select(
        "feature", *[F.coalesce(f"{s}_rows", F.lit(0)).alias(f"{s}_rows") for s in ("train", "scored")],
        "train_missing", "scored_missing", "train_mean", "scored_mean", "distance")
