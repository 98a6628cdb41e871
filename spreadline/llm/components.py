"""Connected components of a link table, without gathering the links anywhere.

The links are rewritten into stars by alternating two steps, each a grouped
minimum and a join: every node hands its larger neighbours to its smallest
neighbour, then every node joins its smaller neighbours to the smallest. The
number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadline.llm.salting import salted_join
from spreadline.session import checkpoint_dir, saved


def _hand_over_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return salted_join(both, low, ["a"], F.col("b")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _join_smaller(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = salted_join(links, low, ["a"], F.col("b")).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b")))


def _is_settled(links: DataFrame) -> bool:
    """Whether every node hangs on one node that itself hangs on none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("child"), F.lit(1).alias("parent")))
    return ends.groupBy("node").agg(F.sum("child").alias("child"), F.max("parent").alias("parent")).where(
        "child > 1 or (child = 1 and parent = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two columns of one orderable type; their names don't matter.
    Links with a null end and links of a node to itself are ignored. Returns
    (node, component): the smallest node reachable, itself included. Nodes
    without links to others are absent.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    links = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull() & F.col(b).isNotNull()).toDF(
        "a", "b", "whole").where("whole and a != b").select("a", "b").distinct())
    while not _is_settled(links):
        links = saved(_join_smaller(_hand_over_larger(links)).distinct())
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
