"""Groups of keys that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators import scan


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the smallest member of its group, for every linked node.

    Each pass first points a node's larger neighbours at the smallest node it knows, then
    its smaller ones. Passes keep the number of links and grow with the logarithm of the
    longest chain; each is written to shared storage, so a lost executor costs one pass.
    Links with a null end or from a node to itself are ignored.
    """
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    pairs, before = scan.materialize(pairs.distinct()), None
    while True:
        ends = pairs.unionByName(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        pairs = scan.materialize(_point_at_least(_point_at_least(ends, larger=True), larger=False))
        # equal counts and checksums of two passes mean that nothing moved any more
        after = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if after == before:
            return pairs.select("node", F.col("to").alias("root")).union(pairs.select("to", "to").distinct())
        before = after


def _point_at_least(ends: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger or the smaller ones) and itself to the
    smallest of them all."""
    least = ends.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    side = F.col("to") > F.col("node") if larger else F.col("to") < F.col("node")
    moved = ends.where(side).join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.unionByName(least.withColumnRenamed("least", "to")).where("node <> to").distinct()
