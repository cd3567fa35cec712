"""Connected components of links between ids, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.sources.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """One row (id, component_id) per id that occurs in `links` (a, b), with the smallest id reachable.

    Each round hangs all neighbours of an id under the smallest of them: first
    the larger neighbours, then the smaller ones.  The links shrink to one star
    per component in a number of rounds that grows with the logarithm of the
    longest path.  Only a fingerprint of each round's links reaches the driver.
    """
    smaller = F.least("a", "b").alias("low")
    larger = F.greatest("a", "b").alias("high")
    now = scratch.save(links.select(smaller, larger).where("low < high").distinct())
    before = None
    while (state := _fingerprint(now)) != before:
        before = state
        both = now.union(now.select("high", "low")).toDF("id", "other")
        centre = both.groupBy("id").agg(F.least("id", F.min("other")).alias("centre"))
        outward = both.where("other > id").join(centre, "id").select(F.col("centre").alias("low"), F.col("other").alias("high"))
        outward = scratch.save(outward.where("low < high").distinct())

        lowest = outward.groupBy("high").agg(F.min("low").alias("centre"))
        inward = outward.join(lowest, "high").select("low", "high", "centre")
        hung = inward.select(F.col("centre").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        after = scratch.save(hung.where("low < high").distinct())
        scratch.drop(now, outward)
        now = after
    members = now.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
    return members.union(now.select("low", "low").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    # A decimal sum cannot overflow, however many links there are.
    total = F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))
    return tuple(links.agg(F.count("*"), total).first())
