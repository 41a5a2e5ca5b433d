"""Connected components of a link table, as Spark joins.

Alternates the "large star" and "small star" steps of Kiveris et al. (2014):
each node hands its neighbours on to the smallest node it knows, first those
above it, then those below.  The links become stars around each component's
smallest node after a number of steps that grows with the logarithm of the
component's size, and no step makes more links than it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.batches import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step; ``links`` holds pairs with ``u > v``."""
    if large:
        links = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = links.join(least, "u")
    if large:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    kept = moved.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return kept.union(least.select("u", F.col("m").alias("v"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """For links ``(u, v)`` of comparable ids: each linked node ``u`` and its component's smallest node ``v``.

    The smallest nodes themselves are not listed.  Links of a node to itself and repeated links are ignored.
    """
    links = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .where("u > v").distinct(), "links")
    seen = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return links
        seen = now
        links = stored(_star(_star(links, large=True), large=False), "links")
