"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _hook_to_least(links: DataFrame) -> DataFrame:
    """Point every node's neighbours at the least node around it; links run from ``hi`` to a smaller ``lo``."""
    both = links.select(F.col("hi").alias("a"), F.col("lo").alias("b")).union(links.select("lo", "hi"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("hi"), F.col("m").alias("lo")).distinct()


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Replace each node's several smaller neighbours by links to the least of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(least, "hi").select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")), "m")
    return moved.toDF("hi", "lo").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its least node.

    Alternates two local steps until every node hangs directly on the least
    node of its component; the number of rounds grows with the logarithm of
    the longest chain.  Every round is checkpointed in the shared folder.
    Links with a null end or from a node to itself say nothing and are left out.
    """
    a, b = F.col("a"), F.col("b")
    links = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.hash("hi", "lo"))).first()
        if seen == state:
            break
        state = seen
        links = cut_lineage(_hook_smaller(_hook_to_least(links)))
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
