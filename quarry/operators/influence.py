"""Influence scores in a directed graph: links from people with a high score count more.

The scores solve ``score(v) = base + damping * sum over edges u -> v of
score(u) / edges leaving u``.  Starting from ``base``, every round passes on
only what the last round added, so scores grow towards the solution.

When to stop.  Scores only grow, and the next ones exceed these by at most g.
If g <= base * t / (1 + t), then (1 + t) times these scores would fall with
another round, so they are above the solution, and these scores are within the
share t of it.

Skew.  A vertex that many edges enter costs one partial sum per task.  Sources
of more than ``HUB_SHARE`` of all edges, of which there can be only
1 / HUB_SHARE, send their gain by broadcast; all other edges are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.operators.graph import complete_edges
from quarry.session import cut_lineage

HUB_SHARE = 0.001


def influence(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, base: float = 0.15,
              tolerance: float = 0.01, hub_share: float = HUB_SHARE) -> DataFrame:
    """``id`` and ``score`` of every vertex, each score within ``tolerance`` of its exact value.

    ``vertices`` has ``id``; ends of edges are added where they are missing.  ``edges`` has ``src`` and ``dst``;
    parallel edges and self loops count, edges without both ends only add the end they have.
    """
    links = complete_edges(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    leaving = complete_edges(edges).groupBy("src").agg(F.count(F.lit(1)).alias("leaving"))
    leaving = cut_lineage(leaving)
    total = leaving.agg(F.sum("leaving")).first()[0] or 0
    is_hub = F.col("leaving") > hub_share * total
    hubs = F.broadcast(leaving.where(is_hub))
    shares = [F.col("src"), F.col("dst"), (damping * F.col("n") / F.col("leaving")).alias("share")]
    hub_links = cut_lineage(links.join(hubs, "src").select(*shares))
    other_links = cut_lineage(links.join(hubs.select("src"), "src", "left_anti").join(leaving.where(~is_hub), "src").select(*shares))

    ends = [vertices.select("id"), edges.select(F.col("src").alias("id")), edges.select(F.col("dst").alias("id"))]
    everyone = reduce(DataFrame.union, ends).where("id is not null").distinct()
    state = cut_lineage(everyone.select("id", F.lit(base).alias("score"), F.lit(base).alias("gain")))
    enough = base * tolerance / (1 + tolerance)
    largest = float("inf")
    while largest > enough:
        gains = state.where("gain > 0").select(F.col("id").alias("src"), "gain")
        hub_gains = F.broadcast(gains.join(hubs.select("src"), "src", "left_semi"))
        passed = [part.select(F.col("dst").alias("id"), F.lit(0.0).alias("score"), (F.col("gain") * F.col("share")).alias("gain"))
                  for part in (other_links.join(gains, "src"), hub_links.join(hub_gains, "src"))]
        summed = reduce(DataFrame.unionByName, [state.withColumn("gain", F.lit(0.0)), *passed]).groupBy("id").agg(
            F.sum("score").alias("score"), F.sum("gain").alias("gain"))
        progress = Observation()
        state = cut_lineage(summed.withColumn("score", F.col("score") + F.col("gain")).observe(progress, F.max("gain").alias("largest")))
        largest = progress.get["largest"] or 0.0
    return state.select("id", "score")
