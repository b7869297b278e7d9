"""Property graphs as a pair of DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Degrees and pair weights are grouped counts with map-side partial
aggregation, so a vertex with a huge degree costs one partial row per task.
Vertex attributes reach the edges through joins, which Spark plans by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def complete_edges(edges: DataFrame) -> DataFrame:
    """Edges whose two endpoints are both known (non-null)."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def build_vertices(vertices: DataFrame, edges: DataFrame, default: dict[str, str]) -> DataFrame:
    """All vertices plus one default-attribute vertex per unknown edge endpoint."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull()).distinct()
    unknown = ends.join(vertices.select("id"), "id", "left_anti")
    fill = unknown.select("id", *[F.lit(v).alias(k) for k, v in default.items()])
    return vertices.unionByName(fill)


def degrees(edges: DataFrame) -> DataFrame:
    """In, out and total degree of every vertex with an edge; a self loop counts twice."""
    e = complete_edges(edges)
    ends = e.select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")).unionByName(
        e.select(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o"))
    )
    return ends.groupBy("id").agg(
        F.sum("i").cast("bigint").alias("in_degree"),
        F.sum("o").cast("bigint").alias("out_degree"),
        F.count(F.lit(1)).alias("degree"),
    )


def pair_counts(edges: DataFrame) -> DataFrame:
    """One weighted edge per ordered (src, dst) pair: the number of parallel edges."""
    return complete_edges(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))


def triplets(vertices: DataFrame, edges: DataFrame, attrs: list[str]) -> DataFrame:
    """Every complete edge with the attributes of both endpoints (``src_<a>``, ``dst_<a>``)."""
    v = vertices.select("id", *attrs)
    s = v.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    d = v.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return complete_edges(edges).join(s, "src", "left").join(d, "dst", "left")
