"""Approximate nearest neighbours: a small-world graph per shard, searched shard by shard.

Distinct vectors are dealt to shards of bounded size.  Each shard's task builds
a hierarchical navigable small-world graph over its vectors and stores it as
flat neighbour arrays in shared storage, one row per shard.  Queries are taken
in blocks that fit every task; each block is sent to all shards, whose nearest
vectors are merged per query.  Distances are measured again in double precision
on the original vectors.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage, work_path
from quarry.sources.tables import read_table

SHARD_VECTORS = 8_000
LINKS = 16
BUILD_WIDTH = 80
SEARCH_WIDTH = 120
QUERY_BLOCK = 20_000


class Graph:
    """A navigable small world over the rows of ``vectors``.

    Nodes are numbered by falling level, so level l holds the first ``len(links[l])``
    nodes, and ``links[l]`` is one flat array of their neighbours (-1: none).
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray]) -> None:
        self.vectors, self.links = vectors, links

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Insert all vectors one by one; rows should come in random order."""
        n = len(vectors)
        sizes = [n]
        while sizes[-1] > LINKS:
            sizes.append(sizes[-1] // LINKS)
        links = [np.full((size, 2 * LINKS if level == 0 else LINKS), -1, dtype=np.int32) for level, size in enumerate(sizes)]
        graph = cls(vectors, links)
        for node in range(1, n):
            top = sum(node < size for size in sizes) - 1
            near = [(graph._distance(vectors[node], 0), 0)]
            for level in range(len(sizes) - 1, -1, -1):
                near = graph._search_level(vectors[node], near, level, BUILD_WIDTH if level <= top else 1)
                if level <= top:
                    graph._connect(node, near, level)
        return graph

    def _distance(self, query: np.ndarray, node: int) -> float:
        gap = self.vectors[node] - query
        return float(gap @ gap)

    def _search_level(self, query: np.ndarray, entry: list[tuple[float, int]], level: int, width: int) -> list[tuple[float, int]]:
        """The ``width`` nearest nodes found from ``entry`` along one level's links, nearest first."""
        links, vectors = self.links[level], self.vectors
        seen = np.zeros(len(links), dtype=bool)
        seen[[node for _, node in entry]] = True
        open_nodes = list(entry)
        heapq.heapify(open_nodes)
        best = [(-d, node) for d, node in entry]
        heapq.heapify(best)
        while open_nodes:
            distance, node = heapq.heappop(open_nodes)
            if len(best) >= width and distance > -best[0][0]:
                break
            around = links[node]
            around = around[around >= 0]
            around = around[~seen[around]]
            if not len(around):
                continue
            seen[around] = True
            gaps = vectors[around] - query
            distances = np.einsum("ij,ij->i", gaps, gaps)
            if len(best) >= width:
                closer = distances < -best[0][0]
                distances, around = distances[closer], around[closer]
            for d, other in zip(distances.tolist(), around.tolist(), strict=True):
                if len(best) < width:
                    heapq.heappush(best, (-d, other))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, other))
                else:
                    continue
                heapq.heappush(open_nodes, (d, other))
        return sorted((-d, node) for d, node in best)

    def _spread(self, distances: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` nodes, nearest first, each nearer to the centre than to those chosen before; the rest fills up."""
        own = self.vectors[nodes]
        norms = np.einsum("ij,ij->i", own, own)
        between = norms[:, None] + norms - 2 * own @ own.T
        chosen, left = [], []
        free = np.ones(len(nodes), dtype=bool)
        for i in range(len(nodes)):
            if len(chosen) == most:
                break
            if free[i]:
                chosen.append(i)
                free &= between[i] > distances
            else:
                left.append(i)
        return nodes[chosen + left[:most - len(chosen)]]

    def _connect(self, node: int, near: list[tuple[float, int]], level: int) -> None:
        links = self.links[level]
        near = [x for x in near if x[1] != node]
        if not near:
            return
        chosen = self._spread(np.array([d for d, _ in near]), np.array([i for _, i in near]), LINKS)
        links[node, :len(chosen)] = chosen
        for other in chosen.tolist():
            own = links[other]
            free = np.flatnonzero(own < 0)
            if len(free):
                own[free[0]] = node
                continue
            around = np.append(own, node)
            gaps = self.vectors[around] - self.vectors[other]
            distances = np.einsum("ij,ij->i", gaps, gaps)
            order = np.argsort(distances, kind="stable")
            own[:] = -1
            kept = self._spread(distances[order], around[order], len(own))
            own[:len(kept)] = kept

    def search(self, query: np.ndarray, width: int) -> np.ndarray:
        """The nodes nearest to ``query`` that a search of the given width finds."""
        near = [(self._distance(query, 0), 0)]
        for level in range(len(self.links) - 1, 0, -1):
            near = self._search_level(query, near, level, 1)
        return np.array([node for _, node in self._search_level(query, near, 0, width)])


def _is_usable(vector: Column) -> Column:
    """True for vectors that take part: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


_SHARD = "size int, ids array<array<long>>, vectors binary, links array<binary>"


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard's distinct vectors, the ids of each, and their graph."""
    vectors = np.stack(rows["vector"].to_numpy())
    ids: dict[bytes, list[int]] = {}
    for vector, i in zip(vectors, rows["vec_id"].tolist(), strict=True):
        ids.setdefault((vector + 0.0).tobytes(), []).append(i)
    distinct = np.frombuffer(b"".join(ids), dtype=vectors.dtype).reshape(len(ids), -1)
    order = np.random.default_rng(len(ids)).permutation(len(ids))
    distinct, groups = distinct[order], list(ids.values())
    graph = Graph.build(distinct.astype(np.float32))
    return pd.DataFrame({"size": [distinct.shape[1]], "ids": [[sorted(set(groups[i])) for i in order]],
                         "vectors": [distinct.astype(np.float64).tobytes()], "links": [[x.tobytes() for x in graph.links]]})


def build_index(vectors: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Graphs of all shards of ``vectors(vec_id, vector)``, written to shared storage.

    Of equal vectors the ``k + 1`` smallest ids are kept: no query can return more of them.
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("vector").orderBy("vec_id")
    own = vectors.distinct().withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).drop("nth")
    own = cut_lineage(own)
    shards = max(1, math.ceil(own.count() / shard_vectors))
    # Vectors of another length are never near each other, so they have shards of their own.
    shard = F.struct(F.size("vector"), F.pmod(F.xxhash64("vector"), F.lit(shards)))
    path = work_path(spark, "neighbour-graphs")
    (own.withColumn("shard", shard).repartition(2 * shards, "shard").groupBy("shard")
     .applyInPandas(_build_shard, _SHARD).write.parquet(path))
    return spark.read.parquet(path)


def _search_shards(ids: np.ndarray, queries: list[np.ndarray], k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, groups, raw, links in batch.itertuples(index=False):
                vectors = np.frombuffer(raw).reshape(-1, size)
                levels = [np.frombuffer(x, dtype=np.int32) for x in links]
                widths = [2 * LINKS] + [LINKS] * (len(levels) - 1)
                graph = Graph(vectors.astype(np.float32), [x.reshape(-1, w) for x, w in zip(levels, widths, strict=True)])
                found = []
                for query_id, query in zip(ids.tolist(), queries, strict=True):
                    if len(query) != size:
                        continue
                    nodes = graph.search(query.astype(np.float32), max(SEARCH_WIDTH, 2 * k))
                    scores = np.sqrt(((vectors[nodes] - query) ** 2).sum(axis=1))
                    near = sorted((s, i) for s, node in zip(scores.tolist(), nodes.tolist(), strict=True)
                                  for i in groups[node] if i != query_id)
                    found += [(query_id, i, s) for s, i in near[:k]]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest rows of ``vectors`` to each row of ``queries``.

    ``score`` is the Euclidean distance; equal distances rank by smaller id,
    and a row is never its own neighbour.  Rows without an id and vectors that
    are null, zero or hold a null or non-finite component take no part; repeated
    rows count once.  With fewer than ``k`` candidates all are returned.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
        return df.where(F.col("vec_id").isNotNull() & _is_usable(F.col("vector")))

    index = build_index(usable(vectors), k, shard_vectors)
    asked = cut_lineage(usable(queries).distinct())
    parts = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    found = []
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toPandas()
        search = _search_shards(block["vec_id"].to_numpy(), [np.asarray(v, dtype=np.float64) for v in block["vector"]], k)
        found.append(index.mapInPandas(search, "query_id long, vec_id long, score double"))
    by_nearness = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(by_nearness))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
