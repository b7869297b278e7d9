"""Influence scores against the solved linear system."""

import numpy as np

from quarry.operators.influence import influence
from quarry.plans.staff_graph import run_staff_influence, staff_edges, staff_vertices


def exact_scores(vertices: list[int], edges: list[tuple]) -> dict[int, float]:
    whole = [(s, d) for s, d in edges if s is not None and d is not None]
    ids = sorted({*vertices, *(e for edge in edges for e in edge if e is not None)})
    at = {v: i for i, v in enumerate(ids)}
    leaving = np.bincount([at[s] for s, _ in whole], minlength=len(ids))
    matrix = np.eye(len(ids))
    for s, d in whole:
        matrix[at[d], at[s]] -= 0.85 / leaving[at[s]]
    return dict(zip(ids, np.linalg.solve(matrix, np.full(len(ids), 0.15))))


def assert_close(found, exact, tolerance=0.01):
    rows = found.collect()
    assert len(rows) == len(exact) and {r.id for r in rows} == set(exact)
    assert max(abs(r.score - exact[r.id]) / exact[r.id] for r in rows) <= tolerance


def test_staff_scores(spark, odd):
    root = odd
    vertices = [r.id for r in staff_vertices(spark, root).collect()]
    edges = [(r.src, r.dst) for r in staff_edges(spark, root).collect()]
    assert_close(run_staff_influence(spark, root), exact_scores(vertices, edges))


def test_built_graphs(spark):
    # Separate graphs built for the test: a cycle, a hub with parallel links, a long chain behind many sources, half edges.
    edges = [(1, 2), (2, 3), (3, 1), (3, 3)]
    edges += [(1000, 1000 + d) for d in range(1, 60)] + [(1000, 1001)] * 5 + [(1000 + d, 1000) for d in range(1, 60, 3)]
    edges += [(2000 + i, 2001 + i) for i in range(12)] + [(2100 + i, 2000) for i in range(40)]
    edges += [(3001, None), (None, 3002), (3007, 3001)]
    vertices = [3007, 5000]
    found = influence(spark.createDataFrame([(v,) for v in vertices], "id long"), spark.createDataFrame(edges, "src long, dst long"), hub_share=0.2)
    assert_close(found, exact_scores(vertices, edges))


def test_vertices_without_edges(spark):
    alone = influence(spark.createDataFrame([(1,), (2,)], "id long"), spark.createDataFrame([], "src long, dst long"))
    assert {tuple(row) for row in alone.collect()} == {(1, 0.15), (2, 0.15)}
