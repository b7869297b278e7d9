"""Recommendations against scores of all user-item pairs, on factors made up for the test."""

import numpy as np
import pandas as pd

from quarry.operators import recommend
from quarry.operators.recommend import top_new_items


def test_top_items_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    users, items = rng.integers(-3, 4, (70, 3)).astype(float), rng.integers(-3, 4, (90, 3)).astype(float)  # many equal scores
    known = {(int(u), int(i)) for u, i in rng.integers(0, 90, (500, 2)) if u < 70} | {(5, i) for i in range(85)}

    def table(factors):
        return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(factors)], "id int, features array<double>")

    rated = spark.createDataFrame([*known, *list(known)[:9], (5, None), (999, 1)], "user_id long, item_id long")
    found = top_new_items(table(users), table(items), rated, k=10, rows_per_block=16).collect()
    scores = users @ items.T
    expected = set()
    for u in range(70):
        best = sorted((-scores[u, i], i) for i in range(90) if (u, i) not in known)[:10]
        expected |= {(u, rank, i, -score) for rank, (score, i) in enumerate(best, start=1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert top_new_items(table(users), table(items).limit(0), rated).collect() == []


def test_top_items_match_all_pairs_over_several_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(recommend, "TILE", (8, 32))
    rng = np.random.default_rng(7)
    users, items = rng.integers(-3, 4, (60, 3)).astype(float), rng.integers(-3, 4, (900, 3)).astype(float)
    users[7] = 0  # all items score the same
    known = {(u, i) for u in range(50) for i in range(u, 900, u + 1)} | {(55, i) for i in range(893)}
    tables = [spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(f)], "id long, features array<float>") for f in (users, items)]
    rated = spark.createDataFrame(sorted(known), "user_id long, item_id long")
    found = [tuple(r) for r in recommend.top_new_items(*tables, rated, k=10, rows_per_block=16).collect()]
    expected = []
    for u, scores in enumerate(users @ items.T):
        best = sorted((-scores[i], i) for i in range(900) if (u, i) not in known)[:10]
        expected += [(u, rank, i, -score) for rank, (score, i) in enumerate(best, start=1)]
    assert sorted(found) == sorted(expected)


def test_each_block_of_users_gives_only_the_best_few():
    rng = np.random.default_rng(8)
    users, items, none = rng.normal(size=(300, 10)), rng.normal(size=(20_000, 10)), np.empty(0, np.int64)
    found = pd.concat(recommend._best(np.arange(300), users, np.arange(20_000), items, none, none, 10))
    assert len(found) == 3000
    top = np.sort(users @ items.T, axis=1)[:, -10:]
    assert np.allclose(np.sort(found.sort_values("user_id")["score"].to_numpy().reshape(300, 10), axis=1), top)
