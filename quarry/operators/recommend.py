"""Best new items for every user from two factor tables.

Users and items are cut into blocks by a hash of their id.  A task holds one
user block, one item block and the known pairs between them.  It multiplies
them in small tiles and carries each user's best few along, so that only
scores which can still enter them are looked at.  Items come longest factor
first: a user is done as soon as no shorter factor can reach a high enough
score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Users in a block; an item block has more rows, because every block pair gives k rows a user.
ROWS_PER_BLOCK = 16_384
ITEM_ROWS = 16
# Known pairs in a user block, as a multiple of its users.
KNOWN_ROWS = 64
# Users and items in a tile, whose scores fit a core's cache.
TILE = (256, 512)
# Rounding of a scalar product, as a share of the product of both lengths.
ROUNDING = 1e-12


def _best_of_tile(users: np.ndarray, items: np.ndarray, lengths: np.ndarray, item_ids: np.ndarray, known: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """User positions, item positions and scores of each user's ``k`` best unknown items, equal scores by smaller id.

    ``items`` are sorted by ``lengths``, longest first; ``known`` has sorted numbers user position * items + item position.
    """
    n = len(users)
    user_lengths = np.linalg.norm(users, axis=1)
    best = (np.empty(0, int), np.empty(0, int), np.empty(0))
    least, new, n_new = np.full(n, -np.inf), [], 0
    active = np.arange(n)
    for start in range(0, len(items), TILE[1]):
        floor = least - ROUNDING * user_lengths * lengths[0]
        in_reach = (user_lengths * lengths[start] >= floor)[active]
        if not in_reach.all():
            active = active[in_reach]
            if not len(active):
                break
        scores = users[active] @ items[start:start + TILE[1]].T
        u, i = np.divmod(np.flatnonzero(scores >= floor[active, None]), scores.shape[1])
        u, i = active[u], i + start
        if len(known):
            pair = u * len(items) + i
            fresh = known[np.minimum(np.searchsorted(known, pair), len(known) - 1)] != pair
            u, i = u[fresh], i[fresh]
        new.append((u, i, np.einsum("ij,ij->i", users[u], items[i])))
        n_new += len(u)
        if n_new > n * k or start + TILE[1] >= len(items):
            best, least = _best_few([best, *new], item_ids, n, k)
            new, n_new = [], 0
    return _best_few([best, *new], item_ids, n, k)[0]


def _best_few(found: list[tuple], item_ids: np.ndarray, n: int, k: int) -> tuple[tuple, np.ndarray]:
    """The ``k`` best of all found per user, and the score of each user's last one (minus infinity for fewer)."""
    u, i, score = map(np.concatenate, zip(*found))
    order = np.lexsort((item_ids[i], -score, u))
    u, i, score = u[order], i[order], score[order]
    rank = np.arange(len(u)) - np.searchsorted(u, np.arange(n))[u]
    least = np.full(n, -np.inf)
    least[u[rank == k - 1]] = score[rank == k - 1]
    return (u[rank < k], i[rank < k], score[rank < k]), least


def _best(user_ids: np.ndarray, users: np.ndarray, item_ids: np.ndarray, items: np.ndarray, known_users: np.ndarray,
          known_items: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best unknown items of a block for every user of a block."""
    lengths = np.linalg.norm(items, axis=1)
    order = np.argsort(-lengths, kind="stable")
    item_ids, items, lengths = item_ids[order], items[order], lengths[order]
    at_user, at_item = pd.Index(user_ids).get_indexer(known_users), pd.Index(item_ids).get_indexer(known_items)
    both = (at_user >= 0) & (at_item >= 0)
    known = np.sort(at_user[both] * len(items) + at_item[both])
    for start in range(0, len(users), TILE[0]):
        tile = users[start:start + TILE[0]]
        low, high = np.searchsorted(known, [start * len(items), (start + len(tile)) * len(items)])
        u, i, score = _best_of_tile(tile, items, lengths, item_ids, known[low:high] - start * len(items), k)
        yield pd.DataFrame({"user_id": user_ids[start + u], "item_id": item_ids[i], "score": score})


def top_new_items(users: DataFrame, items: DataFrame, known: DataFrame, k: int = 10, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The ``k`` items of highest score for every user among those they don't know, equal scores by smaller item.

    ``users`` and ``items`` have a unique long ``id`` and a ``features`` array; a score is their scalar product.
    ``known`` has ``user_id`` and ``item_id``.  Output: ``user_id``, ``rank`` from 1, ``item_id``, ``score``; a user with fewer
    than ``k`` unknown items gets them all.
    """
    user_blocks = max(users.count(), known.count() // KNOWN_ROWS) // rows_per_block + 1
    item_blocks = items.count() // (rows_per_block * ITEM_ROWS) + 1

    def block(id_col: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(blocks))

    def blocked(factors: DataFrame, side: str, blocks: int) -> DataFrame:
        rows = F.collect_list(F.struct(F.col("id").cast("long").alias("id"), "features"))
        return factors.groupBy(block("id", blocks).alias(f"{side}_block")).agg(rows.alias("r")).select(
            f"{side}_block", F.col("r.id").alias(f"{side}_ids"), F.flatten("r.features").alias(f"{side}_factors"))

    pairs = known.select("user_id", "item_id").na.drop().distinct().groupBy(
        block("user_id", user_blocks).alias("user_block"), block("item_id", item_blocks).alias("item_block")).agg(
        F.collect_list(F.struct("user_id", "item_id")).alias("k")).select(
        "user_block", "item_block", F.col("k.user_id").alias("known_users"), F.col("k.item_id").alias("known_items"))
    work = (blocked(users, "user", user_blocks).withColumn("item_block", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1)).cast("array<bigint>")))
            .join(blocked(items, "item", item_blocks), "item_block").join(pairs, ["user_block", "item_block"], "left")
            .drop("user_block", "item_block"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                user_ids, item_ids = np.asarray(row.user_ids), np.asarray(row.item_ids)
                yield from _best(
                    user_ids, np.asarray(row.user_factors, dtype=float).reshape(len(user_ids), -1),
                    item_ids, np.asarray(row.item_factors, dtype=float).reshape(len(item_ids), -1),
                    np.asarray([] if row.known_users is None else row.known_users, dtype=np.int64),
                    np.asarray([] if row.known_items is None else row.known_items, dtype=np.int64), k)

    # Blocks are few and heavy: each becomes a task of its own.
    tasks = min(user_blocks * item_blocks, 10_000)
    found = work.repartition(tasks).mapInPandas(score, "user_id long, item_id long, score double")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "item_id", "score")
