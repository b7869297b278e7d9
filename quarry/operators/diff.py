"""Differences between two versions of a keyed table: rows added, removed and changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key whose row differs between ``old`` and ``new``.

    ``change`` is 'added', 'removed' or 'changed'; ``old`` and ``new`` hold the
    two rows as structs (null when absent).  Payload columns compare
    null-safely, so a null that stays null is no change.  Keys must be unique
    in each version; one shuffle join on the keys does the work.
    """
    payload = [c for c in old.columns if c not in keys]
    o = old.select(*keys, F.struct(*payload).alias("old"), F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(k).alias(f"_n_{k}") for k in keys], F.struct(*payload).alias("new"),
                   F.lit(True).alias("_in_new"))
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"_n_{k}"))
        cond = e if cond is None else cond & e
    j = o.join(n, cond, "full")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return j.where(~F.col("old").eqNullSafe(F.col("new")) | F.col("_in_old").isNull() | F.col("_in_new").isNull()).select(
        *[F.coalesce(F.col(k), F.col(f"_n_{k}")).alias(k) for k in keys], change.alias("change"), "old", "new"
    )
