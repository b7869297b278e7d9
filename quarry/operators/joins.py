"""Join helpers: null-safe anti joins, cogroup and unmatched sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Distinct non-null key tuples of ``df``: a compact build side for semi and anti joins."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.select(*keys).where(cond).distinct()


def anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key matches no row of ``right``; null keys never match."""
    return left.join(distinct_keys(right, *keys), keys, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key matches some row of ``right`` (IN / EXISTS)."""
    return left.join(distinct_keys(right, *keys), keys, "left_semi")


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str, right_name: str) -> DataFrame:
    """Per key, the sorted value lists of both sides; a missing side gives an empty array.

    Null keys form one group of their own (null matches null).  Each side is
    aggregated before the join, so only one row per key and side crosses the
    shuffle.
    """
    lg = left.groupBy(key).agg(F.array_sort(F.collect_list(left_value)).alias(left_name))
    rg = right.groupBy(key).agg(F.array_sort(F.collect_list(right_value)).alias(right_name))
    joined = lg.alias("l").join(rg.alias("r"), F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")), "full")
    empty = F.array()
    return joined.select(
        F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key),
        F.coalesce(F.col(f"l.{left_name}"), empty.cast(lg.schema[left_name].dataType)).alias(left_name),
        F.coalesce(F.col(f"r.{right_name}"), empty.cast(rg.schema[right_name].dataType)).alias(right_name),
    )
