"""Auto-increment ids over a sorted table, computed as distributed prefix sums.

Rule, walking rows in order with a counter c that starts at ``start - 1``: a
NULL or 0 request gets c + 1 and sets c to it; an explicit request r keeps r
and sets c = max(c, r).

Closed form.  Let n_i be the number of rows up to and including row i that
need an id.  Then c_i - n_i = max(start - 1, max over explicit rows j <= i of
(r_j - n_j)), so a row needing an id gets
n_i + max(start - 1, running max of (r_j - n_j) over earlier explicit rows).

Both prefixes are computed inside range buckets of the sort order (each a
balanced task), then shifted by per-bucket offsets from a table with one row
per bucket.  Identical rows share a sort key, so a random-free tiebreak (the
row's input position) lets one repeated key spread over several buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def assign_dense_ids(df: DataFrame, order: list, request: str, id_col: str = "id", start: int = 1,
                     buckets: int | None = None) -> DataFrame:
    """Rows of ``df`` with ``id_col`` set by the auto-increment rule over ``order``."""
    spark = df.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    sort_cols = list(order) + [F.col("_tie")]
    ranged = keyed.repartitionByRange(n_buckets, *sort_cols).withColumn("_bucket", F.spark_partition_id())
    ranged = cut_lineage(ranged)

    req = F.col(request)
    needs = (req.isNull() | (req == 0)).cast("long")
    w = Window.partitionBy("_bucket").orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_need", needs).withColumn("_n", F.sum("_need").over(w))
    local = local.withColumn(
        "_cand", F.when(F.col("_need") == 0, req - F.col("_n"))
    ).withColumn("_run", F.max("_cand").over(w))

    per_bucket = local.groupBy("_bucket").agg(F.sum("_need").alias("_bn"), F.max("_cand").alias("_bm"))
    bw = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: the offsets table is tiny and broadcast.
    offsets = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_bn").over(bw), F.lit(0)).alias("_off"),
        "_bn",
        "_bm",
    ).withColumn(
        "_prev", F.max(F.col("_bm") - F.col("_off")).over(bw)
    )
    out = local.join(F.broadcast(offsets.select("_bucket", "_off", "_prev")), "_bucket")
    floor = F.greatest(F.lit(start - 1), F.coalesce(F.col("_prev"), F.lit(start - 1)),
                       F.coalesce(F.col("_run") - F.col("_off"), F.lit(start - 1)))
    new_id = F.col("_off") + F.col("_n") + floor
    ids = F.when(F.col("_need") == 1, new_id).otherwise(req)
    return out.withColumn(id_col, ids.cast("bigint")).drop("_tie", "_bucket", "_need", "_n", "_cand", "_run", "_off",
                                                            "_prev")
