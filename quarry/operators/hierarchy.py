"""Walking parent pointers (such as employee to manager) with pointer jumping.

Each round joins the unresolved rows with the table itself on their current
pointer, so the distance covered doubles every round: a chain of length d
resolves in about log2(d) rounds, each one distributed join.  A row that keeps
an unresolved pointer once the unresolved set stops shrinking lies on, or
leads into, a cycle.  Rounds cut their lineage with a reliable checkpoint so
the plan stays small and a lost executor only repeats the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def chain_tops(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """For every node, the last node reached by following ``parent`` and the steps taken.

    A chain ends at a node whose parent is null or names no node.  Nodes on or
    leading into a cycle get null top and depth.  ``node`` must be unique.
    Output columns: ``node``, ``top_<node>``, ``depth``.
    """
    ids = nodes.select(F.col(node).alias("id"), F.col(parent).alias("p"))
    known = ids.select(F.col("id").alias("pid"))
    # A parent counts only if it names an existing node.
    linked = ids.join(known, F.col("p") == F.col("pid"), "left").select(
        "id", F.when(F.col("pid").isNotNull(), F.col("p")).alias("p")
    )
    state = linked.select(
        "id",
        F.when(F.col("p").isNull(), F.col("id")).alias("top"),
        F.col("p").alias("nxt"),
        F.when(F.col("p").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("depth"),
    )
    state = cut_lineage(state)
    pending = state.where(F.col("top").isNull()).count()
    while pending > 0:
        other = state.select(
            F.col("id").alias("o_id"), F.col("top").alias("o_top"), F.col("nxt").alias("o_nxt"),
            F.col("depth").alias("o_depth"),
        )
        open_rows = state.where(F.col("top").isNull()).join(other, F.col("nxt") == F.col("o_id"))
        stepped = open_rows.select(
            "id",
            F.col("o_top").alias("top"),
            F.when(F.col("o_top").isNull(), F.col("o_nxt")).alias("nxt"),
            (F.col("depth") + F.col("o_depth")).alias("depth"),
        )
        state = cut_lineage(state.where(F.col("top").isNotNull()).unionByName(stepped))
        now = state.where(F.col("top").isNull()).count()
        if now == pending:
            break
        pending = now
    return state.select(
        F.col("id").alias(node),
        F.col("top").alias(f"top_{node}"),
        F.when(F.col("top").isNotNull(), F.col("depth")).cast("int").alias("depth"),
    )
