"""Interval join: pairs of rows of one group whose time spans overlap.

Every span is put into all bins of time that it touches, and looks for spans
that start in one of them.  A later span starts in exactly one bin, so each
pair meets once, and a group with a third of all rows is spread over its bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(spans: DataFrame, group: str, start: str, end: str, label: str, bin_width: int) -> DataFrame:
    """All pairs of overlapping spans with equal ``group``, each pair once.

    ``start`` and ``end`` are whole numbers, ``end`` not included; spans need an extent above 0 and a non-null group,
    others have no pairs.  ``bin_width`` is best a little above the usual extent.  Repeated rows are spans of their own.

    Output: ``group``, ``first_<start>``, ``first_<label>``, ``second_<start>``, ``second_<label>`` and ``shared``, the
    length of the overlap.  First is the earlier start, then the smaller label.
    """
    # Equal rows are joined as one and multiplied afterwards.
    rows = spans.where(F.col(end) > F.col(start)).groupBy(group, start, end, label).agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(start, label, end)

    def side(name: str, *more: F.Column) -> DataFrame:
        return rows.select(group, F.col(start).alias(f"{name}_{start}"), F.col(label).alias(f"{name}_{label}"),
                           F.col(end).alias(f"{name}_end"), F.col("n").alias(f"{name}_n"), order.alias(f"{name}_order"), *more)

    touched = F.sequence(F.floor(F.col(start) / bin_width), F.floor((F.col(end) - 1) / bin_width))
    first = side("first", F.explode(touched).alias("bin"))
    second = side("second", F.floor(F.col(start) / bin_width).alias("bin"))
    pairs = first.join(second, [group, "bin"]).where(
        (F.col("first_order") <= F.col("second_order")) & (F.col(f"second_{start}") < F.col("first_end")))
    same = F.col("first_order") == F.col("second_order")
    # The i-th of n equal rows pairs with those after it.
    each = pairs.where(~same | (F.col("first_n") > 1)).withColumn("i", F.explode(F.sequence(F.lit(1), F.col("first_n"))))
    partners = F.when(same, F.col("first_n") - F.col("i")).otherwise(F.col("second_n"))
    each = each.withColumn("j", F.explode(F.array_repeat(F.lit(1), partners.cast("int"))))
    shared = F.least("first_end", "second_end") - F.col(f"second_{start}")
    return each.select(group, f"first_{start}", f"first_{label}", f"second_{start}", f"second_{label}", shared.alias("shared"))
