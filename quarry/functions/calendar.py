"""A date dimension built from a date range: one row per day with its calendar parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_dimension(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every day between the dates ``lo`` and ``hi`` of each ``bounds`` row, with its parts.

    dateid is 'yyyy-M-d' without padding; years is yyyyMM; weekday runs 1
    (Monday) .. 7 (Sunday); week is the ISO week; period is the ten-day part
    of the month (1: days 1-10, 2: 11-20, 3: the rest); halfmonth is 1 for days
    1-15, else 2.
    """
    days = bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias("d"))
    return days.select(*calendar_parts(F.col("d")))


def calendar_parts(d: Column) -> list[Column]:
    day = F.dayofmonth(d)
    return [
        F.concat_ws("-", F.year(d), F.month(d), day).alias("dateid"),
        (F.year(d) * 100 + F.month(d)).alias("years"),
        F.year(d).alias("theyear"),
        F.month(d).alias("month"),
        day.alias("day"),
        (F.weekday(d) + 1).alias("weekday"),
        F.weekofyear(d).alias("week"),
        F.quarter(d).alias("quarter"),
        F.when(day <= 10, 1).when(day <= 20, 2).otherwise(3).alias("period"),
        F.when(day <= 15, 1).otherwise(2).alias("halfmonth"),
    ]
