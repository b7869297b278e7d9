"""As-of join: every event with the latest fact about its key.

Both tables are cut into slices of time, so a key with a third of all rows is
spread over as many tasks as it has slices.  What was last known at the end of
a slice is carried into the next ones as a row at their start, found from one
row per key and slice; then one ordered pass over each slice gives every event
its fact.  Nothing is joined and no pairs arise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, facts: DataFrame, key: str, time: str, name: str = "fact",
                  same_time: bool = False, slice_unit: str = "hour") -> DataFrame:
    """``events`` with a struct column ``name``: the latest row of ``facts`` with an equal ``key`` and an earlier ``time``.

    With ``same_time``, a fact of the same time counts too.  ``facts`` has at most one row for a key and time.  The
    struct holds all columns of ``facts`` and is null where there is none, as for events whose key or time is null.
    """
    start = F.date_trunc(slice_unit, time)
    start = start.cast(events.schema[time].dataType).alias("slice")
    known = facts.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("k"), F.col(time).alias("t"), start, F.struct(*facts.columns).alias("fact"))
    timed = F.col(key).isNotNull() & F.col(time).isNotNull()
    asked = events.where(timed).select(F.col(key).alias("k"), F.col(time).alias("t"), start, F.struct(*events.columns).alias("event"))

    # One row per key and slice: the slice's last fact, and the last one of any slice before it.
    none = F.lit(None).cast(known.schema["fact"].dataType)
    slices = known.select("k", "slice", "t", "fact").unionByName(asked.select("k", "slice", F.lit(None).cast(facts.schema[time].dataType).alias("t"), none.alias("fact")))
    last = slices.groupBy("k", "slice").agg(F.max_by("fact", "t").alias("fact"))
    earlier = Window.partitionBy("k").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("k", "slice", F.last("fact", ignorenulls=True).over(earlier).alias("fact")).where("fact is not null")

    no_event = F.lit(None).cast(asked.schema["event"].dataType).alias("event")
    turn = {"fact": 1, "event": 2} if same_time else {"event": 1, "fact": 2}
    rows = (
        carried.select("k", "slice", F.col("slice").alias("t"), F.lit(0).alias("turn"), "fact", no_event)
        .unionByName(known.select("k", "slice", "t", F.lit(turn["fact"]).alias("turn"), "fact", no_event))
        .unionByName(asked.select("k", "slice", "t", F.lit(turn["event"]).alias("turn"), none.alias("fact"), "event"))
    )
    so_far = Window.partitionBy("k", "slice").orderBy("t", "turn").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("fact", F.last("fact", ignorenulls=True).over(so_far)).where("event is not null")
    untimed = events.where(~timed).select("*", none.alias(name))
    return found.select("event.*", F.col("fact").alias(name)).unionByName(untimed)
