"""Bulk operators over a wide-column change log.

The log holds one row per event: ``(row_key, family, qualifier, ts, seq, op,
value)`` where ``op`` is ``put``, ``append``, ``delete_cell`` or ``delete_row``
and ``(ts, seq)`` orders the events of a row.  A cell is
``(row_key, family, qualifier)``.  Replaying the log gives each cell's value:

* ``put`` sets the cell, ``append`` adds text to its end ('' when empty),
* ``delete_cell`` empties the cell, ``delete_row`` empties every cell of the row,
* a delete affects only earlier events.

Scale notes.  A single row key (or cell) may hold a large share of all events,
so the replay never sorts or gathers a row's events in one task, and it never
shuffles the whole log to drop replayed events.  It is built from aggregates
with map-side partial merging, all idempotent on exact repeats:

1. per cell, the latest reset (put or delete_cell) and the latest event;
2. per row key, the latest delete_row;
3. the later of the two is the cell's reset point; only cells that received
   appends after that point join their appends back, and those appends are
   concatenated in (ts, seq) order.

Only step 3 gathers rows per cell, and what it gathers is the text of the
cell's final value.  Cells are keyed by one struct column (struct equality
treats a null family or qualifier as equal to null), so the joins are plain
equi-joins that reuse the per-cell aggregates' partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
LOG_COLUMNS = ["row_key", "family", "qualifier", "ts", "seq", "op", "value"]
STATE_COLUMNS = ["row_key", "family", "qualifier", "value", "ts"]


def _pt(ts: Column, seq: Column) -> Column:
    return F.struct(ts.alias("ts"), seq.alias("seq"))


def _later(a: Column, b: Column) -> Column:
    """The later of two (ts, seq) points; NULL counts as earliest."""
    return F.when(a.isNull(), b).when(b.isNull(), a).when(a > b, a).otherwise(b)


def clean_events(log: DataFrame) -> DataFrame:
    """Rows without a row key ignored.

    Exact repeats need no shuffle to remove: every replay step is idempotent
    on them (maxima of (ts, seq) points, sets of (ts, seq, value) appends,
    dense ranks), so a replayed event counts once wherever it lands.
    """
    return log.where(F.col("row_key").isNotNull()).select(*LOG_COLUMNS)


def row_deletes(events: DataFrame) -> DataFrame:
    """Latest delete_row point per row key."""
    return (
        events.where(F.col("op") == "delete_row")
        .groupBy("row_key")
        .agg(F.max(_pt(F.col("ts"), F.col("seq"))).alias("row_del"))
    )


def _ordered_text(parts: Column) -> Column:
    """Concatenation of ``value`` of (ts, seq, value) structs in (ts, seq) order."""
    return F.array_join(F.transform(F.array_sort(parts), lambda x: x["value"]), "")


SPREAD = 8  # tasks that share the events of one cell in a join


def _join_spread(events: DataFrame, cells: DataFrame) -> DataFrame:
    """Events with the columns that ``cells`` holds for their ``_cell``.

    The events of one cell are dealt over ``SPREAD`` join keys, so a cell that
    holds a large share of the log never meets in one task.
    """
    share = F.pmod(F.xxhash64("ts", "seq"), F.lit(SPREAD)).cast("int")
    shares = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    return events.withColumn("_share", share).join(cells.withColumn("_share", shares), ["_cell", "_share"]).drop("_share")


def current_state(events: DataFrame) -> DataFrame:
    """Value and last-change ts of every live cell after replaying ``events``.

    ``events`` should already be cleaned with :func:`clean_events`.  Cells are
    keyed by one struct column: struct equality treats a null family or
    qualifier as equal to null, so plain equi-joins work and the joins reuse
    the partitioning of the per-cell aggregates.
    """
    cell_ev = events.where(F.col("op").isin("put", "append", "delete_cell")).withColumn("_cell", F.struct(*CELL))
    point = _pt(F.col("ts"), F.col("seq"))
    per_cell = cell_ev.groupBy("_cell").agg(
        F.max(
            F.when(
                F.col("op").isin("put", "delete_cell"),
                F.struct(F.col("ts").alias("ts"), F.col("seq").alias("seq"), F.col("op").alias("op"),
                         F.col("value").alias("value")),
            )
        ).alias("reset"),
        F.max(point).alias("last"),
    )
    st = per_cell.withColumn("row_key", F.col("_cell.row_key")).join(row_deletes(events), "row_key", "left")
    reset_pt = F.when(F.col("reset").isNotNull(), _pt(F.col("reset.ts"), F.col("reset.seq")))
    from_put = (F.col("reset.op") == "put") & (F.col("row_del").isNull() | (reset_pt > F.col("row_del")))
    st = st.select(
        "_cell",
        "reset",
        "last",
        F.coalesce(from_put, F.lit(False)).alias("from_put"),
        _later(reset_pt, F.col("row_del")).alias("point"),
    )

    wants = st.where(F.col("point").isNull() | (F.col("last") > F.col("point"))).select("_cell", "point")
    appends = _join_spread(cell_ev.where(F.col("op") == "append"), wants)
    after = appends.where(F.col("point").isNull() | (point > F.col("point")))
    tails = after.groupBy("_cell").agg(
        _ordered_text(F.collect_set(F.struct("ts", "seq", "value"))).alias("tail"),
        F.max("ts").alias("tail_ts"),
    )
    out = st.join(tails, "_cell", "left")
    # A put of NULL empties the cell; an append of NULL adds no text.
    base = F.when(F.col("from_put"), F.coalesce(F.col("reset.value"), F.lit(""))).otherwise(F.lit(""))
    value = F.when(F.col("tail").isNull(), F.when(F.col("from_put"), F.col("reset.value"))).otherwise(
        F.concat(base, F.col("tail"))
    )
    ts = F.greatest(F.when(F.col("from_put"), F.col("reset.ts")), F.col("tail_ts"))
    cols = [F.col(f"_cell.{c}").alias(c) for c in CELL]
    return out.select(*cols, value.alias("value"), ts.alias("ts")).where(F.col("value").isNotNull())


def keep_versions(events: DataFrame, limits: dict[str, int], default_limit: int = 1) -> DataFrame:
    """The newest versions of every cell, up to a per-family limit; version 1 is the newest.

    A version is the value a cell holds after a put or append that no later
    delete removed.  The newest ``limit`` events are picked with a partial
    top-n before the shuffle, and those that a delete hides are left out; if
    the oldest that remains is an append, its value is rebuilt from the latest
    put before it plus the appends in between.  The newer picked values (at
    most ``limit - 1``) follow in order.
    """
    cap = max([default_limit, *limits.values()])
    limit_col = F.lit(default_limit)
    for fam, n in limits.items():
        limit_col = F.when(F.col("family") == fam, F.lit(n)).otherwise(limit_col)

    point = _pt(F.col("ts"), F.col("seq"))
    cell_ev = events.where(F.col("op").isin("put", "append", "delete_cell")).withColumn("_cell", F.struct(*CELL))
    # Deletes only hide earlier events, so the newest events can be picked before the deletes are known.
    w = Window.partitionBy("_cell").orderBy(F.col("ts").desc(), F.col("seq").desc())
    # Repeated events share a dense rank; sets below fold them into one version.
    newest = cell_ev.where(F.col("op") != "delete_cell").withColumn("version", F.dense_rank().over(w))
    newest = newest.where(F.col("version") <= cap).where(F.col("version") <= limit_col)
    cell_dels = cell_ev.where(F.col("op") == "delete_cell").groupBy("_cell").agg(F.max(point).alias("cell_del"))
    picked = (
        newest.join(row_deletes(events), "row_key", "left")
        .join(cell_dels, "_cell", "left")
        .withColumn("del_pt", _later(F.col("cell_del"), F.col("row_del")))
        .where(F.col("del_pt").isNull() | (point > F.col("del_pt")))
    )

    first = picked.groupBy("_cell").agg(
        F.min(point).alias("oldest"),
        F.min_by(F.struct("op", "value"), point).alias("event"),
        F.max("del_pt").alias("del_pt"),
    )
    # Only a cell whose oldest picked event is an append needs events from before it.
    open_cells = first.where(F.col("event.op") == "append").select("_cell", "oldest", "del_pt")
    earlier = (point <= F.col("oldest")) & (F.col("del_pt").isNull() | (point > F.col("del_pt")))
    base_put = (
        _join_spread(cell_ev.where(F.col("op") == "put"), open_cells)
        .where(earlier)
        .groupBy("_cell")
        .agg(F.max(F.struct("ts", "seq", "value")).alias("bp"))
    )
    bounds = open_cells.join(base_put, "_cell", "left")
    bp_pt = F.when(F.col("bp").isNotNull(), _pt(F.col("bp.ts"), F.col("bp.seq")))
    gap = (
        _join_spread(cell_ev.where(F.col("op") == "append"), bounds.withColumn("bp_pt", bp_pt))
        .where(earlier & (F.col("bp_pt").isNull() | (point > F.col("bp_pt"))))
        .groupBy("_cell")
        .agg(
            _ordered_text(F.collect_set(F.struct("ts", "seq", "value"))).alias("gap"),
            F.first("bp.value").alias("base"),
        )
    )
    first_value = first.join(gap, "_cell", "left").select(
        "_cell",
        F.when(F.col("event.op") == "put", F.col("event.value"))
        .otherwise(F.concat(F.coalesce("base", F.lit("")), "gap"))
        .alias("first_value"),
    )
    # At most `cap` picked events per cell: their values follow from the first one in order.
    chains = (
        picked.groupBy("_cell")
        .agg(F.array_sort(F.collect_set(F.struct("ts", "seq", "op", "value", "version"))).alias("evs"))
        .join(first_value, "_cell")
    )
    rest = F.slice(F.col("evs"), 2, cap)
    values = F.aggregate(
        rest,
        F.array(F.col("first_value")),
        lambda acc, e: F.concat(
            acc,
            F.array(
                F.when(e["op"] == "put", e["value"]).otherwise(
                    F.concat(F.coalesce(F.element_at(acc, -1), F.lit("")), F.coalesce(e["value"], F.lit("")))
                )
            ),
        ),
    )
    zipped = F.arrays_zip(F.col("evs").alias("e"), values.alias("v"))
    return chains.select("_cell", F.explode(zipped).alias("z")).select(
        *[F.col(f"_cell.{c}").alias(c) for c in CELL],
        F.col("z.e.version").cast("int").alias("version"),
        F.col("z.e.ts").alias("ts"),
        F.col("z.e.seq").alias("seq"),
        F.col("z.v").alias("value"),
    )


def snapshot(events: DataFrame, at_ts: int) -> DataFrame:
    """Cell state after the events with ts <= ``at_ts``."""
    return current_state(events.where(F.col("ts") <= at_ts))


def snapshot_diff(events: DataFrame, t1: int, t2: int) -> DataFrame:
    """Cells added, removed or changed between the snapshots at ``t1`` and ``t2``."""
    a = snapshot(events, t1).select(*CELL, F.col("value").alias("old_value"))
    b = snapshot(events, t2).select(*CELL, F.col("value").alias("new_value"))
    j = a.join(b.select(*[F.col(c).alias(f"b_{c}") for c in CELL], "new_value"),
               [a[c].eqNullSafe(F.col(f"b_{c}")) for c in CELL], "full")
    j = j.select(*[F.coalesce(F.col(c), F.col(f"b_{c}")).alias(c) for c in CELL], "old_value", "new_value")
    change = (
        F.when(F.col("old_value").isNull(), F.lit("added"))
        .when(F.col("new_value").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return j.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        *CELL, change.alias("change"), "old_value", "new_value"
    )


def state_as_events(state: DataFrame, seq: int = -1) -> DataFrame:
    """A stored state written back as one put per cell at its last-change ts."""
    return state.select(
        *CELL, "ts", F.lit(seq).cast("bigint").alias("seq"), F.lit("put").alias("op"), "value"
    ).select(*LOG_COLUMNS)


def merge_batch(state: DataFrame, batch: DataFrame) -> DataFrame:
    """State after applying a batch of later events to a stored state.

    Every batch event must come after every change summarized in ``state``.
    """
    return current_state(state_as_events(state).unionByName(batch.select(*LOG_COLUMNS)))


def live_row_count(state: DataFrame) -> DataFrame:
    """Number of row keys holding at least one live cell."""
    return state.agg(F.count_distinct("row_key").alias("live_rows"))


def key_range(df: DataFrame, start: str, stop: str | None) -> DataFrame:
    """Rows with ``start <= row_key < stop`` in byte order; an empty stop is unbounded."""
    cond = F.col("row_key") >= start
    if stop:
        cond = cond & (F.col("row_key") < stop)
    return df.where(cond)


def to_table(state: DataFrame, family: str, columns: dict[str, str]) -> DataFrame:
    """One row per row key with a live cell of ``family``; one column per qualifier.

    ``columns`` maps qualifier to a Spark type; values that do not convert are NULL.
    Integer columns accept surrounding spaces and a sign.
    """
    fam = state.where(F.col("family") == family)
    outs = []
    for q, typ in columns.items():
        raw = F.max(F.when(F.col("qualifier") == q, F.col("value")))
        if typ == "string":
            outs.append(raw.alias(q))
        else:
            trimmed = F.trim(raw)
            ok = trimmed.rlike(r"^[+-]?\d+$") if typ in ("int", "bigint") else F.lit(True)
            outs.append(F.when(ok, trimmed).try_cast(typ).alias(q))
    return fam.groupBy("row_key").agg(*outs)


def from_table(df: DataFrame, key: str, families: dict[str, list[str]], ts: int) -> DataFrame:
    """Put events for every non-null field: row key from ``key``, family by field, value as text."""
    pairs = []
    for fam, cols in families.items():
        for c in cols:
            pairs.append(F.struct(F.lit(fam).alias("family"), F.lit(c).alias("qualifier"),
                                  F.col(c).cast("string").alias("value")))
    return (
        df.select(F.col(key).cast("string").alias("row_key"), F.explode(F.array(*pairs)).alias("c"))
        .where(F.col("c.value").isNotNull())
        .select("row_key", "c.family", "c.qualifier", F.lit(ts).cast("bigint").alias("ts"), F.lit("put").alias("op"),
                "c.value")
    )


def presplit(log: DataFrame, splits: list[str]) -> DataFrame:
    """Region of every row key by explicit split points, with each region's range and size."""
    arr = F.array(*[F.lit(s) for s in sorted(splits)])
    region = F.size(F.filter(arr, lambda s: s <= F.col("row_key")))
    keyed = log.where(F.col("row_key").isNotNull()).withColumn("region", region.cast("int"))
    return keyed.groupBy("region").agg(
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
        F.count_distinct("row_key").alias("row_keys"),
        F.count(F.lit(1)).alias("events"),
    )


def spread_keys(log: DataFrame) -> DataFrame:
    """Reversed and hash-salted forms of every distinct row key."""
    keys = log.select("row_key").where(F.col("row_key").isNotNull()).distinct()
    return keys.select(
        "row_key",
        F.reverse("row_key").alias("reversed_key"),
        F.concat(F.substring(F.md5(F.col("row_key")), 1, 2), F.lit("_"), F.col("row_key")).alias("salted_key"),
    )


def drop_family(log: DataFrame, family: str) -> DataFrame:
    """Every event except those of ``family``; row deletes (null family) stay."""
    return log.where(~F.col("family").eqNullSafe(F.lit(family)))


def sum_with_rejects(log: DataFrame, qualifier: str = "age") -> DataFrame:
    """Sum of the integer values of a qualifier, their count, and the sorted distinct rejects."""
    vals = log.where((F.col("qualifier") == qualifier) & F.col("value").isNotNull()).select("value")
    is_int = F.trim("value").rlike(r"^[+-]?\d+$")
    num = F.trim("value").try_cast("bigint")
    return vals.agg(
        F.sum(F.when(is_int, num)).alias("total"),
        F.count_if(is_int).alias("accepted"),
        F.array_sort(F.collect_set(F.when(~is_int, F.col("value")))).alias("rejects"),
    )
