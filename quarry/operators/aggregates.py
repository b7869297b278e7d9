"""User-defined mergeable aggregates with a real partial step.

A grouped pandas UDF sees a whole group at once and has no partial stage, so
one huge group would land in one task.  Here the user supplies three functions
(as for a typed aggregator): ``reduce`` turns a batch of values into one state
per key, ``combine`` merges states of the same key, and ``finish`` turns merged
states into results.  Every task ships one state per key, however many rows and
batches it has.  The states of a key are merged in two steps, so that a key found
in every task of a large job is not merged by one task alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

Frames = Callable[[pd.DataFrame], pd.DataFrame]
# States a task gathers before it merges them; a task with more keys than this ships its states in several parts.
HELD_STATES = 200_000
_SPREAD = 32  # tasks that share the first merge of one key


def _folded(frames: Iterator[pd.DataFrame], combine: Frames) -> Iterator[pd.DataFrame]:
    """The states of all frames, merged to one per key, or in parts if there are too many keys to hold."""
    held: list[pd.DataFrame] = []
    for states in frames:
        held.append(states)
        if sum(map(len, held)) > HELD_STATES:
            held = [combine(pd.concat(held, ignore_index=True))]
            if len(held[0]) > HELD_STATES // 2:
                yield held.pop()
    if held:
        yield combine(pd.concat(held, ignore_index=True))


def mergeable_aggregate(df: DataFrame, keys: list[str], value: str, state_schema: str, reduce: Frames, combine: Frames,
                        finish: Frames, out_schema: str) -> DataFrame:
    """Aggregate ``value`` per ``keys`` with the user's functions; null keys form a group.

    ``reduce`` gets a pandas frame of keys and value; ``combine`` gets state rows
    (keys, then the fields of ``state_schema``).  Both return one state row per
    key.  ``finish`` gets one state row and returns the output row (``out_schema``).
    """
    key_ddl = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    whole = [k for k in keys if isinstance(df.schema[k].dataType, IntegralType)]

    def keep_ints(pdf: pd.DataFrame) -> pd.DataFrame:
        # pandas turns integer keys with nulls into floats; give them back as nullable integers.
        return pdf.astype(dict.fromkeys(whole, "Int64"))

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _folded((keep_ints(reduce(b)) for b in batches if len(b)), combine)

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _folded((keep_ints(b) for b in batches if len(b)), combine)

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        return keep_ints(finish(combine(keep_ints(pdf))))

    states_ddl = f"{key_ddl}, {state_schema}"
    states = df.select(*keys, value).mapInPandas(partials, states_ddl)
    spread = states.repartition(*keys, F.spark_partition_id() % _SPREAD).mapInPandas(merged, states_ddl)
    return spread.groupBy(*keys).applyInPandas(final, out_schema)


def mean_reduce(keys: list[str], value: str) -> Frames:
    """Sum and count of the non-null values per key."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        g = pdf.groupby(keys, dropna=False)[value]
        return pd.DataFrame({"total": g.sum(min_count=1), "n": g.count()}).reset_index()

    return run


def mean_combine(keys: list[str]) -> Frames:
    """Sums and counts added up per key."""

    def run(states: pd.DataFrame) -> pd.DataFrame:
        g = states.groupby(keys, dropna=False)
        return pd.DataFrame({"total": g["total"].sum(min_count=1), "n": g["n"].sum()}).reset_index()

    return run


def mean_finish(keys: list[str], out: str) -> Frames:
    """Sum over count; null where no value was present."""
    return lambda states: states[keys].assign(**{out: states["total"] / states["n"].where(states["n"] > 0)})
