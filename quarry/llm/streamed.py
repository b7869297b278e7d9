"""Folding the rows of a key in order, without holding them in memory.

All rows of a key pass through one task as a sorted stream, so even a key
with a third of all rows needs disk for its sort but no memory of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

# Rows handed back to Spark at a time.
BATCH_ROWS = 1000

# Arrow types of the Spark types that results use.
ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "array<long>": pa.list_(pa.int64()),
    "array<struct<turn:long,role:string>>": pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string())])),
}


def record_batches(rows: Iterator[tuple], fields: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of the given column types."""
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields.items()])
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)], schema=schema)


def fold_in_order(df: DataFrame, key: str, order: list, fold: Callable[[object, Iterable[tuple]], Iterable[tuple]],
                  **fields: str) -> DataFrame:
    """Apply ``fold(key, rows)`` to the rows of every key, sorted by ``order``.

    ``key`` is the first column of ``df``.  A null key is a key like any other.
    ``fold`` reads each row once and returns rows of the columns ``fields``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        results = (result for value, group in groupby(rows, itemgetter(0)) for result in fold(value, group))
        return record_batches(results, fields)

    schema = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    return df.repartition(key).sortWithinPartitions(key, *order).mapInArrow(run, schema)


def text_digests(df: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """SHA-256 of each key's texts, joined by ``separator`` in the given order: ``key`` (a long) and ``sha256``."""

    def digest(value: object, rows: Iterable[tuple]) -> Iterator[tuple]:
        state = hashlib.sha256()
        for number, (*_, part) in enumerate(rows):
            state.update((separator + part if number else part).encode())
        yield value, state.hexdigest()

    return fold_in_order(df.select(key, order, text), key, [order], digest, **{key: "long", "sha256": "string"})
