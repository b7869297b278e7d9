"""Shared helpers of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_function(make: Callable[[], Callable[[str], tuple]], **fields: str) -> Callable[[Column], Column]:
    """A column function that computes one struct per text in Arrow batches.

    ``make`` runs once per task and returns the function of a text, so lookup
    tables are built once.  A null text is passed on as the empty text.
    ``fields`` are the struct's fields with their types.
    """
    names = list(fields)

    @F.pandas_udf(f"struct<{', '.join(f'{name}:{kind}' for name, kind in fields.items())}>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of_text = make()
        for texts in batches:
            yield pd.DataFrame([of_text(t if isinstance(t, str) else "") for t in texts], columns=names)

    return run


def free_name(df: DataFrame, base: str) -> str:
    """A column name that the table doesn't use yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
