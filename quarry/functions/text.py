"""Text tokens: words of a message split at single spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(col: str | Column) -> Column:
    """Tokens of the text split at every single space, empty tokens dropped.

    Case, punctuation and accents stay part of the token; NULL text gives an
    empty array.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.coalesce(F.split(c, " ", -1), F.array().cast("array<string>")), lambda t: t != "")


def token_count(col: str | Column) -> Column:
    """Number of tokens in the text; 0 for NULL."""
    return F.size(tokens(col))
