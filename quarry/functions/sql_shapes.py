"""Statement shapes: SQL text with its literals masked, so equal statements group together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal patterns, applied in this order: quoted strings, standalone numbers, lists of numbers, white space.
QUOTED = r"'[^']*'|\"[^\"]*\""
NUMBER = r"\b\d+(\.\d+)?\b"
NUMBER_LIST = r"\(\s*N(\s*,\s*N)*\s*\)"
SPACES = r"\s+"


def statement_shape(col: str | Column) -> Column:
    """Quoted strings become 'S', standalone numbers N, a parenthesized list of N's (N);
    runs of white space become one space and the ends are trimmed.  Case is kept."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(c, QUOTED, "'S'")
    s = F.regexp_replace(s, NUMBER, "N")
    s = F.regexp_replace(s, NUMBER_LIST, "(N)")
    s = F.regexp_replace(s, SPACES, " ")
    return F.trim(s)
