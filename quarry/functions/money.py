"""Money columns: amounts stored as doubles summed exactly to the cent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A cent-exact amount of one line, and the type of every reported total.
LINE_AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


def cents(col: str | Column) -> Column:
    """A double amount rounded to the cent as an exact decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(LINE_AMOUNT)


def total(col: str | Column) -> Column:
    """Exact sum of amounts; null when every amount is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(TOTAL)
