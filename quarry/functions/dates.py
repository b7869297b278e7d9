"""Date and time column expressions.

All parsing uses the ``try_*`` functions, so bad input gives NULL instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a date in the staff table, and its exact shape.
ISO_DATE = "yyyy-MM-dd"
ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_date(col: str | Column) -> Column:
    """The date written exactly as yyyy-MM-dd, or NULL when the text is anything else.

    The shape check rejects short fields and trailing text that a lenient parser
    might accept; the parse rejects impossible days such as 02-30.
    """
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, ISO_DATE))


def completed_years(start: str | Column, end: str | Column) -> Column:
    """Whole years from ``start`` to ``end``: a year counts once month and day are reached.

    Negative when ``end`` precedes ``start``; truncates toward zero both ways.
    """
    s, e = _c(start), _c(end)
    years = F.year(e) - F.year(s)
    e_md = F.month(e) * 100 + F.dayofmonth(e)
    s_md = F.month(s) * 100 + F.dayofmonth(s)
    return (
        F.when((years > 0) & (e_md < s_md), years - 1)
        .when((years < 0) & (e_md > s_md), years + 1)
        .otherwise(years)
        .cast("int")
    )


def next_month_number(as_of: str) -> Column:
    """Month number (1-12) of the month after ``as_of``; December wraps to January."""
    return F.month(F.add_months(F.lit(as_of).cast("date"), 1))


def exact_time(col: str | Column) -> Column:
    """The moment written exactly as yyyy-MM-dd HH:mm:ss, or NULL when the text is anything else."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), c.try_cast("timestamp_ntz"))
