"""Column expressions for raw log lines: field extraction, blank-to-null and log times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eleven fields of a web-server access-log line, in order.
ACCESS_LOG_FIELDS = [
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "request_body",
    "http_referer",
    "http_user_agent",
    "http_x_forwarded_for",
    "host",
]

_Q = r'"([^"]*)"'  # a quoted field without inner quotes
_N = r'"(\d+)"'  # a quoted field of digits
_B = r"([^ ]*)"  # a bare field without spaces
# A whole access-log line: quoted, quoted, quoted, quoted, digits, digits, bare, quoted, quoted, bare, quoted.
ACCESS_LOG_PATTERN = "^" + " ".join([_Q, _Q, _Q, _Q, _N, _N, _B, _Q, _Q, _B, _Q]) + "$"

# English month abbreviations, in calendar order, for log timestamps.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# dd/MMM/yyyy:HH:mm:ss, the first 20 characters of a log time.
LOG_TIME_PATTERN = r"^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})$"


def blank_to_null(col: str | Column) -> Column:
    """NULL when the text is NULL, empty or only white space; the text unchanged otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"\S"), c)


def lower_or_null(col: str | Column) -> Column:
    """Lower case; only NULL or empty text gives NULL (white space is kept and lowered)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) > 0, F.lower(c))


def strip_quotes(col: str | Column) -> Column:
    """Every double quote removed; NULL, empty or blank text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"\S"), F.translate(c, '"', ""))


def access_log_field(line: Column, index: int) -> Column:
    """Field ``index`` (1-based) of a line matching ``ACCESS_LOG_PATTERN`` (regex path)."""
    return F.regexp_extract(line, ACCESS_LOG_PATTERN, index)


# Positions of the eleven fields among the pieces of a line split at double quotes.
_PIECE_OF_FIELD = [1, 3, 5, 7, 9, 11, 12, 13, 15, 16, 17]
_BARE_PIECES = {12, 16}


def access_log_pieces(line: Column) -> Column:
    """The line split at double quotes (19 pieces for a well-formed line)."""
    return F.split(line, '"', -1)


def access_log_ok(line: Column, parts: Column) -> Column:
    """Whether the line matches ``ACCESS_LOG_PATTERN``, decided from its pieces.

    Quoted fields hold no double quote, so a line with exactly 18 quotes
    matches iff its 19 pieces have the right shape; no regular expression runs.
    Any other line (a bare field holding a quote, or a broken line) takes the
    regular expression.
    """
    piece = [F.get(parts, i) for i in range(19)]
    fast = piece[0] == ""
    for i in (2, 4, 6, 8, 10, 14):
        fast = fast & (piece[i] == " ")
    for i in (9, 11):
        fast = fast & piece[i].rlike(r"^\d+$")
    for i in _BARE_PIECES:
        fast = fast & piece[i].rlike(r"^ [^ ]* $")
    fast = fast & (piece[18] == "")
    ok = F.when(F.size(parts) == 19, fast).otherwise(line.rlike(ACCESS_LOG_PATTERN))
    return F.coalesce(ok, F.lit(False))


def access_log_fields(line: Column, parts: Column) -> list[Column]:
    """The eleven raw fields of a matching line, as substrings of its pieces."""
    by_split = F.size(parts) == 19
    fields = []
    for n, i in enumerate(_PIECE_OF_FIELD):
        p = F.get(parts, i)
        quick = F.substring(p, 2, F.length(p) - 2) if i in _BARE_PIECES else p
        fields.append(F.when(by_split, quick).otherwise(access_log_field(line, n + 1)).alias(ACCESS_LOG_FIELDS[n]))
    return fields


def log_time(col: str | Column) -> Column:
    """Wall-clock time of the first 20 characters read as dd/MMM/yyyy:HH:mm:ss.

    The month is an English abbreviation in any case; the zone that may follow
    is ignored.  Unreadable text or an impossible date gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 20)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.substring(head, 4, 3)))

    def part(pos: int, length: int) -> Column:
        return F.substring(head, pos, length).try_cast("int")

    ts = F.try_make_timestamp_ntz(
        years=part(8, 4), months=month_no.cast("int"), days=part(1, 2), hours=part(13, 2), mins=part(16, 2),
        secs=part(19, 2).cast("decimal(16,6)"),
    )
    return F.when(head.rlike(LOG_TIME_PATTERN) & (month_no > 0), ts)
