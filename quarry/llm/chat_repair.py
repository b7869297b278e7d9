"""Repairing the order of speakers in conversations by the cheapest edits.

A sound conversation has at most one system turn, at its start, then user and
assistant in turn, and ends with the assistant.  Every turn is kept, given
another role or deleted, and empty turns may be inserted.  The cheapest way is
found by a dynamic programme from the last turn to the first.

One integer stands for everything that is left to decide.  Its high digits are
the cost; below them every edit's letter is an octal digit, and zeros fill up
the end.  So the least integer has the lowest cost and, among equals, the
first audit in the alphabet, and the audit is read off its digits.

For this, a turn is reduced to a letter, a fault and a digest; the texts are
only streamed past their edits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.streamed import fold_in_order

# Edits as octal digits, in the alphabet's order; 0 stands for no edit.
LETTERS = " DIKR"

# Cost of an edit; a truncated turn that stays adds 1.
COST = {"D": 3, "I": 2, "K": 0, "R": 2}

# Initials of the roles that may follow, by the initial of the last turn; "" is the start.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}

ROLES = {"u": "user", "a": "assistant"}

SPACE = " \t\n\x0b\x0c\r"


def in_front(edit: str, rest: int, digits: int, extra: int = 0) -> int:
    """``rest``, a weight of ``digits`` letters, with an edit put in front of its letters."""
    cost = rest >> 3 * digits
    letters = rest - (cost << 3 * digits)
    return (((cost + COST[edit] + extra) << 3) + LETTERS.index(edit) << 3 * digits) + letters


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The lowest cost of a repair and its audit, one letter for each edit in order.

    A turn is the initial of its role and its fault.  A blank or duplicate turn must be deleted.
    """
    # Weights of what follows the last turn, by the role before it: two letters each.
    digits = 2
    unanswered = in_front("I", 0, 0)
    weights = {"": 0, "a": 0, "u": unanswered << 3, "s": in_front("I", unanswered, 1)}
    for initial, fault in reversed(turns):
        edited = {}
        for last, following in FOLLOWING.items():
            ways = [in_front("D", weights[last], digits)]
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                if initial and initial in following:
                    ways.append(in_front("K", weights[initial], digits, extra))
                ways += [in_front("R", weights[role], digits, extra) for role in following if role in ROLES]
            edited[last] = min(ways)
        digits += 1
        # One insertion before the turn is enough: two in a row can wait for the end or be left out.
        weights = {last: min([edited[last] << 3, *(in_front("I", edited[role], digits) for role in following if role in ROLES)])
                   for last, following in FOLLOWING.items()}
        digits += 1
    cost = weights[""] >> 3 * digits
    letters = f"{weights[''] - (cost << 3 * digits):0{digits}o}".rstrip("0")
    return cost, "".join(LETTERS[int(letter)] for letter in letters)


def _described(turns: DataFrame) -> DataFrame:
    """Turns with a digest of role and text and the fault that the text shows."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return turns.select("conv_id", "turn", role.alias("role"), digest.alias("digest"), fault.alias("fault"), text.alias("text"))


def _report(conv_id: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    numbers, seen, turns = [], set(), []
    for _, turn, role, digest, fault in rows:
        if turn is not None and (not numbers or turn != numbers[-1]):
            numbers.append(turn)
        if fault != "blank" and digest in seen:
            fault = "duplicate"
        seen.add(digest)
        faults[fault] += 1
        turns.append((role[:1], fault))
    gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_edits(turns)


def structure_report(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that mend its order of speakers.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns go by
    ``turn``, nulls first, and those of equal number in a fixed order.  A null role or text counts as empty, and a null
    ``conv_id`` is a conversation like any other.

    One row per conversation: ``gaps`` in its turn numbers; turns that are ``blank``, a ``duplicate`` of an earlier
    one, or ``truncated``, each under the first of these; ``illegal`` neighbours by role; ``cost``, and ``audit``
    with a letter for each edit: Delete, Insert, Keep, Rerole.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    rows = _described(conversations).select("conv_id", "turn", "role", "digest", "fault")
    return fold_in_order(rows, "conv_id", ["turn", "role", "digest"], _report, conv_id="long", **dict.fromkeys(counts, "long"), audit="string")


def _edited(conv_id: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    rows = iter(rows)
    *_, audit = next(rows)
    last = ""
    position = 0
    for edit in audit:
        *_, role, _, text = ("", "", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if last == "u" else "u"]
        yield conv_id, position, role, text
        last = role[:1]
        position += 1


def repair(conversations: DataFrame, report: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    ``report`` is the :func:`structure_report` of the same conversations.
    """
    # A conversation's audit travels ahead of its turns.
    turns = _described(conversations).select("conv_id", F.lit(1).alias("part"), "turn", "role", "digest", "text")
    audits = report.select("conv_id", F.lit(0), F.lit(None).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("string"), "audit")
    return fold_in_order(turns.union(audits), "conv_id", ["part", "turn", "role", "digest"], _edited,
                         conv_id="long", position="long", role="string", text="string")
