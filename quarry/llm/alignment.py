"""Local and banded alignment of word sequences given as number arrays."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def local_alignment(query: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman score of the best local alignment, with the span of ``text`` it covers.

    One matched word scores 2, a changed, missing or added word costs 1.  Rows
    are computed at once: gaps along a row are a running maximum.  Without any
    match the score is 0 and the span empty.
    """
    n = len(text)
    slope = np.arange(n + 1) * -GAP
    row = np.zeros(n + 1, dtype=np.int64)
    start = np.arange(n + 1)
    best = (0, 0, 0)
    for word in query:
        step = np.where(text == word, MATCH, MISMATCH)
        diagonal = np.concatenate(([0], row[:-1] + step))
        above = row + GAP
        new = np.maximum(diagonal, above)
        new_start = np.where(diagonal >= above, np.concatenate(([0], start[:-1])), start)
        empty = new <= 0
        new[empty] = 0
        new_start = np.where(empty, np.arange(n + 1), new_start)
        raised = new + slope
        leader = np.maximum.accumulate(raised)
        ahead = leader - slope
        source = np.maximum.accumulate(np.where(raised == leader, np.arange(n + 1), 0))
        new_start = np.where(ahead > new, new_start[source], new_start)
        row, start = np.maximum(ahead, 0), new_start
        top = int(row.argmax())
        if row[top] > best[0]:
            best = int(row[top]), int(start[top]), top
    return best
