"""Finite-state transducers over a small set of symbols, and their composition.

A transducer reads symbols one by one and writes one symbol for each.  Two of
them compose into one whose states are pairs of theirs, so a chain of rewriting
rules costs a single table lookup per symbol.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Transducer:
    """``steps[state][symbol]`` is the next state and the symbol written; it starts in state 0."""

    steps: list[list[tuple[int, int]]]

    def run(self, symbols: Iterable[int]) -> Iterator[int]:
        state = 0
        for symbol in symbols:
            state, written = self.steps[state][symbol]
            yield written

    def then(self, other: Transducer) -> Transducer:
        """One transducer that writes what ``other`` makes of this one's output."""
        pairs = [(0, 0)]  # grows while new pairs of states are reached
        steps = []
        for mine, theirs in pairs:
            row = []
            for to, symbol in self.steps[mine]:
                other_to, written = other.steps[theirs][symbol]
                if (to, other_to) not in pairs:
                    pairs.append((to, other_to))
                row.append((pairs.index((to, other_to)), written))
            steps.append(row)
        return Transducer(steps)


def rewriting(symbols: list[str], rules: dict[str, str]) -> Transducer:
    """Writes ``rules[symbol]`` for the symbols named there and any other symbol unchanged."""
    return Transducer([[(0, symbols.index(rules.get(s, s))) for s in symbols]])


def rewriting_after(symbols: list[str], trigger: str, reach: int | None, rules: dict[str, str]) -> Transducer:
    """Applies ``rules`` to at most ``reach`` symbols after each ``trigger``, or to all that follow if it is None.

    The state is the number of symbols that are still within reach.
    """
    full = 1 if reach is None else reach
    changed = rewriting(symbols, rules).steps[0]
    steps = []
    for left in range(full + 1):
        after = left if reach is None else max(left - 1, 0)
        steps.append([(full, i) if s == trigger else (after, changed[i][1] if left else i) for i, s in enumerate(symbols)])
    return Transducer(steps)
