"""Reusable DataFrame operators: joins, cell-log replay, hierarchy walks,
dense ids, graph helpers, keyed snapshot diffs and mergeable user aggregates."""
