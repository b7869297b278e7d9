"""Conversation operators against plain re-computations on small rows; all turns are made up for the tests."""

import hashlib
import itertools
import random

import pytest

from quarry.llm import chat_repair, prefix_trie
from quarry.llm.streamed import text_digests

TURNS = "conv_id long, turn long, role string, text string, depth string, digest string"
EMPTY_HASH = hashlib.sha256(b"").hexdigest()


def turn_rows(sequences: dict[int, list[tuple]]) -> list[tuple]:
    return [(c, i, role, text, "x", "y") for c, turns in sequences.items() for i, (role, text) in enumerate(turns)]


def plain_trie(sequences: dict[int, list[tuple]]) -> set[tuple]:
    """Nodes by listing every beginning of every conversation."""
    paths = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in sequences.items()}
    nodes = {path[:d] for path in paths.values() for d in range(len(path) + 1)}
    members = {node: sorted(c for c, path in paths.items() if path[: len(node)] == node) for node in nodes}
    rows = set()
    for node in nodes:
        below = [n for n in nodes if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) > len(n) and m[: len(n)] == n for m in below)]
        ends = ",".join(str(c) for c in members[node] if paths[c] == node)
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                  sum(len(n) == len(node) + 1 for n in below), len(leaves),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("turns_per_shard", [500_000, 20, 3])
def test_trie_matches_listing_all_beginnings(spark, monkeypatch, turns_per_shard):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SHARD", turns_per_shard)
    monkeypatch.setattr(prefix_trie, "IDS_PER_TEXT", 7)
    rng = random.Random(3)
    words = [("user", "hi"), ("user", "né 🙂"), ("assistant", "hello there"), (None, None), ("", ""), ("userh", "i")]
    sequences = {c: [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 5]))] for c in range(40)}
    sequences |= {c: sequences[3] for c in range(100, 130)} | {200: [words[0]] * 60, 201: [words[0]] * 61, 202: [("user", "long " * 20_000)]}
    df = spark.createDataFrame([*turn_rows(sequences), (None, 1, "user", "no conversation", "x", "y")], TURNS)
    found = prefix_trie.prefix_trie(df, spark.createDataFrame([(300,), (3,), (None,)], "conv_id long")).collect()
    assert len({tuple(row) for row in found}) == len(found)
    assert {tuple(row) for row in found} == plain_trie(sequences | {300: []})


def test_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_medians_come_first():
    assert list(prefix_trie.medians_first(7)) == [3, 1, 0, 2, 5, 4, 6]


def all_repairs(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest audit by trying every mix of edits with up to two insertions in a row."""
    best = None
    choices = [(("D", "", 3),) if fault in ("blank", "duplicate") else
               (("D", "", 3), ("K", role, fault == "truncated"), *(("R", new, 2 + (fault == "truncated")) for new in "ua"))
               for role, fault in turns]
    gaps = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    for edits in itertools.product(*choices):
        for inserted in itertools.product(gaps, repeat=len(turns) + 1):
            audit, roles, cost = "", "", 0
            for gap, edit in itertools.zip_longest(inserted, edits):
                audit, roles, cost = audit + "I" * len(gap), roles + "".join(gap), cost + 2 * len(gap)
                if edit:
                    audit, roles, cost = audit + edit[0], roles + edit[1], cost + edit[2]
            speakers = roles.removeprefix("s")
            if speakers == "ua" * (len(speakers) // 2) and (speakers or not roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_cheapest_edits_match_all_repairs():
    kinds = [(role, fault) for role in ("s", "u", "a", "x") for fault in ("", "truncated")] + [("u", "blank")]
    rng = random.Random(5)
    cases = [*([k] for k in kinds), *map(list, itertools.product(kinds, repeat=2)), *([rng.choice(kinds) for _ in range(3)] for _ in range(60))]
    for turns in cases:
        assert chat_repair.cheapest_edits(turns) == all_repairs(turns), turns
    assert chat_repair.cheapest_edits([]) == (0, "")
    assert chat_repair.cheapest_edits([("u", ""), ("a", "")] * 3000) == (0, "K" * 6000)


def test_report_and_repair(spark):
    sequences = {
        1: [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")],
        2: [("user", "Hi!"), ("user", "Hi!"), ("assistant", "and then \n")],
        3: [(None, None), ("assistant", "\x1c!")],
        4: [("assistant", "Long. " * 50_000)],
    }
    rows = turn_rows(sequences) + [(5, None, "user", "One.", "x", "y"), (5, 3, "assistant", "Two.", "x", "y"), (5, 7, "user", " ", "x", "y")]
    df = spark.createDataFrame(rows, TURNS)
    report = chat_repair.structure_report(df)
    assert {tuple(row) for row in report.collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 0, 0, 1, 1, 1, 4, "KDK"), (3, 0, 1, 0, 0, 1, 5, "DIK"),
        (4, 0, 0, 0, 0, 0, 2, "IK"), (5, 3, 1, 0, 0, 0, 3, "KKD")}
    repaired = chat_repair.repair(df, report)
    lines = {(r.conv_id, r.position): (r.role, r.text) for r in repaired.collect()}
    assert lines == {
        (1, 0): ("system", "Be kind."), (1, 1): ("user", "Hi!"), (1, 2): ("assistant", "Hello."),
        (2, 0): ("user", "Hi!"), (2, 1): ("assistant", "and then \n"), (3, 0): ("user", ""), (3, 1): ("assistant", "\x1c!"),
        (4, 0): ("user", ""), (4, 1): ("assistant", "Long. " * 50_000), (5, 0): ("user", "One."), (5, 1): ("assistant", "Two.")}
    digests = {r.conv_id: r.sha256 for r in text_digests(repaired, "conv_id", "position", "text", "\n").collect()}
    assert digests[5] == hashlib.sha256(b"One.\nTwo.").hexdigest() and digests[4] == hashlib.sha256(("\n" + "Long. " * 50_000).encode()).hexdigest()
    nothing = spark.createDataFrame([], TURNS)
    assert chat_repair.structure_report(nothing).collect() == chat_repair.repair(nothing, report.limit(0)).collect() == []
