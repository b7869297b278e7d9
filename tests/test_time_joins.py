"""As-of and interval joins against plain loops over small rows built for the test."""

import datetime as dt
import random
from collections import Counter

import pytest

from quarry.operators.asof import latest_before
from quarry.operators.intervals import overlapping_pairs

START = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("same_time", [False, True])
def test_latest_before_matches_a_search(spark, same_time):
    rng = random.Random(4)
    keys = ["crawler"] * 8 + ["a", "b", "é", None]

    def moment():  # within days of each other, often equal, on and around the borders of hours
        return START + dt.timedelta(hours=rng.choice([0, 1, 2, 30, 31, 100]), seconds=rng.choice([0, 1, 1800, 3599]))

    events = [(i, rng.choice(keys), rng.choice([moment(), moment(), moment(), None])) for i in range(300)]
    facts = {(rng.choice(keys), moment()): rng.choice([None, "", "x", "y"]) for _ in range(60)}
    found = latest_before(
        spark.createDataFrame(events, "n int, who string, at timestamp_ntz"),
        spark.createDataFrame([(v, k, t) for (k, t), v in facts.items()], "value string, who string, at timestamp_ntz"),
        "who", "at", "known", same_time=same_time)
    assert found.columns == ["n", "who", "at", "known"]
    rows = found.collect()
    assert sorted(r.n for r in rows) == list(range(300))
    for row in rows:
        earlier = [t for k, t in facts if row.who is not None and row.at is not None and k == row.who and (t < row.at or same_time and t == row.at)]
        if earlier:
            assert row.known.at == max(earlier) and row.known.value == facts[row.who, max(earlier)]
        else:
            assert row.known is None


def test_latest_before_without_facts(spark):
    events = spark.createDataFrame([(1, "a", START)], "n int, who string, at timestamp_ntz")
    facts = spark.createDataFrame([], "who string, at timestamp_ntz")
    assert [tuple(r) for r in latest_before(events, facts, "who", "at").collect()] == [(1, "a", START, None)]
    assert latest_before(events.limit(0), events, "who", "at").collect() == []


def test_overlapping_pairs_match_all_pairs(spark):
    rng = random.Random(9)
    spans = []
    for _ in range(250):
        start = rng.randint(-50, 400)
        spans.append((rng.choice(["hot", "hot", "cold", None]), start, start + rng.choice([-1, 0, 1, 5, 30, 30, 200]), rng.choice(["p", "q", None])))
    spans += [spans[3]] * 3 + [("hot", 10, 20, "same")] * 4
    found = overlapping_pairs(spark.createDataFrame(spans, "db string, start long, end long, sql string"), "db", "start", "end", "sql", 16)
    whole = sorted((s for s in spans if s[0] and s[2] > s[1]), key=lambda s: (s[1], s[3] is not None, s[3] or "", s[2]))
    expected = Counter((a[0], a[1], a[3], b[1], b[3], min(a[2], b[2]) - b[1])
                       for i, a in enumerate(whole) for b in whole[i + 1:] if a[0] == b[0] and b[1] < a[2])
    assert Counter(tuple(r) for r in found.collect()) == expected
