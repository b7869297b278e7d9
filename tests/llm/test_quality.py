"""Quality rules against plain counts and labels of held-out documents; all texts are made up for the tests."""

import random
import sys

import numpy as np

from quarry.llm import quality

DOC = "doc_id long, text string, statistics string, n_words string"
LABEL = "doc_id long, quality int"


def plain_counts(text: str | None) -> tuple:
    """Counts by comparing every window and line with every other."""
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    repeated = set()
    for i in range(len(words) - 2):
        if any(words[i:i + 3] == words[j:j + 3] for j in range(len(words) - 2) if j != i):
            repeated |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_rules_match_plain_counts_and_held_out_labels(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    rows, labels = [], []
    for i in range(300):
        bad = i % 7 == 0
        text = " ".join(rng.choice(words) + (rng.choice(["$$$", "", "#"]) if bad else "") for _ in range(rng.randint(60, 200)))
        rows.append((i, text, "x", "y"))
        if i % 2:
            labels.append((i, int(not bad)))
    odd = [None, "", " \n\t\n", "a b a b a b", "x\nx\nx\x1cy\nx", "one two three one two three one", "say it\n" * 40, "🙂 é " * 60, " ".join(words) * 300]
    rows += [(1000 + i, text, "x", "y") for i, text in enumerate(odd)] + [(1003, "a b a b a b", "x", "y"), (None, "no id", "x", "y")]
    docs = spark.createDataFrame(rows, DOC)
    found = quality.judge_documents(docs, spark.createDataFrame([*labels, (5, None), (None, 1), (99999, 0)], LABEL)).collect()
    assert len(found) == len(rows)
    texts = {i: text for i, text, *_ in rows}
    for row in found:
        counts = tuple(row[c] for c in quality.COUNTS)
        if row.doc_id != 1008:
            assert counts == plain_counts(texts[row.doc_id])
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and row.statistics == "x"
        if row.doc_id is not None and row.doc_id < 300:
            assert row.kept == (row.doc_id % 7 != 0)
    without = quality.judge_documents(docs, spark.createDataFrame([], LABEL)).collect()
    assert all(row.kept != row.base_failed and row.unusual is None for row in without)
    assert quality.judge_documents(docs.limit(0), spark.createDataFrame(labels, LABEL)).collect() == []


def test_words_end_at_ascii_white_space_only():
    assert set(quality.INNER_SPACES) == {c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()} - set(" \t\n\x0b\x0c\r")
    for space in (*quality.INNER_SPACES, *" \t\n\x0b\x0c\r", "\u200b", "\ufeff", ""):
        for text in (f"a{space}b c", f"{space}a\r\n b{space}", space, space * 3):
            assert quality.split_words(text) == quality.WORD.findall(text)


def test_isolated_values_have_short_paths():
    values = np.concatenate([np.random.default_rng(1).normal(0, 1, 2000), [50.0]])
    scores = quality.IsolationForest(values, seed=2).score(np.array([0.0, 3.0, 50.0]))
    assert scores[0] < scores[1] < scores[2]
    alone = quality.IsolationForest(np.array([1.0])).score(np.array([1.0, 9.0]))
    assert alone[0] == alone[1]  # one row tells nothing about others


def test_every_value_comes_into_a_tree(monkeypatch):
    seen = set()
    grow = quality.IsolationForest._grow
    monkeypatch.setattr(quality.IsolationForest, "_grow", lambda self, values, *rest: seen.update(values.tolist()) or grow(self, values, *rest))
    quality.IsolationForest(np.arange(20_000.0))
    assert len(seen) == 20_000


def test_all_labels_set_the_limits(spark, monkeypatch):
    # Made-up documents; the few bad ones are spread over several groups of documents.
    monkeypatch.setattr(quality, "GROUP_ROWS", 200)
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    rows = [(i, " ".join(rng.choice(words) + "$" * (i % 50 == 0) for _ in range(80)), "x", "y") for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 50 != 0)) for i in range(1000)], LABEL)
    found = quality.judge_documents(spark.createDataFrame(rows, DOC), labels).where("NOT base_failed").collect()
    assert len(found) > 500 and all(row.kept == (row.doc_id % 50 != 0) for row in found)


def test_every_text_is_measured_once(spark, monkeypatch):
    calls, measure = spark.sparkContext.accumulator(0), quality.rule_statistics
    monkeypatch.setattr(quality, "rule_statistics", lambda text: calls.add(1) or measure(text))
    # Made-up documents, with a missing text, a missing id and a repeated one.
    rows = [(i, " ".join(f"w{(i * k) % 97}" for k in range(80)), "x", "y") for i in range(1, 41)] + [(1, None, "x", "y"), (None, "no id", "x", "y")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 41)], LABEL)
    docs = spark.createDataFrame(rows, DOC)
    found = {tuple(row) for row in quality.judge_documents(docs, labels).drop("text").collect()}
    assert calls.value == len(rows)
    short = quality.judge_documents(docs, labels, without=("text",))
    assert "text" not in short.columns and {tuple(row) for row in short.collect()} == found
