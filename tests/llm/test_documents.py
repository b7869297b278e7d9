"""Document operators against plain re-computations on small rows; all texts are made up for the tests."""

import random

import pytest
import xxhash

from quarry.llm import decontamination, licenses, line_dedup, simhash, toxicity
from quarry.llm.components import connected_components

DOC = "doc_id long, text string, source string, fp string"
RNG = random.Random(7)
VOCABULARY = ["".join(RNG.choice("abcdefghiklmnoprstu") for _ in range(RNG.randint(3, 8))) for _ in range(2000)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links: set[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_match_label_spreading(spark):
    links = {(RNG.randrange(120), RNG.randrange(120)) for _ in range(90)} | {(200 + i, 201 + i) for i in range(40)}
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(list(links), "a long, b long")).collect()}
    linked = {(a, b) for a, b in links if a != b}
    assert found == groups(linked, sorted({n for link in linked for n in link}))


def test_near_duplicates_match_all_pairs(spark):
    long = prose(3000)
    base = long.split(" ")
    texts = [None, "", " \t\n", "a", "A", "a b", "a b c", "É b c", "x y z\x1cq", long, long.upper(), long, *(prose(60) for _ in range(20))]
    for i in range(30):  # slightly changed copies of the long text
        copy = list(base)
        copy[RNG.randrange(3000)] = f"changed{i}"
        texts.append(" ".join(copy))
    rows = [(i, t, "s", "x") for i, t in enumerate(texts)] + [(3, "a", "s", "x")]
    prints = [plain_fingerprint(t) for t in texts]
    links = {(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2}
    want = groups(links, list(range(len(texts))))
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOC)).collect()
    assert len(found) == len(rows)
    assert all(r.component_id == want[r.doc_id] and r.fingerprint == f"{prints[r.doc_id]:016x}" for r in found)
    kept = simhash.drop_near_duplicates(spark.createDataFrame([*rows, (None, "no id", "s", "x"), (None, "nor here", "s", "x")], DOC))
    assert kept.columns == ["doc_id", "text", "source", "fp"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*set(want.values()), None, None], key=str)


def test_boilerplate_lines(spark):
    banner = prose(60)
    rows = [(i, f"{prose(12)}\n{banner}\n{prose(9)}\nOn.", f"site{i}", "x") for i in range(8)]
    copied = "\n".join(prose(12) for _ in range(5))
    rows += [(20 + i, copied, f"site{i}", "x") for i in range(9)]  # copies of one document are not boilerplate
    rare = prose(20)
    rows += [(40 + i, f"{prose(12)}\n{rare}", f"site{i % 4}", "x") for i in range(12)]  # on four sites only
    rows += [(60, None, None, None), (61, "", "site1", "x"), (62, f"{banner}\n{banner}", None, "x"), (1, rows[1][1], "site1", "x")]
    cleaned = line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOC), count_col="cut").collect()
    assert len(cleaned) == len(rows)
    texts = {r.doc_id: (r.text, r.cut) for r in cleaned}
    for i, text, *_ in rows:
        if 0 < i < 8:
            assert texts[i] == ("\n".join(line for line in text.split("\n") if line != banner), 1)
        elif i != 62:
            assert texts[i] == (text, 0)
    assert texts[62] == ("", 2)


def test_boilerplate_beside_copies_and_other_boilerplate(spark):
    header, footer, thrice = prose(10), prose(11), prose(12)
    copied = f"{header}\n{prose(12)}\n{prose(12)}"
    rows = [(i, f"{header}\n{prose(12)}\n{footer}", f"site{i}", "x") for i in range(6)]
    rows += [(100 + i, copied, f"site{i % 9}", "x") for i in range(60)]  # far more copies than other documents
    rows += [(200 + i, "\n".join([thrice, prose(9)] * 3), f"site{i}", "x") for i in range(6)]
    cleaned = line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOC), count_col="cut").collect()
    texts = {r.doc_id: r.text.split("\n") for r in cleaned}
    for line in (header, footer, thrice):
        assert sum(text.count(line) for text in texts.values()) == 1
    assert all(texts[100 + i] == copied.split("\n")[1:] for i in range(60))


def test_boilerplate_threshold_is_exact(spark):
    lines = {n: prose(10) for n in (4, 5, 119, 120)}
    rows = [(1000 * n + i, f"{line}\n{prose(9)}", f"site{i}", "x") for n, line in lines.items() for i in range(n)]
    docs = spark.createDataFrame(rows, DOC)
    assert sorted(r.copies for r in line_dedup.boilerplate_lines(docs).collect()) == [5, 119, 120]
    assert [r.copies for r in line_dedup.boilerplate_lines(docs, min_sites=120).collect()] == [120]


def test_leaked_items(spark):
    items = [(1, prose(40)), (2, prose(30)), (3, None), (4, "two words"), (5, prose(25)), (2, None)]
    words = items[0][1].split(" ")
    edited = " ".join("changed" if i % 6 == 5 else w for i, w in enumerate(words) if i != 20).upper()
    rows = [(1, f"{prose(50)} {items[0][1]} {prose(50)}"), (2, f"{prose(5000)}, {edited}! {prose(20)}"),
            (3, prose(300)), (4, None), (5, ""), (6, " ".join(words[:8])), (7, f"{items[1][1]}\n{items[4][1]}")]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], DOC)
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs, tests).collect()}
    assert set(found) == {(1, 1), (2, 1), (7, 2), (7, 5)}
    assert (found[1, 1].score, found[1, 1].first_word, found[1, 1].end_word) == (1.0, 50, 90)
    assert 0.5 < found[2, 1].score < 1 and 4990 < found[2, 1].first_word < 5010
    kept = decontamination.drop_contaminated(docs, tests)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6] and kept.columns == docs.columns
    assert decontamination.drop_contaminated(docs, tests.limit(0)).count() == len(rows)


def test_long_excerpts_of_test_items(spark):
    words = prose(500).split(" ")
    rows = [(1, f"{prose(50)} {' '.join(words[100:300])} {prose(50)}", "s", "x"), (2, " ".join(words[-30:]), "s", "x"),
            (3, " ".join(words[:20]), "s", "x")]
    tests = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontamination.contaminated(spark.createDataFrame(rows, DOC), tests).collect()}
    assert set(found) == {1, 2} and 0.39 < found[1] < 0.42


def test_common_phrases_are_no_short_test_items(spark):
    # A question and texts made up for the test.
    tests = spark.createDataFrame([(1, "What is the capital of France in Europe?")], "item_id long, text string")
    texts = ["He asked what is the capital of a firm.", "Quiz: what is the capital of France in Europe? Paris.", "What is the capital of France, in Western Europe?"]
    found = decontamination.contaminated(spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOC), tests)
    assert {r.doc_id for r in found.collect()} == {1, 2}
    assert [decontamination.needed_score(n, 0.5) for n in (4, 8, 10, 16, 60, 300)] == [0.9, 0.9, 0.8, 0.5, 0.5, 0.1]


def test_license_notices(spark):
    rows = [(1, "Some text.\nReleased under the  MIT license"), (2, None), (3, "released the MIT"), (4, prose(200)), (5, ""),
            (6, licenses.TEMPLATES["MIT"].replace("including without limitation", "without limit") + " All rights reserved.")]
    found = licenses.license_notices(spark.createDataFrame([(i, t, "s", "x") for i, t in rows], DOC)).collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "MIT reference"), (6, "MIT"), (6, "All rights reserved")]
    assert (found[0].coverage, found[0].first_word, found[0].end_word) == (1.0, 2, 7)
    assert 0.9 < found[1].coverage < 1


def test_license_variants():
    gnu = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    notices = {
        "LGPL": gnu.format("library", "Lesser General Public License"), "AGPL": gnu.format("program", "Affero General Public License"),
        "GPL": gnu.format("program", "General Public License"),
        "GPL-2.0": gnu.format("program", "General Public License") + "; either version 2 of the License, or (at your option) any later version.",
        "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.", "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    }
    index = licenses.LicenseIndex(licenses.TEMPLATES)
    for name, text in notices.items():
        assert [found[0] for found in index.scan(f"Some words before. {text} Some words after.", licenses.MIN_COVERAGE)] == [name], text


def test_near_duplicates_under_a_repeated_id(spark):
    one, other = prose(80), prose(80)
    rows = [(1, one, "s", "x"), (5, one, "s", "x"), (5, other, "s", "x"), (5, other, "s", "y"), (6, other.upper(), "s", "x")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOC)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, one), (5, other)]


def test_toxicity_on_held_out_labels(spark, sf001):
    root = f"{sf001.removesuffix('sf0.01')}sf0.1"
    scores = toxicity.run_toxicity(spark, root)
    checked = scores.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    right = checked["predicted"] == checked["toxic"]
    assert right.mean() > 0.97 and right[checked["toxic"] == 1].mean() > 0.9
    assert scores.where("score is null or score < 0 or score > 1").count() == 0


def test_toxicity_clauses():
    grammar = toxicity.Grammar({"zorp": 1.0})
    plain = grammar.score("They walked home.")
    said = grammar.score('He said you are a zorpling.')
    assert plain < said < grammar.score("You are a zorpling.") and grammar.score("You are not a zorpling.") < grammar.score("You zorp!")


def test_clause_patterns_match_plain_rules():
    index = toxicity.SYMBOLS.index
    for _ in range(3000):
        clause = [RNG.choice(["other", "other", "abusive", "violent", "target", "negation", "report"]) for _ in range(RNG.randrange(12))]
        want = []
        for i, symbol in enumerate(clause):
            kind = {"abusive": "abuse", "violent": "threat"}.get(symbol)
            if kind and "report" in clause[:i]:
                kind += "_reported"
            elif kind and "negation" in clause[max(0, i - 3):i]:
                kind += "_negated"
            elif kind and "target" in clause[max(0, i - 4):i + 5]:
                kind += "_at_target"
            want.append(kind or symbol)
        assert [toxicity.SYMBOLS[s] for s in toxicity.clause_patterns([index(s) for s in clause])] == want


@pytest.mark.parametrize("rule,clause,want", [
    (toxicity.INSULT, "abusive violent other", "abuse violent other"),
    (toxicity.THREAT, "abusive violent other", "abusive threat other"),
    (toxicity.TARGETED, "abuse target other threat other other abuse", "abuse target other threat_at_target other other abuse"),
    (toxicity.NEGATED, "abuse negation other abuse_at_target threat abuse", "abuse negation other abuse_negated threat_negated abuse"),
    (toxicity.REPORTED, "abuse report other other other abuse threat_negated", "abuse report other other other abuse_reported threat_reported"),
])
def test_each_transducer(rule, clause, want):
    assert [toxicity.SYMBOLS[s] for s in rule.run(map(toxicity.SYMBOLS.index, clause.split()))] == want.split()


def test_composed_transducers_equal_a_chain():
    chain = (toxicity.INSULT, toxicity.THREAT, toxicity.TARGETED, toxicity.NEGATED, toxicity.REPORTED)
    composed = chain[0]
    for rule in chain[1:]:
        composed = composed.then(rule)
    for _ in range(500):
        symbols = [RNG.randrange(len(toxicity.SYMBOLS)) for _ in range(30)]
        want = symbols
        for rule in chain:
            want = list(rule.run(want))
        assert list(composed.run(symbols)) == want


@pytest.mark.parametrize("labels", [[], [(1, 1), (None, 1), (2, None)]])
def test_toxicity_without_useful_labels(spark, labels):
    docs = spark.createDataFrame([(1, "some text", "s", "x"), (None, None, "s", "x"), (3, "", None, "x")], DOC)
    scored = toxicity.score_documents(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(scored) == 3 and all(r.predicted == 0 for r in scored)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOC)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (simhash.near_duplicates(none), simhash.drop_near_duplicates(none), line_dedup.remove_boilerplate(none),
                   decontamination.contaminated(none, items), licenses.license_notices(none), toxicity.score_documents(none, labels)):
        assert result.count() == 0
