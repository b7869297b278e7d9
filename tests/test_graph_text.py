"""Staff graph and word-count jobs against SQL, plus the small graph of built rows."""

import pytest

from oracle import data_dir, assert_same
from quarry.operators import graph as G
from quarry.plans import messages, staff_graph

CASES = [
    (staff_graph.run_graph_build, staff_graph.GRAPH_BUILD_SQL),
    (staff_graph.run_graph_degrees, staff_graph.GRAPH_DEGREES_SQL),
    (staff_graph.run_graph_triplets, staff_graph.GRAPH_TRIPLETS_SQL),
    (staff_graph.run_graph_pair_counts, staff_graph.GRAPH_PAIR_COUNTS_SQL),
    (staff_graph.run_graph_summary, staff_graph.GRAPH_SUMMARY_SQL),
    (messages.run_word_count, messages.WORD_COUNT_SQL),
    (staff_graph.run_staff_contact_network, staff_graph.STAFF_CONTACT_NETWORK_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, fn, sql, scale):
    root = data_dir(scale)
    assert_same(fn(spark, root), root, sql)


def test_degrees_of_a_star(spark):
    # Person 1 writes to 11, 12 and 13; only 13 answers, and writes to themself.
    edges = spark.createDataFrame([(1, 11, "x"), (1, 12, "x"), (1, 13, "x"), (13, 1, "x"), (13, 13, "x")], "src bigint, dst bigint, relation string")
    got = {r.id: (r.in_degree, r.out_degree, r.degree) for r in G.degrees(edges).collect()}
    assert got == {1: (1, 3, 4), 11: (1, 0, 1), 12: (1, 0, 1), 13: (2, 2, 4)}


def test_tokens_keep_case_and_drop_empties(spark):
    from quarry.functions.text import tokens

    df = spark.createDataFrame([("Free  free ",), (None,), ("",)], "v string")
    assert [r[0] for r in df.select(tokens("v")).collect()] == [["Free", "free"], [], []]
