"""Slow-query digest against SQL, and the masking rules on made-up statements."""

import pytest

from oracle import data_dir, assert_same
from quarry.functions.sql_shapes import statement_shape
from quarry.plans import slowlog


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_digest_matches_sql(spark, scale):
    root = data_dir(scale)
    assert_same(slowlog.run_slow_query_digest(spark, root), root, slowlog.SLOW_QUERY_DIGEST_SQL)


def test_shapes(spark):
    df = spark.createDataFrame(
        [("SELECT *  FROM t WHERE a = 12 AND b = 'x 1'",), ("select id from t where id in (1, 2,3)",),
         ("INSERT INTO a (x, y) VALUES ('q', 5)",), ("select sleep(3)",), ("SELECT t2.c FROM t2",)], "s string")
    got = [r[0] for r in df.select(statement_shape("s")).collect()]
    assert got == ["SELECT * FROM t WHERE a = N AND b = 'S'", "select id from t where id in (N)",
                   "INSERT INTO a (x, y) VALUES ('S', N)", "select sleep(N)", "SELECT t2.c FROM t2"]
