"""Database slow-query log: top statement shapes by count, time, lock time or rows; statements that ran at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.sql_shapes import statement_shape
from quarry.operators.intervals import overlapping_pairs
from quarry.sources.tables import read_table

# Sort keys a digest can rank by.
ORDERS = {"count": "count", "time": "total_time", "lock": "total_lock", "rows": "total_rows_sent"}


def slow_query_digest(slow: DataFrame, threshold: float = 3.0, by: str = "count", n: int = 10) -> DataFrame:
    """The ``n`` top statement shapes of statements slower than ``threshold`` seconds.

    Shapes are aggregated with partial aggregation (a shape repeated millions
    of times ships one partial row per task); the ranking is a top-n over the
    shape table, ties broken by shape.
    """
    rows = slow.where((F.col("query_time") >= threshold) & F.col("sql_text").isNotNull())
    shapes = rows.groupBy(statement_shape("sql_text").alias("shape")).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("query_time").alias("total_time"),
        F.avg("query_time").alias("avg_time"),
        F.sum("lock_time").alias("total_lock"),
        F.sum("rows_sent").cast("bigint").alias("total_rows_sent"),
    )
    key = ORDERS[by]
    top = shapes.orderBy(F.col(key).desc(), F.col("shape").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(key).desc(), F.col("shape").asc())))
    return ranked.select(F.col("rank").cast("int"), "shape", "count", "total_time", "avg_time", "total_lock",
                         "total_rows_sent")


def slow_query_overlaps(slow: DataFrame, bin_seconds: int = 10) -> DataFrame:
    """Pairs of statements of one database that ran at the same time, and for how many seconds.

    A statement runs from its start for its query time, in whole microseconds.  Repeated rows are runs of their own.
    """
    micros = F.round(F.col("query_time") * 1_000_000).try_cast("bigint")
    start = F.unix_micros(F.col("start_time").cast("timestamp"))
    runs = slow.where("db <> '' and query_time > 0").select("db", start.alias("start"), (start + micros).alias("end"), F.col("sql_text").alias("sql"))
    pairs = overlapping_pairs(runs, "db", "start", "end", "sql", bin_seconds * 1_000_000)

    def moment(col: str) -> F.Column:
        return F.timestamp_micros(col).cast("timestamp_ntz").alias(col)

    return pairs.select("db", moment("first_start"), "first_sql", moment("second_start"), "second_sql", (F.col("shared") / 1_000_000).alias("seconds"))


def run_slow_query_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return slow_query_overlaps(read_table(spark, root, "slow_log"))


def run_slow_query_digest(spark: SparkSession, root: str) -> DataFrame:
    return slow_query_digest(read_table(spark, root, "slow_log"))


SLOW_QUERY_DIGEST_SQL = r"""
WITH s AS (
  SELECT trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(sql_text,
           '''[^'']*''|"[^"]*"', '''S''', 'g'), '\b\d+(\.\d+)?\b', 'N', 'g'), '\(\s*N(\s*,\s*N)*\s*\)', '(N)', 'g'),
           '\s+', ' ', 'g')) AS shape, query_time, lock_time, rows_sent
  FROM slow_log WHERE query_time >= 3.0 AND sql_text IS NOT NULL),
g AS (SELECT shape, count(*) AS count, sum(query_time) AS total_time, avg(query_time) AS avg_time,
             sum(lock_time) AS total_lock, CAST(sum(rows_sent) AS BIGINT) AS total_rows_sent FROM s GROUP BY shape)
SELECT CAST(row_number() OVER (ORDER BY count DESC, shape ASC) AS INTEGER) AS rank, *
FROM g ORDER BY count DESC, shape ASC LIMIT 10
"""

SLOW_QUERY_OVERLAPS_SQL = """
WITH r AS (SELECT db, start_time AS s, start_time + to_microseconds(CAST(round(query_time * 1000000) AS BIGINT)) AS e, sql_text AS q,
                  row_number() OVER (ORDER BY start_time, sql_text) AS n
           FROM slow_log WHERE db <> '' AND query_time > 0 AND isfinite(query_time))
SELECT a.db, a.s AS first_start, a.q AS first_sql, b.s AS second_start, b.q AS second_sql,
       date_diff('microsecond', b.s, least(a.e, b.e)) / 1000000 AS seconds
FROM r a JOIN r b ON a.db = b.db AND a.n < b.n AND b.s < a.e AND b.e > b.s
"""
