"""Wide-column store jobs over the person-profile change log.

Every job replays the log with the operators of :mod:`quarry.operators.cells`.
Key filters (a key set, a key range, a time bound) are applied to the raw
events before the replay, so they reach the Parquet scan as pushed filters
and the replay touches only the rows it needs.
"""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cells as C
from quarry.session import work_path
from quarry.sources.tables import SCHEMAS, read_table

LOG = logging.getLogger(__name__)

# Version limits per column family: info keeps 3, stats and tags keep 1.
VERSION_LIMITS = {"info": 3, "stats": 1, "tags": 1}
# Split points of the presplit regions, in byte order.
DEFAULT_SPLITS = ["20260304", "20260307", "20260310", "20260313"]
# Qualifiers of the info family and their relational types.
INFO_COLUMNS = {"name": "string", "sex": "string", "age": "int", "city": "string", "email": "string"}
# Staff fields stored per family when the staff table is loaded as cells.
STAFF_FAMILIES = {"info": ["ename", "job", "hiredate", "mgr", "deptno"], "pay": ["sal", "comm"]}
STAFF_LOAD_TS = 1767225600000
MERGE_T = 1772841600000
DIFF_T1, DIFF_T2 = 1772841600000, 1773446400000
HOT_KEY = "2026030100000001"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_events(read_table(spark, root, "cell_log"))


def cells_get_rows(events: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Live cells of the given row keys, optionally only the given family:qualifier columns."""
    state = C.current_state(events.where(F.col("row_key").isin(*keys)))
    if columns:
        state = state.where(F.concat_ws(":", "family", "qualifier").isin(*columns))
    return state


def default_keys(events: DataFrame) -> list[str]:
    """The five smallest row keys plus the hot key (six values at most)."""
    smallest = [r.row_key for r in events.select("row_key").distinct().orderBy("row_key").limit(5).collect()]
    return sorted(set(smallest + [HOT_KEY]))


def _with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int"))


def _write_buckets(state: DataFrame, buckets: int, points: DataFrame, target: str) -> None:
    """Write a state as ``target/bucket=<n>/upto=<ts>_<seq>``; ``points`` has the last point of each bucket."""
    rows = _with_bucket(state.select(*C.STATE_COLUMNS), buckets).join(F.broadcast(points), "bucket")  # one row per bucket
    rows.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket", "upto").parquet(target)


def _applied_point(spark: SparkSession, table: str, bucket: int) -> tuple[int, int] | None:
    """The last (ts, seq) that a bucket of a state table includes, from the name of its folder."""
    about = spark.sql(f"DESCRIBE FORMATTED {table} PARTITION (bucket = {bucket})")
    location = about.where("col_name = 'Location'").first().data_type
    found = re.search(r"/upto=(-?\d+)_(-?\d+)/*$", location)
    return (int(found[1]), int(found[2])) if found else None


def merge_into_table(spark: SparkSession, table: str, batch: DataFrame, location_root: str) -> DataFrame:
    """Apply a batch of cell events to a stored current-state table, rewriting only the buckets of rows that it touches.

    The name of a bucket's folder holds the last (ts, seq) point applied to it.  Events at or before it were applied
    earlier or come too late: they change nothing, so a batch can be applied again, also after a run that ended half-way.
    They are kept in a new folder ``skipped_<id>`` under ``location_root``, and a warning gives their number.

    New buckets are written to a new folder under ``location_root``; then one statement per bucket moves the table to
    them.  Readers see every row key before or after the merge, never between.
    """
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {table} ('buckets')").first().value)
    batch = _with_bucket(batch, buckets)
    touched = [row.bucket for row in batch.select("bucket").distinct().collect()]
    applied = [(bucket, *point) for bucket in touched if (point := _applied_point(spark, table, bucket))]
    marks = F.broadcast(spark.createDataFrame(applied, "bucket INT, last_ts BIGINT, last_seq BIGINT"))
    old = F.struct("ts", "seq") <= F.struct("last_ts", "last_seq")
    marked = batch.join(marks, "bucket", "left").withColumn("old", F.col("last_ts").isNotNull() & old)

    skipped = f"{location_root}/skipped_{uuid.uuid4().hex[:8]}"
    marked.where("old").select(*C.LOG_COLUMNS).write.parquet(skipped)
    count = spark.read.parquet(skipped).count()
    if count:
        LOG.warning("%d events at or before the last applied point were skipped, see %s", count, skipped)

    new = marked.where("not old").select(*C.LOG_COLUMNS, "bucket")
    tops = new.groupBy("bucket").agg(F.max(F.struct("ts", "seq")).alias("m")).select("bucket", F.concat_ws("_", "m.ts", "m.seq").alias("upto")).collect()
    if tops:
        target = f"{location_root}/merge_{uuid.uuid4().hex[:8]}"
        state = spark.table(table).where(F.col("bucket").isin([row.bucket for row in tops]))
        _write_buckets(C.merge_batch(state, new), buckets, spark.createDataFrame(tops, "bucket INT, upto STRING"), target)
        for bucket, upto in tops:
            spark.sql(f"ALTER TABLE {table} PARTITION (bucket = {bucket}) SET LOCATION '{target}/bucket={bucket}/upto={upto}'")
        spark.catalog.refreshTable(table)
    return spark.table(table).select(*C.STATE_COLUMNS)


def create_state_table(spark: SparkSession, table: str, state: DataFrame, location_root: str, upto, buckets: int = 16) -> DataFrame:
    """Store a current state, with the last point it includes, as a state table of ``buckets`` parts at ``location_root``.

    A merge rewrites whole buckets, so there should be many more of them than a usual batch touches.
    """
    point = f"{upto.ts}_{upto.seq}" if upto is not None else "start"
    target = f"{location_root}/start_{uuid.uuid4().hex[:8]}"
    _write_buckets(state, buckets, spark.range(buckets).select(F.col("id").cast("int").alias("bucket"), F.lit(point).alias("upto")), target)
    spark.sql(
        f"CREATE TABLE {table} (row_key STRING, family STRING, qualifier STRING, value STRING, ts BIGINT, bucket INT) "
        f"USING parquet PARTITIONED BY (bucket) TBLPROPERTIES ('buckets' = '{buckets}') LOCATION '{target}'"
    )
    parts = " ".join(f"PARTITION (bucket = {b}) LOCATION '{target}/bucket={b}/upto={point}'" for b in range(buckets))
    spark.sql(f"ALTER TABLE {table} ADD {parts}")
    return spark.table(table).select(*C.STATE_COLUMNS)


def truncate_cells(spark: SparkSession, log: DataFrame, location: str, table: str) -> DataFrame:
    """Store the log as a table at ``location`` and truncate it: same schema, no rows.

    The table is external (its files live in the shared folder), where Spark
    refuses TRUNCATE TABLE, so the rows are replaced by an empty overwrite.
    """
    log.write.mode("errorifexists").option("path", location).saveAsTable(table)
    spark.createDataFrame([], log.schema).write.insertInto(table, overwrite=True)
    return spark.table(table)


def columnar_convert(spark: SparkSession, log: DataFrame, base: str, codec: str = "zstd") -> DataFrame:
    """Write the log as ORC, read it back, write it as Parquet with ``codec`` and read that back."""
    log.write.mode("errorifexists").orc(f"{base}/orc")
    from_orc = spark.read.schema(SCHEMAS["cell_log"]).orc(f"{base}/orc")
    from_orc.write.mode("errorifexists").option("compression", codec).parquet(f"{base}/parquet")
    return spark.read.schema(SCHEMAS["cell_log"]).parquet(f"{base}/parquet")


# --- jobs over a data folder -------------------------------------------------


def run_cells_current_state(spark, root):
    return C.current_state(_events(spark, root))


def run_cells_get_rows(spark, root):
    ev = _events(spark, root)
    return cells_get_rows(ev, default_keys(ev))


def run_cells_range_scan(spark, root):
    return C.current_state(C.key_range(_events(spark, root), "20260305", "20260308"))


def run_cells_live_row_count(spark, root):
    return C.live_row_count(C.current_state(_events(spark, root)))


def run_cells_keep_versions(spark, root):
    return C.keep_versions(_events(spark, root), VERSION_LIMITS).select(
        "row_key", "family", "qualifier", "version", "ts", "seq", "value"
    )


def run_cells_to_table(spark, root):
    return C.to_table(C.current_state(_events(spark, root)), "info", INFO_COLUMNS)


def run_table_to_cells(spark, root):
    return C.from_table(read_table(spark, root, "employees"), "empno", STAFF_FAMILIES, STAFF_LOAD_TS)


def run_cells_presplit(spark, root):
    return C.presplit(read_table(spark, root, "cell_log"), DEFAULT_SPLITS)


def run_cells_spread_keys(spark, root):
    return C.spread_keys(read_table(spark, root, "cell_log"))


def run_cells_snapshot_diff(spark, root):
    return C.snapshot_diff(_events(spark, root), DIFF_T1, DIFF_T2)


def run_cells_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    ev = _events(spark, root)
    base = work_path(spark, "cell_state")
    table = "cell_state_" + base.rsplit("-", 1)[-1]
    stored = ev.where(F.col("ts") <= MERGE_T)
    upto = stored.agg(F.max(F.struct("ts", "seq")).alias("m")).first().m
    create_state_table(spark, table, C.current_state(stored), base, upto)
    return merge_into_table(spark, table, ev.where(F.col("ts") > MERGE_T), base)


def run_cells_family_admin(spark, root):
    return C.drop_family(read_table(spark, root, "cell_log"), "tags")


def run_columnar_convert(spark, root):
    return columnar_convert(spark, read_table(spark, root, "cell_log"), work_path(spark, "columnar"))


def run_sum_with_rejects(spark, root):
    return C.sum_with_rejects(read_table(spark, root, "cell_log"))


# --- SQL stating each result (DuckDB dialect): a literal event-by-event walk per cell


def replay_walk_sql(where: str = "TRUE") -> str:
    """CTEs ``e``, ``o`` (ordered events per cell, row deletes copied to each cell) and ``walk``
    (the value after every event), over cell_log rows that satisfy ``where``."""
    return f"""
  e AS (SELECT DISTINCT * FROM cell_log WHERE row_key IS NOT NULL AND ({where})),
  cells AS (SELECT DISTINCT row_key, family, qualifier FROM e WHERE op <> 'delete_row'),
  ev AS (SELECT row_key, family, qualifier, ts, seq, op, value FROM e WHERE op <> 'delete_row'
         UNION ALL
         SELECT c.row_key, c.family, c.qualifier, d.ts, d.seq, d.op, d.value
         FROM cells c JOIN e d ON d.row_key = c.row_key AND d.op = 'delete_row'),
  o AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts, seq) AS k FROM ev),
  walk AS (
    SELECT row_key, family, qualifier, k, op, ts, seq,
           CASE WHEN op = 'put' THEN value WHEN op = 'append' THEN coalesce(value, '') END AS v
    FROM o WHERE k = 1
    UNION ALL
    SELECT o.row_key, o.family, o.qualifier, o.k, o.op, o.ts, o.seq,
           CASE WHEN o.op = 'put' THEN o.value WHEN o.op = 'append' THEN coalesce(w.v, '') || coalesce(o.value, '') END
    FROM walk w JOIN o ON o.row_key = w.row_key AND o.family IS NOT DISTINCT FROM w.family
      AND o.qualifier IS NOT DISTINCT FROM w.qualifier AND o.k = w.k + 1)"""


def state_sql(where: str = "TRUE") -> str:
    return f"""WITH RECURSIVE {replay_walk_sql(where)},
  fin AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY k DESC) AS r FROM walk)
SELECT row_key, family, qualifier, v AS value, ts FROM fin WHERE r = 1 AND v IS NOT NULL"""


CELLS_CURRENT_STATE_SQL = state_sql()

CELLS_GET_ROWS_SQL = f"""
WITH s AS ({CELLS_CURRENT_STATE_SQL}),
     k AS (SELECT row_key FROM (SELECT DISTINCT row_key FROM cell_log WHERE row_key IS NOT NULL ORDER BY row_key LIMIT 5)
           UNION SELECT '{HOT_KEY}')
SELECT s.* FROM s WHERE row_key IN (SELECT row_key FROM k)
"""

CELLS_RANGE_SCAN_SQL = f"""
SELECT * FROM ({CELLS_CURRENT_STATE_SQL}) s WHERE row_key >= '20260305' AND row_key < '20260308'
"""

CELLS_LIVE_ROW_COUNT_SQL = f"SELECT count(DISTINCT row_key) AS live_rows FROM ({CELLS_CURRENT_STATE_SQL}) s"

CELLS_MERGE_UPSERT_SQL = CELLS_CURRENT_STATE_SQL

CELLS_KEEP_VERSIONS_SQL = f"""WITH RECURSIVE {replay_walk_sql()},
  lastdel AS (SELECT row_key, family, qualifier, max(k) AS dk FROM walk WHERE op IN ('delete_cell', 'delete_row')
              GROUP BY 1, 2, 3),
  vers AS (SELECT w.*, row_number() OVER (PARTITION BY w.row_key, w.family, w.qualifier ORDER BY w.k DESC) AS version
           FROM walk w LEFT JOIN lastdel d ON d.row_key = w.row_key AND d.family IS NOT DISTINCT FROM w.family
             AND d.qualifier IS NOT DISTINCT FROM w.qualifier
           WHERE w.op IN ('put', 'append') AND (d.dk IS NULL OR w.k > d.dk))
SELECT row_key, family, qualifier, CAST(version AS INTEGER) AS version, ts, seq, v AS value FROM vers
WHERE version <= CASE family WHEN 'info' THEN 3 WHEN 'stats' THEN 1 WHEN 'tags' THEN 1 ELSE 1 END
"""

CELLS_TO_TABLE_SQL = f"""
SELECT row_key,
  max(CASE WHEN qualifier = 'name' THEN value END) AS name,
  max(CASE WHEN qualifier = 'sex' THEN value END) AS sex,
  CASE WHEN regexp_full_match(trim(max(CASE WHEN qualifier = 'age' THEN value END)), '[+-]?\\d+')
       THEN TRY_CAST(trim(max(CASE WHEN qualifier = 'age' THEN value END)) AS INTEGER) END AS age,
  max(CASE WHEN qualifier = 'city' THEN value END) AS city,
  max(CASE WHEN qualifier = 'email' THEN value END) AS email
FROM ({CELLS_CURRENT_STATE_SQL}) s WHERE family = 'info' GROUP BY row_key
"""

CELLS_SNAPSHOT_DIFF_SQL = f"""
WITH a AS ({state_sql(f"ts <= {DIFF_T1}")}), b AS ({state_sql(f"ts <= {DIFF_T2}")})
SELECT coalesce(a.row_key, b.row_key) AS row_key, coalesce(a.family, b.family) AS family,
       coalesce(a.qualifier, b.qualifier) AS qualifier,
       CASE WHEN a.value IS NULL THEN 'added' WHEN b.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.value AS old_value, b.value AS new_value
FROM a FULL OUTER JOIN b ON a.row_key = b.row_key AND a.family IS NOT DISTINCT FROM b.family
  AND a.qualifier IS NOT DISTINCT FROM b.qualifier
WHERE a.value IS DISTINCT FROM b.value
"""

TABLE_TO_CELLS_SQL = f"""
SELECT * FROM (
  SELECT CAST(empno AS VARCHAR) AS row_key, 'info' AS family, 'ename' AS qualifier, {STAFF_LOAD_TS} AS ts, 'put' AS op,
         ename AS value FROM employees
  UNION ALL SELECT CAST(empno AS VARCHAR), 'info', 'job', {STAFF_LOAD_TS}, 'put', job FROM employees
  UNION ALL SELECT CAST(empno AS VARCHAR), 'info', 'hiredate', {STAFF_LOAD_TS}, 'put', hiredate FROM employees
  UNION ALL SELECT CAST(empno AS VARCHAR), 'info', 'mgr', {STAFF_LOAD_TS}, 'put', CAST(mgr AS VARCHAR) FROM employees
  UNION ALL SELECT CAST(empno AS VARCHAR), 'info', 'deptno', {STAFF_LOAD_TS}, 'put', CAST(deptno AS VARCHAR) FROM employees
  UNION ALL SELECT CAST(empno AS VARCHAR), 'pay', 'sal', {STAFF_LOAD_TS}, 'put', CAST(sal AS VARCHAR) FROM employees
  UNION ALL SELECT CAST(empno AS VARCHAR), 'pay', 'comm', {STAFF_LOAD_TS}, 'put', CAST(comm AS VARCHAR) FROM employees
) t WHERE value IS NOT NULL
"""

CELLS_PRESPLIT_SQL = """
SELECT CAST((row_key >= '20260304')::INT + (row_key >= '20260307')::INT + (row_key >= '20260310')::INT
            + (row_key >= '20260313')::INT AS INTEGER) AS region,
       min(row_key) AS first_key, max(row_key) AS last_key, count(DISTINCT row_key) AS row_keys, count(*) AS events
FROM cell_log WHERE row_key IS NOT NULL GROUP BY 1
"""

CELLS_SPREAD_KEYS_SQL = """
SELECT row_key, reverse(row_key) AS reversed_key, substr(md5(row_key), 1, 2) || '_' || row_key AS salted_key
FROM (SELECT DISTINCT row_key FROM cell_log WHERE row_key IS NOT NULL) k
"""

CELLS_FAMILY_ADMIN_SQL = "SELECT * FROM cell_log WHERE family IS DISTINCT FROM 'tags'"

COLUMNAR_CONVERT_SQL = "SELECT * FROM cell_log"

SUM_WITH_REJECTS_SQL = """
SELECT sum(CASE WHEN regexp_full_match(trim(value), '[+-]?\\d+') THEN CAST(trim(value) AS BIGINT) END) AS total,
       count(*) FILTER (WHERE regexp_full_match(trim(value), '[+-]?\\d+')) AS accepted,
       coalesce(list_sort(list(DISTINCT value) FILTER (WHERE NOT regexp_full_match(trim(value), '[+-]?\\d+'))), [])
         AS rejects
FROM cell_log WHERE qualifier = 'age' AND value IS NOT NULL
"""
