"""File and table jobs: exports, compaction, verified copies, backups, ordered exports and loads.

Writers replace their target folder (Spark's overwrite mode) or refuse to
touch an existing one; inputs are only read.
"""

from __future__ import annotations

import shlex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from quarry.operators.ids import assign_dense_ids
from quarry.plans.staff import salary_stats_by_dept
from quarry.session import work_path
from quarry.sources.tables import SCHEMAS, read_table
from quarry.sources.text import read_delimited, read_json, read_libsvm

STATS_SCHEMA = "deptno BIGINT, headcount BIGINT, paid BIGINT, total_sal DOUBLE, avg_sal DOUBLE, max_sal DOUBLE"
ORDER_LINE_SCHEMA = StructType([
    StructField("ordernumber", StringType()), StructField("rownum", IntegerType()), StructField("itemid", StringType()),
    StructField("number", IntegerType()), StructField("price", DoubleType()), StructField("amount", DoubleType()),
])
MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("key", StringType()), StructField("value", StringType()), StructField("timestamp", TimestampType()),
])


def export_directory(df: DataFrame, folder: str, fmt: str = "csv", codec: str | None = None,
                     replace: bool = False) -> None:
    """Write the rows of ``df`` to ``folder`` as CSV (with header) or JSON lines.

    With ``replace=True`` the folder's earlier contents are replaced (Spark's
    overwrite mode); otherwise an existing folder is an error and nothing is
    removed.  Doubles are written in Java's shortest round-trip form, so they
    read back equal.
    """
    w = df.write.mode("overwrite" if replace else "errorifexists")
    if codec:
        w = w.option("compression", codec)
    if fmt == "csv":
        w.option("header", "true").option("nullValue", "").csv(folder)
    elif fmt == "json":
        w.json(folder)
    else:
        raise ValueError(f"unknown export format {fmt!r}")


def read_export(spark: SparkSession, folder: str, schema: str, fmt: str = "csv") -> DataFrame:
    if fmt == "csv":
        return spark.read.schema(schema).option("header", "true").option("nullValue", "").csv(folder)
    return spark.read.schema(schema).json(folder)


def compact_files(spark: SparkSession, src: str, dst: str, n: int = 4, schema: str | None = None) -> DataFrame:
    """Rewrite the Parquet files under ``src`` as at most ``n`` files under ``dst``; ``src`` is untouched.

    ``coalesce`` merges input splits without a shuffle, so each output file is
    written by one task that streams its share of the small files.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    reader.parquet(src).coalesce(n).write.mode("errorifexists").parquet(dst)
    return (spark.read.schema(schema) if schema else spark.read).parquet(dst)


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in one side's multiset but not the other's, counted with multiplicity."""
    return a.exceptAll(b).unionByName(b.exceptAll(a))


def copy_verified(spark: SparkSession, df: DataFrame, dst: str) -> DataFrame:
    """Copy rows to ``dst`` (a new path), read the copy back and compare it with the source."""
    df.write.mode("errorifexists").parquet(dst)
    copy = spark.read.schema(df.schema).parquet(dst)
    copy_n = copy.select(F.count(F.lit(1))).scalar()
    diff = multiset_difference(df, copy).select(F.count(F.lit(1))).scalar()
    return df.agg(F.count(F.lit(1)).alias("source_rows")).select(
        "source_rows", copy_n.alias("copy_rows"), diff.alias("differences"))


def backup_and_restore(spark: SparkSession, source_view: str, base: str, suffix: str) -> DataFrame:
    """Back up a table by query, create an empty twin like it, then overwrite the twin from the backup."""
    backup, twin = f"backup_{suffix}", f"twin_{suffix}"
    spark.sql(f"CREATE TABLE {backup} USING parquet LOCATION '{base}/backup' AS SELECT * FROM {source_view}")
    spark.sql(f"CREATE TABLE {twin} LIKE {backup} USING parquet LOCATION '{base}/twin'")
    spark.sql(f"INSERT OVERWRITE TABLE {twin} SELECT * FROM {backup}")
    return spark.table(twin)


def export_sorted_by_key(df: DataFrame, folder: str, key: str, order: str, n: int | None = None) -> None:
    """Write ``df`` with all rows of a key in one file and each file sorted by ``order``.

    ``n`` is the most files to write; without it their number follows the size of the data.
    """
    spread = df.repartition(n, key) if n else df.repartition(key)
    spread.sortWithinPartitions(order).write.mode("errorifexists").parquet(folder)


def last_digit_bucket(col: str, n: int) -> F.Column:
    """The last character of ``col`` read as a digit, modulo ``n``; NULL for anything else."""
    last = F.substring(F.col(col), -1, 1)
    return F.when(last.rlike("^[0-9]$"), (last.cast("int") % F.lit(n))).cast("int")


def partition_by_last_digit(lines: DataFrame, n: int = 5) -> DataFrame:
    """Order lines tagged with their bucket; writers place them with ``partitionBy("bucket")``."""
    return lines.select("ordernumber", "rownum", last_digit_bucket("ordernumber", n).alias("bucket"))


def pipe_through(df: DataFrame, command: list[str], sep: str = "\t") -> DataFrame:
    """Stream each partition's rows, as delimited lines, through an external program.

    The program runs once per partition on the executors; its output lines
    come back as a one-column DataFrame ``line``.
    """
    text = df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]))
    piped = text.rdd.map(lambda r: r[0]).pipe(" ".join(shlex.quote(c) for c in command), checkCode=True)
    return piped.map(lambda line: (line,)).toDF("line string")


# --- jobs over a data folder -------------------------------------------------


def run_export_directory(spark: SparkSession, root: str) -> DataFrame:
    """Exports twice into a folder this run creates: a first export, then the replacing one."""
    folder = work_path(spark, "salary_export")
    emp = read_table(spark, root, "employees")
    export_directory(emp.select("deptno").distinct(), folder, "csv")
    export_directory(salary_stats_by_dept(emp), folder, "csv", "gzip", replace=True)
    return read_export(spark, folder, STATS_SCHEMA, "csv")


def run_copy_dataset_verified(spark, root):
    return copy_verified(spark, read_table(spark, root, "order_lines"), work_path(spark, "order_lines_copy"))


def run_table_backup_ctas(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "staff_backup")
    suffix = base.rsplit("-", 1)[-1]
    read_table(spark, root, "employees").createOrReplaceTempView(f"employees_{suffix}")
    return backup_and_restore(spark, f"employees_{suffix}", base, suffix)


def run_export_sorted_by_dept(spark: SparkSession, root: str) -> DataFrame:
    folder = work_path(spark, "staff_by_dept")
    export_sorted_by_key(read_table(spark, root, "employees"), folder, "deptno", "empno", 4)
    return spark.read.schema(SCHEMAS["employees"]).parquet(folder)


def run_partition_by_last_digit(spark, root):
    return partition_by_last_digit(read_table(spark, root, "order_lines"))


def run_assign_dense_ids(spark, root):
    headers = read_table(spark, root, "order_headers")
    tail = F.substring("ordernumber", -6, 6)
    req = headers.withColumn("_req", F.when(tail.endswith("00"), tail.try_cast("bigint")))
    order = [F.col(c).asc_nulls_first() for c in ("ordernumber", "dateid", "locationid")]
    return assign_dense_ids(req, order, "_req").select("id", "ordernumber", "locationid", "dateid")


def run_pipe_through_command(spark, root):
    return pipe_through(read_table(spark, root, "page_views"), ["cat"])


def load_order_text(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Order lines and quarantined lines from comma-separated text files."""
    return read_delimited(spark, folder, ORDER_LINE_SCHEMA, ",")


def load_messages_json(spark: SparkSession, lines_folder: str, pretty_folder: str) -> tuple[DataFrame, DataFrame]:
    """Messages from a JSON-lines folder and a folder of multi-line JSON documents, plus the malformed ones."""
    one, bad_one = read_json(spark, lines_folder, MESSAGE_SCHEMA, multiline=False)
    two, bad_two = read_json(spark, pretty_folder, MESSAGE_SCHEMA, multiline=True)
    return one.unionByName(two), bad_one.unionByName(bad_two)


def load_labeled_points(spark: SparkSession, folder: str, num_features: int = 3) -> DataFrame:
    return read_libsvm(spark, folder, num_features)


# --- SQL stating each result (DuckDB dialect), checked by the tests ------------

EXPORT_DIRECTORY_SQL = """
SELECT deptno, count(*) AS headcount, count(sal) AS paid, sum(sal) AS total_sal,
       sum(sal) / nullif(count(sal), 0) AS avg_sal, max(sal) AS max_sal
FROM employees GROUP BY deptno
"""

COPY_DATASET_VERIFIED_SQL = """
SELECT count(*) AS source_rows, count(*) AS copy_rows, CAST(0 AS BIGINT) AS differences FROM order_lines
"""

TABLE_BACKUP_CTAS_SQL = "SELECT * FROM employees"

EXPORT_SORTED_BY_DEPT_SQL = "SELECT * FROM employees"

PARTITION_BY_LAST_DIGIT_SQL = """
SELECT ordernumber, rownum,
       CAST(CASE WHEN regexp_full_match(right(ordernumber, 1), '[0-9]') THEN CAST(right(ordernumber, 1) AS INTEGER) % 5 END
            AS INTEGER) AS bucket
FROM order_lines
"""

ASSIGN_DENSE_IDS_SQL = """
WITH RECURSIVE
  r AS (SELECT ordernumber, locationid, dateid,
               CASE WHEN right(ordernumber, 2) = '00' THEN TRY_CAST(right(ordernumber, 6) AS BIGINT) END AS req,
               row_number() OVER (ORDER BY ordernumber NULLS FIRST, dateid NULLS FIRST, locationid NULLS FIRST) AS k
        FROM order_headers),
  walk AS (
    SELECT k, CASE WHEN req IS NULL OR req = 0 THEN 1 ELSE req END AS id,
           CASE WHEN req IS NULL OR req = 0 THEN 1 ELSE greatest(0, req) END AS c
    FROM r WHERE k = 1
    UNION ALL
    SELECT r.k, CASE WHEN r.req IS NULL OR r.req = 0 THEN w.c + 1 ELSE r.req END,
           CASE WHEN r.req IS NULL OR r.req = 0 THEN w.c + 1 ELSE greatest(w.c, r.req) END
    FROM walk w JOIN r ON r.k = w.k + 1)
SELECT walk.id, r.ordernumber, r.locationid, r.dateid FROM walk JOIN r USING (k)
"""


def cell_values_sequence_file(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Cell-log (row_key, value) pairs written as a sequence file and read back."""
    from quarry.sources.binary import read_sequence, write_sequence

    write_sequence(read_table(spark, root, "cell_log"), "row_key", "value", folder)
    return read_sequence(spark, folder, "row_key", "value")


def run_cell_values_sequence_file(spark: SparkSession, root: str) -> DataFrame:
    return cell_values_sequence_file(spark, root, work_path(spark, "cell_values_seq"))


CELL_VALUES_SEQUENCE_FILE_SQL = "SELECT row_key, value FROM cell_log"
