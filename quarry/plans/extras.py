"""Further jobs: the calendar rebuilt from its range, SQL-function log times, a user-defined
mean salary, and an inventory of data files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import date_dimension
from quarry.functions.sql_functions import register_log_functions
from quarry.operators.aggregates import mean_combine, mean_finish, mean_reduce, mergeable_aggregate
from quarry.plans.weblog import parse_access_log
from quarry.sources.tables import SCHEMAS, read_table


def calendar_rebuild(calendar: DataFrame) -> DataFrame:
    """The date dimension regenerated over the stored calendar's own date range."""
    d = F.try_to_date("dateid", "yyyy-M-d")
    bounds = calendar.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).where(F.col("lo").isNotNull())
    return date_dimension(bounds)


def access_log_times_sql(spark: SparkSession, raw: DataFrame, view: str = "access_log_fields") -> DataFrame:
    """Host and request time of every parsing line, computed in SQL with nested log functions.

    The time field is taken with its quotes, as a raw log export holds it, so
    the SQL nests the quote stripper inside the time formatter.
    """
    register_log_functions(spark)
    clean, _, _ = parse_access_log(raw)
    clean.select("file_name", "line_no", F.concat(F.lit('"'), "time_local", F.lit('"')).alias("quoted_time"),
                 "host").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT file_name, line_no, lower_or_null(host) AS host, log_time_text(strip_quotes(quoted_time)) AS log_time "
        f"FROM {view}"
    )


def mean_salary_by_dept(emp: DataFrame) -> DataFrame:
    """Mean non-null salary per department through a user-defined mergeable aggregate."""
    return mergeable_aggregate(
        emp, ["deptno"], "sal", "total double, n bigint", mean_reduce(["deptno"], "sal"),
        mean_combine(["deptno"]), mean_finish(["deptno"], "mean_sal"), "deptno bigint, mean_sal double",
    )


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes under every folder below ``root`` (file contents are never read)."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path", "length")
    )
    folder = F.regexp_replace("path", "/[^/]*$", "")
    return files.groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )


def table_catalog(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Columns, types and row counts of the shop's tables, published as global temporary views.

    Each table becomes ``global_temp.<name>`` (visible to every session of the
    application); its columns come from ``DESCRIBE`` and its size from a count.
    The session's Spark version and catalog are attached to every row.
    """
    out = None
    for name in names or sorted(SCHEMAS):
        read_table(spark, root, name).createOrReplaceGlobalTempView(name)
        cols = spark.sql(f"DESCRIBE TABLE global_temp.{name}").where(~F.col("col_name").startswith("#"))
        rows = spark.table(f"global_temp.{name}").select(F.count(F.lit(1))).scalar()
        part = cols.select(F.lit(name).alias("table_name"), F.col("col_name").alias("column_name"),
                           "data_type", rows.alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out.select("*", F.expr("version()").alias("spark_version"),
                      F.expr("current_catalog()").alias("catalog"))


def run_calendar_rebuild(spark, root):
    return calendar_rebuild(read_table(spark, root, "calendar_days"))


def run_access_log_times_sql(spark, root):
    return access_log_times_sql(spark, read_table(spark, root, "access_logs"))


def run_mean_salary_by_dept(spark, root):
    return mean_salary_by_dept(read_table(spark, root, "employees"))


def run_table_catalog(spark, root):
    return table_catalog(spark, root)


def run_data_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return file_inventory(spark, root)


CALENDAR_REBUILD_SQL = "SELECT * FROM calendar_days"

MEAN_SALARY_BY_DEPT_SQL = "SELECT deptno, avg(sal) AS mean_sal FROM employees GROUP BY deptno"
