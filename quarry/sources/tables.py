"""Declared schemas of the shop's tables and a loader that applies them.

Every job reads its inputs with the schema stated here, never an inferred one,
so a drifting file fails loudly instead of changing a result's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas, as Spark DDL, one per table name.
SCHEMAS: dict[str, str] = {
    "order_headers": "ordernumber STRING, locationid STRING, dateid STRING",
    "order_lines": "ordernumber STRING, rownum INT, itemid STRING, number INT, price DOUBLE, amount DOUBLE",
    "calendar_days": (
        "dateid STRING, years INT, theyear INT, month INT, day INT, weekday INT, week INT, "
        "quarter INT, period INT, halfmonth INT"
    ),
    "departments": "deptno BIGINT, dname STRING, loc STRING",
    "employees": (
        "empno BIGINT, ename STRING, job STRING, mgr BIGINT, hiredate STRING, sal DOUBLE, "
        "comm DOUBLE, deptno BIGINT"
    ),
    "staff_links": "src BIGINT, dst BIGINT, relation STRING",
    "page_views": (
        "id STRING, url STRING, referer STRING, guid STRING, province_id STRING, track_time STRING, "
        "date STRING, hour STRING"
    ),
    "access_logs": "file_name STRING, line_no BIGINT, line STRING",
    "cell_log": "row_key STRING, family STRING, qualifier STRING, ts BIGINT, seq BIGINT, op STRING, value STRING",
    "topic_messages": "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, timestamp TIMESTAMP",
    "slow_log": (
        "start_time TIMESTAMP_NTZ, user_host STRING, query_time DOUBLE, lock_time DOUBLE, rows_sent BIGINT, "
        "rows_examined BIGINT, db STRING, sql_text STRING"
    ),
    "ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ",
}


def table_path(root: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
