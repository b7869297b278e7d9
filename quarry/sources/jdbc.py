"""Relational databases over JDBC: parallel imports, key-range reads and appending exports.

These need a database server and its driver on the classpath; nothing here
starts one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def import_table(spark: SparkSession, url: str, table: str, key: str, lo: int, hi: int, slices: int,
                 columns: list[str] | None = None, where: str | None = None,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table in ``slices`` parallel key ranges, keeping chosen columns and rows.

    Spark turns the ``where`` filter and the column list into the SQL each
    slice sends, so the database does the filtering.
    """
    df = spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi, numPartitions=slices,
                         properties=properties or {})
    if where:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def read_key_range(spark: SparkSession, url: str, table: str, key: str, lo: int, hi: int, slices: int,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Rows with ``lo <= key <= hi``, read in ``slices`` parallel slices.

    JDBC bounds only set the slice strides, so rows outside the range are
    removed by an explicit filter that is pushed to the database.
    """
    df = spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=slices,
                         properties=properties or {})
    return df.where(F.col(key).between(lo, hi))


def export_append(df: DataFrame, url: str, table: str, column_types: str | None = None,
                  properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Append rows to a database table; each task inserts its partition in batches."""
    w = df.write.mode("append").option("batchsize", batch_size)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=properties or {})


def export_tsv_folder(spark: SparkSession, folder: str, schema: str, url: str, table: str,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Read a tab-separated report folder with a declared schema and append it to a database table."""
    rows = spark.read.schema(schema).option("sep", "\t").option("nullValue", "").csv(folder)
    export_append(rows, url, table, properties=properties)
    return rows
