"""Calendar rebuild, SQL log functions, the user-defined mean and the file inventory."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import data_dir, assert_same
from quarry.operators import aggregates
from quarry.plans import extras, weblog


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [(extras.run_calendar_rebuild, extras.CALENDAR_REBUILD_SQL),
                                    (extras.run_mean_salary_by_dept, extras.MEAN_SALARY_BY_DEPT_SQL)],
                         ids=["calendar", "mean_salary"])
def test_matches_sql(spark, fn, sql, scale):
    root = data_dir(scale)
    assert_same(fn(spark, root), root, sql)


def test_sql_log_functions_agree_with_columns(spark, sf001):
    from quarry.sources.tables import read_table

    raw = read_table(spark, sf001, "access_logs")
    got = extras.access_log_times_sql(spark, raw)
    clean, _, _ = weblog.parse_access_log(raw)
    expect = clean.select("file_name", "line_no", F.lower("host").alias("host"),
                          F.date_format("log_time", "yyyy-MM-dd HH:mm:ss").alias("log_time"))
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
    one = spark.sql("SELECT log_time_text(strip_quotes('\"31/Aug/2015:00:04:37 +0800\"')) AS t").first().t
    assert one == "2015-08-31 00:04:37"


def test_mean_with_one_huge_group(spark):
    # Made-up salaries: one department with many rows spread over many partitions, and a null department.
    df = spark.range(0, 20000, numPartitions=16).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN NULL ELSE 10L END AS deptno", "CAST(id % 7 AS DOUBLE) AS sal")
    got = {r.deptno: r.mean_sal for r in extras.mean_salary_by_dept(df).collect()}
    expect = {r.deptno: r.m for r in df.groupBy("deptno").agg(F.avg("sal").alias("m")).collect()}
    assert got.keys() == expect.keys() and all(abs(got[k] - expect[k]) < 1e-9 for k in got)


@pytest.mark.parametrize("held", [3, 50, 100_000])
def test_task_ships_one_state_per_key(monkeypatch, held):
    monkeypatch.setattr(aggregates, "HELD_STATES", held)
    batches = [pd.DataFrame({"k": pd.array([i % 5, None], dtype="Int64"), "total": [1.0, 2.0], "n": [1, 1]}) for i in range(100)]
    shipped = list(aggregates._folded(iter(batches), aggregates.mean_combine(["k"])))
    if held > 12:
        assert [len(s) for s in shipped] == [6]
    else:  # more keys than can be held: several parts, nothing lost
        assert len(shipped) > 1
    assert sum(s["total"].sum() for s in shipped) == 300 and sum(s["n"].sum() for s in shipped) == 200


def test_inventory_counts_files(spark, sf001):
    got = {r.folder.replace("file:", ""): (r.files, r.bytes) for r in extras.run_data_file_inventory(spark, sf001).collect()}
    expect = {}
    for folder, _dirs, names in os.walk(sf001):
        names = [n for n in names if not n.startswith((".", "_"))]
        if names:
            expect[folder] = (len(names), sum(os.path.getsize(os.path.join(folder, n)) for n in names))
    assert got == expect


def test_table_catalog_lists_declared_columns(spark, sf001):
    from quarry.sources.tables import SCHEMAS, read_table

    cat = extras.run_table_catalog(spark, sf001).collect()
    for name in SCHEMAS:
        df = read_table(spark, sf001, name)
        mine = [(r.column_name, r.data_type) for r in cat if r.table_name == name]
        assert mine == [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        assert {r.rows for r in cat if r.table_name == name} == {df.count()}
