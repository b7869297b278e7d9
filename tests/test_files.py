"""File and table jobs: round trips, layout invariants, ids and line-numbered text loads."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import data_dir, assert_same
from quarry.operators.ids import assign_dense_ids
from quarry.plans import files
from quarry.sources.tables import read_table
from quarry.sources.text import read_delimited, read_json

CASES = [
    (files.run_export_directory, files.EXPORT_DIRECTORY_SQL),
    (files.run_copy_dataset_verified, files.COPY_DATASET_VERIFIED_SQL),
    (files.run_table_backup_ctas, files.TABLE_BACKUP_CTAS_SQL),
    (files.run_export_sorted_by_dept, files.EXPORT_SORTED_BY_DEPT_SQL),
    (files.run_partition_by_last_digit, files.PARTITION_BY_LAST_DIGIT_SQL),
    (files.run_assign_dense_ids, files.ASSIGN_DENSE_IDS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_job_matches_sql(spark, fn, sql, scale):
    root = data_dir(scale)
    assert_same(fn(spark, root), root, sql)


def test_dense_ids_rule(spark):
    # Six omitted ids, then 0, NULL, 100, NULL: ids 1..8, 100, 101.
    reqs = [None] * 6 + [0, None, 100, None]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(reqs)], "k int, req bigint")
    for buckets in (1, 3, 7):
        got = [r.id for r in assign_dense_ids(df, [F.col("k")], "req", buckets=buckets).orderBy("k").collect()]
        assert got == [1, 2, 3, 4, 5, 6, 7, 8, 100, 101]


def test_dense_ids_lower_explicit_keeps_counter(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 2), (4, None), (5, 0)], "k int, req bigint")
    got = [r.id for r in assign_dense_ids(df, [F.col("k")], "req", start=1, buckets=2).orderBy("k").collect()]
    assert got == [5, 6, 2, 7, 8]


@pytest.mark.parametrize("most", [4, None])
def test_sorted_export_layout(spark, sf001, tmp_path, most):
    emp = read_table(spark, sf001, "employees")
    folder = str(tmp_path / "by_dept")
    files.export_sorted_by_key(emp, folder, "deptno", "empno", most)
    back = spark.read.parquet(folder).withColumn("f", F.input_file_name())
    per_dept = back.groupBy("deptno").agg(F.count_distinct("f").alias("n")).where("n > 1").count()
    assert per_dept == 0
    data_files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert len(data_files) <= 4
    import pyarrow.parquet as pq

    for f in data_files:
        emps = pq.read_table(os.path.join(folder, f)).column("empno").to_pylist()
        assert emps == sorted(emps)


def test_pipe_round_trip(spark, sf001):
    views = read_table(spark, sf001, "page_views").limit(500)
    out = files.pipe_through(views, ["cat"])
    expect = views.select(F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in views.columns]).alias("line"))
    assert out.exceptAll(expect).count() == 0 and expect.exceptAll(out).count() == 0


def test_line_numbers_and_quarantine(spark, tmp_path):
    folder = tmp_path / "txt"
    folder.mkdir()
    # Made-up order lines: a padded good line, a short line, a bad number, an empty-field line.
    (folder / "a.csv").write_text("SO1, 1 ,ITM1,2,1.5,3.0\nSO2,1,ITM2\nSO3,x,ITM3,1,1.0,1.0\nSO4,2,,,,\n")
    good, bad = read_delimited(spark, str(folder), files.ORDER_LINE_SCHEMA)
    assert sorted(tuple(r) for r in bad.select("line_no", "line").collect()) == [
        (2, "SO2,1,ITM2"), (3, "SO3,x,ITM3,1,1.0,1.0")]
    assert sorted(map(tuple, good.collect())) == [("SO1", 1, "ITM1", 2, 1.5, 3.0), ("SO4", 2, None, None, None, None)]


def test_malformed_json_lines_are_kept_aside(spark, tmp_path):
    # Made-up messages: two good ones, a blank line, a broken object and a wrong type.
    lines = ['{"key": "a", "offset": 1}', "", '{"offset": 2}', '{"key": "b", ', '{"key": "c", "offset": "x"}']
    (tmp_path / "a.json").write_text("\n".join(lines))
    good, bad = read_json(spark, str(tmp_path), files.MESSAGE_SCHEMA)
    assert sorted((r.offset, r.key) for r in good.collect()) == [(1, "a"), (2, None)]
    assert good.count() == 2 and sorted(r[0] for r in bad.collect()) == sorted(lines[3:])


def test_export_replaces_only_when_asked(spark, sf001, tmp_path):
    from pyspark.errors import AnalysisException

    emp = read_table(spark, sf001, "employees")
    folder = str(tmp_path / "export")
    files.export_directory(emp.select("deptno").distinct(), folder, "csv")
    with pytest.raises(AnalysisException):
        files.export_directory(emp.select("deptno"), folder, "csv")
    stats = files.salary_stats_by_dept(emp)
    files.export_directory(stats, folder, "json", replace=True)
    back = files.read_export(spark, folder, files.STATS_SCHEMA, "json")
    assert back.exceptAll(stats).count() == 0 and stats.exceptAll(back).count() == 0


def test_backup_twin_keeps_schema(spark, sf001):
    twin = files.run_table_backup_ctas(spark, sf001)
    emp = read_table(spark, sf001, "employees")
    assert [(f.name, f.dataType) for f in twin.schema.fields] == [(f.name, f.dataType) for f in emp.schema.fields]
