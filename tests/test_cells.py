"""Wide-column jobs against a brute-force event walk in SQL, plus built-row replay cases."""

import pytest
from pyspark.sql import functions as F

from oracle import data_dir, assert_same
from quarry.operators import cells as C
from quarry.plans import cells

CASES = [
    (cells.run_cells_current_state, cells.CELLS_CURRENT_STATE_SQL),
    (cells.run_cells_get_rows, cells.CELLS_GET_ROWS_SQL),
    (cells.run_cells_range_scan, cells.CELLS_RANGE_SCAN_SQL),
    (cells.run_cells_live_row_count, cells.CELLS_LIVE_ROW_COUNT_SQL),
    (cells.run_cells_keep_versions, cells.CELLS_KEEP_VERSIONS_SQL),
    (cells.run_cells_to_table, cells.CELLS_TO_TABLE_SQL),
    (cells.run_cells_snapshot_diff, cells.CELLS_SNAPSHOT_DIFF_SQL),
    (cells.run_cells_merge_upsert, cells.CELLS_MERGE_UPSERT_SQL),
    (cells.run_table_to_cells, cells.TABLE_TO_CELLS_SQL),
    (cells.run_cells_presplit, cells.CELLS_PRESPLIT_SQL),
    (cells.run_cells_spread_keys, cells.CELLS_SPREAD_KEYS_SQL),
    (cells.run_cells_family_admin, cells.CELLS_FAMILY_ADMIN_SQL),
    (cells.run_columnar_convert, cells.COLUMNAR_CONVERT_SQL),
    (cells.run_sum_with_rejects, cells.SUM_WITH_REJECTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cells_job_matches_sql(spark, fn, sql, scale):
    root = data_dir(scale)
    assert_same(fn(spark, root), root, sql)


LOG = "row_key string, family string, qualifier string, ts bigint, seq bigint, op string, value string"


def _state(spark, rows):
    ev = C.clean_events(spark.createDataFrame(rows, LOG))
    return {(r.family, r.qualifier): (r.value, r.ts) for r in C.current_state(ev).collect()}


def test_replay_orders_puts_appends_and_deletes(spark):
    # Made-up cell events for one row key.
    rows = [
        ("r1", "info", "age", 10, 1, "put", "3"),
        ("r1", "info", "age", 11, 2, "append", "0"),
        ("r1", "info", "age", 11, 2, "append", "0"),  # an exact repeat counts once
        ("r1", "info", "city", 12, 3, "put", "Oslo"),
        ("r1", None, None, 13, 4, "delete_row", None),
        ("r1", "info", "city", 14, 5, "append", "x"),
        ("r1", "stats", "visits", 9, 6, "put", "1"),
        ("r1", "stats", "visits", 9, 7, "delete_cell", None),
        ("r1", "info", "name", 15, 9, "append", "b"),
        ("r1", "info", "name", 15, 8, "put", "a"),
    ]
    assert _state(spark, rows) == {("info", "city"): ("x", 14), ("info", "name"): ("ab", 15)}


def test_delete_affects_only_earlier_events(spark):
    # Made-up events: a delete and a put share a ts; seq orders them.
    rows = [
        ("k", "f", "q", 5, 2, "put", "new"),
        ("k", "f", "q", 5, 1, "delete_cell", None),
        ("k", "f", "q", 4, 0, "put", "old"),
    ]
    assert _state(spark, rows) == {("f", "q"): ("new", 5)}


def test_versions_follow_appends(spark):
    # Made-up events: three appends after a put, and a deleted stats cell.
    rows = [
        ("k", "info", "q", 1, 1, "put", "a"),
        ("k", "info", "q", 2, 2, "append", "b"),
        ("k", "info", "q", 3, 3, "append", "c"),
        ("k", "info", "q", 4, 4, "append", "d"),
        ("k", "stats", "s", 1, 5, "put", "x"),
        ("k", "stats", "s", 2, 6, "delete_cell", None),
    ]
    ev = C.clean_events(spark.createDataFrame(rows, LOG))
    got = sorted((r.family, r.version, r.value) for r in C.keep_versions(ev, {"info": 3, "stats": 1}).collect())
    assert got == [("info", 1, "abcd"), ("info", 2, "abc"), ("info", 3, "ab")]


def test_merge_is_idempotent(spark, tmp_path):
    # Made-up events split into a stored part and a later batch.
    rows = [
        ("k", "f", "a", 1, 1, "put", "x"),
        ("k", "f", "a", 5, 2, "append", "y"),
        ("k", None, None, 6, 3, "delete_row", None),
        ("k", "f", "b", 7, 4, "put", "z"),
    ]
    ev = C.clean_events(spark.createDataFrame(rows, LOG))
    stored = ev.where(F.col("ts") <= 1)
    upto = stored.agg(F.max(F.struct("ts", "seq")).alias("m")).first().m
    cells.create_state_table(spark, "merge_test_state", C.current_state(stored), str(tmp_path / "st"), upto)
    batch = ev.where(F.col("ts") > 1)
    once = sorted(map(tuple, cells.merge_into_table(spark, "merge_test_state", batch, str(tmp_path / "st")).collect()))
    twice = sorted(map(tuple, cells.merge_into_table(spark, "merge_test_state", batch, str(tmp_path / "st")).collect()))
    assert once == twice == [("k", "f", "b", "z", 7)]


def test_late_events_of_a_merge_are_kept_aside(spark, tmp_path):
    # Made-up events: the batch brings one new event and one from before the stored point.
    stored = C.clean_events(spark.createDataFrame([("k", "f", "a", 5, 5, "put", "x")], LOG))
    late, new = ("k", "f", "a", 4, 4, "put", "late"), ("k", "f", "a", 6, 6, "append", "y")
    upto = stored.selectExpr("ts", "seq").first()
    root = str(tmp_path / "st")
    cells.create_state_table(spark, "late_test_state", C.current_state(stored), root, upto)
    merged = cells.merge_into_table(spark, "late_test_state", C.clean_events(spark.createDataFrame([late, new], LOG)), root)
    assert [r.value for r in merged.collect()] == ["xy"]
    assert list(map(tuple, spark.read.parquet(f"{root}/skipped_*").collect())) == [late]


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    import random

    # Made-up events of 60 rows in four batches, the last of which deletes some rows; every batch is applied twice.
    rng = random.Random(2)
    events = [(f"k{rng.randrange(60)}", "f", rng.choice("ab"), n // 3, n, rng.choice(["put", "append", "delete_cell"]), str(n)) for n in range(400)]
    events += [(f"k{i}", None, None, 500, 500 + i, "delete_row", None) for i in (3, 4)]
    log = C.clean_events(spark.createDataFrame(events, LOG))
    root = str(tmp_path / "st")
    cells.create_state_table(spark, "bucket_test_state", C.current_state(log.where("seq < 100")), root, None, buckets=40)

    def files():
        return {row.p for row in spark.table("bucket_test_state").select(F.input_file_name().alias("p")).distinct().collect()}

    for low, high in ((100, 250), (250, 400), (400, 600)):
        before = files()
        batch = log.where(f"seq >= {low} and seq < {high}")
        for _ in range(2):
            merged = cells.merge_into_table(spark, "bucket_test_state", batch, root)
            assert sorted(merged.collect()) == sorted(C.current_state(log.where(f"seq < {high}")).select(*merged.columns).collect())
    assert len(before - files()) <= 2 and len(before) > 20


def test_versions_are_limited_before_the_shuffle(spark, sf001):
    plan = cells.run_cells_keep_versions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan[plan.index("WindowGroupLimit"):] and "dense_rank" in plan


def test_truncate_keeps_schema(spark, sf001, tmp_path):
    from quarry.sources.tables import read_table

    log = read_table(spark, sf001, "cell_log")
    t = cells.truncate_cells(spark, log, str(tmp_path / "t"), "truncate_test_cells")
    assert t.count() == 0 and t.schema == log.schema


def test_spread_key_example(spark):
    df = spark.createDataFrame([("20170524000001",)], "row_key string")
    assert C.spread_keys(df).first().reversed_key == "10000042507102"
