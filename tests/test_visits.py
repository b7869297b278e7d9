"""Visitor jobs against independent SQL, and the tables that the visits job writes."""

import pytest

from oracle import assert_same, data_dir
from quarry.plans import messages, slowlog, visits, weblog
from quarry.sources.tables import read_table

CASES = [
    (visits.run_visitor_sessions, visits.VISITOR_SESSIONS_SQL),
    (visits.run_visitor_retention, visits.VISITOR_RETENTION_SQL),
    (visits.run_payment_attribution, visits.PAYMENT_ATTRIBUTION_SQL),
    (weblog.run_url_parameter_usage, weblog.URL_PARAMETER_USAGE_SQL),
    (messages.run_last_action_before_event, messages.LAST_ACTION_BEFORE_EVENT_SQL),
    (slowlog.run_slow_query_overlaps, slowlog.SLOW_QUERY_OVERLAPS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, fn, sql, scale):
    root = data_dir(scale)
    assert_same(fn(spark, root), root, sql)


def test_visits_across_midnight_and_the_daily_table(spark, tmp_path):
    # Views built for the test: one visit over three days, a pause of exactly half an hour, a view that isn't counted.
    times = [f"2026-03-0{2 + (h * 60 + m) // 1440} {(h * 60 + m) // 60 % 24:02d}:{(h * 60 + m) % 60:02d}:00" for h in range(23, 50) for m in (0, 29, 58)]
    rows = [("v", "/b", t) for t in times] + [("v", "/a", times[0]), ("w", "/x", "2026-03-02 10:00:00"), ("w", "/y", "2026-03-02 10:30:00"),
                                            ("w", "/y", "2026-03-02 10:30:00"), ("w", "/z", "2026-02-30 10:40:00"), ("w", "", "2026-03-02 10:20:00")]
    found = visits.write_visits(spark.createDataFrame(rows, "guid string, url string, track_time string"), str(tmp_path))
    assert {(r.guid, str(r.visit_start), str(r.visit_end), r.views, r.entry_url) for r in found.collect()} == {
        ("v", times[0].replace("2026-03-02", "2026-03-02"), times[-1], len(times) + 1, "/a"),
        ("w", "2026-03-02 10:00:00", "2026-03-02 10:00:00", 1, "/x"), ("w", "2026-03-02 10:30:00", "2026-03-02 10:30:00", 1, "/y")}
    daily = spark.read.parquet(f"{tmp_path}/daily").collect()
    assert [(str(r.day), r.visits, r.single_view_visits) for r in daily] == [("2026-03-02", 3, 2)]


def test_views_add_up(spark, sf001):
    views = read_table(spark, sf001, "page_views")
    counted = visits.timed_views(views).where("url <> ''").count()
    assert visits.visitor_sessions(views.union(views)).selectExpr("sum(views) n").first().n == counted


def test_visits_are_shuffled_by_slice_and_by_visitor_only(spark, sf001):
    plan = visits.visitor_sessions(read_table(spark, sf001, "page_views"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2 and plan.count(" Sort [") == 2


def test_only_fully_equal_views_are_copies(spark):
    # Views made up for the test: missing values, repeated ids, and copies that lie in different tasks.
    ten, later = "2026-03-02 10:59:59", "2026-03-02 11:00:00"
    rows = [("1", "/b", None, "v", "7", ten), ("1", "/b", None, "v", "7", ten), ("1", "/b", "7", "v", None, ten), (None, "/b", None, "v", "7", ten),
            (None, "/b", None, "v", "7", ten), ("1", "/a", None, "v", "7", later), (None, None, None, "v", None, ten), ("2", "/a", None, None, None, ten),
            ("3", "/a", None, "w", None, None), ("4", "/a", None, "w", None, "2026-03-02 10:00"), ("5", "/a", None, "", None, later)]
    views = spark.createDataFrame(rows, "id string, url string, referer string, guid string, province_id string, track_time string").repartition(5)
    found = {(r.guid, str(r.visit_start), str(r.visit_end), r.views, r.entry_url) for r in visits.visitor_sessions(views).collect()}
    assert found == {("v", ten, later, 4, "/b"), ("", later, later, 1, "/a")}
    assert visits.visitor_sessions(views.limit(0)).collect() == []
    assert visits.timed_views(views).count() == visits.timed_views(views, "hour").count() == 5


def test_url_parameters(spark):
    # Addresses made up for the test.
    urls = ["/a?x=1&x=2&&y&=z#x=3?x=4", "/b#?no", "/c?x=1=2?q", "/d", "", None, "/e?", "/f?X=%20"]
    found = weblog.url_parameter_usage(spark.createDataFrame([(u,) for u in urls], "url string"))
    assert {tuple(r) for r in found.collect()} == {("x", 3, 2, 3), ("y", 1, 1, 1), ("", 1, 1, 1), ("no", 1, 1, 1), ("X", 1, 1, 1)}


def test_attached_folders_stay_as_they_are(spark, tmp_path):
    import os

    # Two deliveries made up for the test.
    folders = []
    for hour, rows in (("07", 3), ("23", 2)):
        folder = str(tmp_path / f"delivery {hour}")
        spark.range(rows).selectExpr("cast(id AS string) id", "'' url", "cast(null AS string) referer", "'g' guid", "'1' province_id", "'t' track_time").write.parquet(folder)
        folders.append(("20260301", hour, folder))
    before = {f: os.stat(os.path.join(d, f)).st_mtime_ns for _, _, d in folders for f in os.listdir(d)}
    for _ in range(2):
        table = weblog.attach_folders(spark, "attached_test_logs", str(tmp_path / "table"), folders)
    assert table.count() == 5 and weblog.read_partition(spark, "attached_test_logs", "20260301", "07").count() == 3
    spark.sql("DROP TABLE attached_test_logs")
    assert {f: os.stat(os.path.join(d, f)).st_mtime_ns for _, _, d in folders for f in os.listdir(d)} == before
