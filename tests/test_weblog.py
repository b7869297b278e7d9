"""Tracking-log and access-log jobs against SQL, plus invariants for samples and loads."""

import math
import re

import pytest

from oracle import data_dir, assert_same, duck_rows
from quarry.plans import weblog
from quarry.sources.tables import read_table

CASES = [
    (weblog.run_web_daily_pv, weblog.WEB_DAILY_PV_SQL),
    (weblog.run_web_daily_pv_uv, weblog.WEB_DAILY_PV_UV_SQL),
    (weblog.run_web_province_pv_uv, weblog.WEB_PROVINCE_PV_UV_SQL),
    (weblog.run_visitor_active_days, weblog.VISITOR_ACTIVE_DAYS_SQL),
    (weblog.run_returning_visitors, weblog.RETURNING_VISITORS_SQL),
    (weblog.run_lost_visitors, weblog.LOST_VISITORS_SQL),
    (weblog.run_late_arrivals, weblog.LATE_ARRIVALS_SQL),
    (weblog.run_checkout_funnel, weblog.CHECKOUT_FUNNEL_SQL),
    (weblog.run_event_hour_pv_uv, weblog.EVENT_HOUR_PV_UV_SQL),
    (weblog.run_partitioned_page_views_load, weblog.PARTITIONED_PAGE_VIEWS_LOAD_SQL),
    (weblog.run_routed_province_export, weblog.ROUTED_PROVINCE_EXPORT_SQL),
    (weblog.run_web_hourly_report_etl, weblog.WEB_HOURLY_REPORT_ETL_SQL),
    (weblog.run_access_log_clean, weblog.ACCESS_LOG_CLEAN_SQL),
    (weblog.run_status_counts_by_host, weblog.STATUS_COUNTS_BY_HOST_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weblog_job_matches_sql(spark, fn, sql, scale):
    root = data_dir(scale)
    assert_same(fn(spark, root), root, sql)


def test_approx_uv_within_five_percent(spark, sf001):
    got = {(r.date, r.province_id): r.uv_estimate for r in weblog.run_approx_province_uv(spark, sf001).collect()}
    _, exact = duck_rows(sf001, weblog.WEB_PROVINCE_PV_UV_SQL)
    assert len(got) == len(exact)
    for date, prov, _pv, uv in exact:
        assert abs(got[(date, prov)] - uv) <= 0.05 * uv


def test_sample_fraction_size_and_reproducible(spark, sf001):
    views = read_table(spark, sf001, "page_views")
    n = views.count()
    a = weblog.sample_fraction(views, 0.1, False, 3)
    k = a.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.1 * n)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, weblog.sample_fraction(views, 0.1, False, 3).collect()))
    assert a.exceptAll(views).count() == 0


def test_sample_exact_is_sub_multiset(spark, sf001, tmp_path):
    views = read_table(spark, sf001, "page_views")
    s = weblog.sample_exact(views, 1000, 11)
    rows = s.collect()
    assert len(rows) == 1000
    assert s.exceptAll(views).count() == 0
    assert sorted(map(repr, rows)) == sorted(map(repr, weblog.sample_exact(views, 1000, 11).collect()))
    views.limit(5).write.parquet(str(tmp_path / "tiny"))
    tiny = spark.read.parquet(str(tmp_path / "tiny"))
    assert weblog.sample_exact(tiny, 1000, 1).count() == 5


def test_partition_read_prunes_and_matches(spark, sf001, tmp_path):
    views = read_table(spark, sf001, "page_views")
    table = "pv_prune_test"
    weblog.load_partitioned(spark, views, str(tmp_path / "pv"), table)
    one = weblog.read_partition(spark, table, "20260301", "05")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*20260301[^\]]*05", plan)
    expect = views.where("date = '20260301' AND hour = '05'")
    assert one.select(*views.columns).exceptAll(expect).count() == 0
    assert expect.exceptAll(one.select(*views.columns)).count() == 0


def test_hourly_etl_is_idempotent(spark, sf001, tmp_path):
    views = read_table(spark, sf001, "page_views")
    base = str(tmp_path / "etl")
    first = sorted(map(repr, weblog.hourly_report_etl(spark, views, base, "20260305").collect()))
    second = sorted(map(repr, weblog.hourly_report_etl(spark, views, base, "20260305").collect()))
    assert first == second and first
    loaded = spark.read.parquet(f"{base}/page_views")
    assert loaded.count() == views.where("date = '20260305'").count()


def test_log_time_reads_any_case_and_ignores_zone(spark):
    from quarry.functions.logs import log_time

    df = spark.createDataFrame(
        [("31/Aug/2015:00:04:37 +0800",), ("31/AUG/2015:00:04:37",), ("31/Foo/2015:00:04:37",), ("31/Feb/2015:00:04:37",),
         (None,)], "t string")
    got = [r[0] for r in df.select(log_time("t").cast("string")).collect()]
    assert got == ["2015-08-31 00:04:37", "2015-08-31 00:04:37", None, None, None]


def test_blank_and_quote_rules(spark):
    from quarry.functions.logs import blank_to_null, lower_or_null, strip_quotes

    df = spark.createDataFrame([("  ",), ("",), (None,), ('"Ab"',)], "s string")
    rows = df.select(blank_to_null("s"), lower_or_null("s"), strip_quotes("s")).collect()
    assert [tuple(r) for r in rows] == [(None, "  ", None), (None, None, None), (None, None, None), ('"Ab"', '"ab"', "Ab")]


def test_split_parse_agrees_with_pattern(spark):
    from pyspark.sql import functions as F

    from quarry.functions.logs import ACCESS_LOG_PATTERN

    # Made-up log lines: a good one, a bare field holding a quote, a broken status, a missing field, junk.
    good = '"1.2.3.4" "-" "01/Mar/2026:09:11:44 +0800" "GET / HTTP/1.1" "200" "3004" - "-" "UA x" - "h"'
    quoted_bare = '"1.2.3.4" "-" "01/Mar/2026:09:11:44 +0800" "GET / HTTP/1.1" "200" "3004" a"b "-" "UA" - "h"'
    bad_status = '"1.2.3.4" "-" "01/Mar/2026:09:11:44 +0800" "GET /" "2x0" "3004" - "-" "UA" - "h"'
    short = '"1.2.3.4" "-" "01/Mar/2026:09:11:44 +0800" "GET /" "200" "3004" - "-" "UA" -'
    two_spaces = '"1.2.3.4" "-" "t" "r" "200" "1"  "-" "UA" - "h"'
    df = spark.createDataFrame([(1, good), (2, quoted_bare), (3, bad_status), (4, short), (5, two_spaces), (6, "")],
                               "line_no bigint, line string").withColumn("file_name", F.lit("f"))
    clean, rejects, _ = weblog.parse_access_log(df)
    got = {r.line_no: r for r in clean.collect()}
    expect_ok = {r.line_no for r in df.where(F.col("line").rlike(ACCESS_LOG_PATTERN)).collect()}
    assert set(got) == expect_ok == {1, 2, 5}
    assert got[2].request_body == 'a"b' and got[1].http_user_agent == "UA x" and got[5].request_body is None
    assert {r.line_no for r in rejects.collect()} == {3, 4, 6}


def test_attach_existing_files_as_partition(spark, sf001, tmp_path):
    views = read_table(spark, sf001, "page_views")
    table = "pv_attach_test"
    weblog.load_partitioned(spark, views.where("date <> '20260303'"), str(tmp_path / "pv"), table)
    one_hour = views.where("date = '20260303' AND hour = '07'")
    folder = str(tmp_path / "delivered" / "20260303-07")
    one_hour.drop("date", "hour").write.parquet(folder)
    weblog.attach_partition(spark, table, "20260303", "07", folder)
    got = weblog.read_partition(spark, table, "20260303", "07").select(*views.columns)
    assert got.exceptAll(one_hour).count() == 0 and one_hour.exceptAll(got).count() == 0
    assert spark.table(table).count() == views.where("date <> '20260303'").count() + one_hour.count()


def test_hourly_export_holds_the_report(spark, sf001, tmp_path):
    views = read_table(spark, sf001, "page_views")
    base = str(tmp_path / "etl_export")
    report = weblog.hourly_report_etl(spark, views, base, "20260306")
    export = spark.read.schema("hour STRING, province_id STRING, pv BIGINT, uv BIGINT").option("sep", "\t") \
        .option("nullValue", "").csv(f"{base}/export/date=20260306")
    expect = report.drop("date")
    assert export.exceptAll(expect).count() == 0 and expect.exceptAll(export).count() == 0


def test_blank_line_count_is_reported(spark, odd, tmp_path):
    raw = read_table(spark, odd, "access_logs")
    clean = weblog.run_access_log_clean(spark, odd, str(tmp_path / "al"))
    expect = raw.where("line IS NULL OR NOT line RLIKE '\\\\S'").count()
    assert spark.read.parquet(str(tmp_path / "al" / "counts")).first().blank_lines == expect > 0
    _, rejects, _ = weblog.parse_access_log(raw)
    quarantine = spark.read.parquet(str(tmp_path / "al" / "lines" / "parsed=false")).select(*rejects.columns)
    assert quarantine.exceptAll(rejects).count() == 0 and rejects.exceptAll(quarantine).count() == 0
    assert quarantine.count() + clean.count() == raw.count()


def test_samples_do_not_depend_on_file_splits(spark, sf001):
    views = read_table(spark, sf001, "page_views")
    drawn = [views.transform(weblog.sample_fraction, 0.2, again, 3).collect() for again in (False, True)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        views = read_table(spark, sf001, "page_views")
        for again, rows in zip((False, True), drawn, strict=True):
            assert sorted(map(repr, views.transform(weblog.sample_fraction, 0.2, again, 3).collect())) == sorted(map(repr, rows))
            assert abs(len(rows) - 0.2 * views.count()) < 5 * math.sqrt(0.2 * views.count())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_rerun_drops_vanished_hours(spark, tmp_path):
    rows = [("a", "u", None, "g", "1", None, "20260301", h) for h in ("00", "01", "01")]
    views = spark.createDataFrame(rows, "id string, url string, referer string, guid string, province_id string, track_time string, date string, hour string")
    assert {(r.hour, r.pv) for r in weblog.hourly_report_etl(spark, views, str(tmp_path)).collect()} == {("00", 1), ("01", 2)}
    again = weblog.hourly_report_etl(spark, views.where("hour = '01'"), str(tmp_path))
    assert {(r.hour, r.pv) for r in again.collect()} == {("01", 2)}


def test_host_capacity(spark):
    assert weblog.host_capacity(spark.createDataFrame([], "file_name string, line_no bigint, line string")).first() == (0, 1)
