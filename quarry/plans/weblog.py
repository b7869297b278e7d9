"""Tracking-log and access-log jobs: daily and regional reports, visitors, loads and exports.

The tracking log arrives in ``(date, hour)`` folders and every column is text,
as delivered.  Reports group on the log's own values and correct nothing.

Scale notes.  One crawler visitor can hold a large share of all rows.  Exact
distinct-visitor counts are planned by Spark as a partial aggregate on
(group, visitor) before the shuffle, so the crawler collapses to one row per
task and group; no task ever holds the crawler's raw rows from other tasks.
Filters on ``date`` and ``hour`` reach the Parquet scan and, on partitioned
tables, prune folders.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import strict_date
from quarry.functions.logs import (
    ACCESS_LOG_FIELDS, access_log_fields, access_log_ok, access_log_pieces, blank_to_null, log_time,
)
from quarry.functions.sql_functions import register_url_parameters
from quarry.operators.samples import row_draw
from quarry.session import work_path
from quarry.sources.tables import SCHEMAS, read_table

def _has_url(strict: bool):
    url = F.col("url")
    return url.isNotNull() & (F.length(url) >= 1) if strict else url.isNotNull()


def log_day(col: str = "track_time"):
    """The first 10 characters of the event time as written (NULL stays NULL)."""
    return F.substring(F.col(col), 1, 10)


def web_daily_pv(views: DataFrame) -> DataFrame:
    """Page views per day, leaving out views with a null or empty URL."""
    return views.where(_has_url(True)).groupBy(log_day().alias("day")).agg(F.count(F.lit(1)).alias("pv"))


def web_daily_pv_uv(views: DataFrame) -> DataFrame:
    """Daily page views and distinct visitors, views with an empty URL excluded."""
    return (
        views.where(_has_url(True))
        .groupBy(log_day().alias("day"))
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("guid").alias("uv"))
    )


def web_province_pv_uv(views: DataFrame) -> DataFrame:
    """Views (non-null URL, empty ones included) and distinct visitors per date and province."""
    return views.groupBy("date", "province_id").agg(
        F.count("url").alias("pv"), F.count_distinct("guid").alias("uv")
    )


def approx_province_uv(views: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct visitors per date and province with a HyperLogLog++ sketch.

    The sketch is merged map-side, so each task ships one fixed-size sketch
    per group (about 48 KB at the default relative standard deviation of
    0.5%) whatever the number of visitors.  At that precision a group's error
    beyond 5% is a ten-sigma event.
    """
    return views.groupBy("date", "province_id").agg(
        F.approx_count_distinct("guid", rsd).cast("double").alias("uv_estimate")
    )


def visitor_active_days(views: DataFrame) -> DataFrame:
    """Distinct active days per visitor and month, from event times that begin with a valid date.

    Each row sets bit ``day`` of a 64-bit mask; masks are OR-ed per (visitor,
    month) with map-side partial aggregation and the set bits are counted.
    Unlike a distinct count, this needs no shuffle of (visitor, month, day)
    triples, and a crawler visitor costs one partial mask per task and month.
    """
    date = strict_date(log_day())
    valid = views.where(F.col("guid").isNotNull()).withColumn("_d", date).where(F.col("_d").isNotNull())
    day_bit = F.expr("shiftleft(1L, dayofmonth(_d))")
    return valid.groupBy("guid", F.substring("track_time", 1, 7).alias("month")).agg(
        F.bit_count(F.bit_or(day_bit)).cast("int").alias("active_days")
    )


EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def event_hour(col: str = "track_time") -> F.Column:
    """The hour of an event time written exactly as yyyy-MM-dd HH:mm:ss, zone-free; NULL otherwise."""
    t = F.col(col)

    def part(pos: int, length: int) -> F.Column:
        return F.substring(t, pos, length).try_cast("int")

    hour = F.try_make_timestamp_ntz(years=part(1, 4), months=part(6, 2), days=part(9, 2), hours=part(12, 2),
                                    mins=F.lit(0), secs=F.lit(0).cast("decimal(16,6)"))
    ok = t.rlike(EVENT_TIME_SHAPE) & (part(15, 2) < 60) & (part(18, 2) < 60)
    return F.when(ok, hour)


def late_arrivals(views: DataFrame) -> DataFrame:
    """Per arrival date: rows, rows with a readable event time, rows whose event hour lies before
    the (date, hour) folder they arrived in, and the largest such lateness in hours.

    The hourly load of a day misses these rows' true hours; the report sizes that gap.
    """
    folder_hour = F.try_make_timestamp_ntz(
        years=F.substring("date", 1, 4).try_cast("int"), months=F.substring("date", 5, 2).try_cast("int"),
        days=F.substring("date", 7, 2).try_cast("int"), hours=F.col("hour").try_cast("int"), mins=F.lit(0),
        secs=F.lit(0).cast("decimal(16,6)"),
    )
    timed = views.select("date", event_hour().alias("ev"), folder_hour.alias("fh"))
    late = F.timestamp_diff("HOUR", F.col("ev"), F.col("fh"))
    return timed.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ev").alias("parsed"),
        F.count_if(late > 0).alias("late"),
        F.max(F.when(late > 0, late)).alias("max_late_hours"),
    )


def event_hour_pv_uv(views: DataFrame) -> DataFrame:
    """Views (non-null URL) and distinct visitors per event hour, whatever folder the rows arrived in.

    Rows without a readable event time are left out; late rows count in the
    hour they happened, not the hour they were delivered.
    """
    timed = views.withColumn("event_hour", event_hour()).where(F.col("event_hour").isNotNull())
    return timed.groupBy("event_hour").agg(F.count("url").alias("pv"), F.count_distinct("guid").alias("uv"))


def _first_dates(views: DataFrame, n: int, last: bool = False) -> list[str]:
    # The distinct partition dates are few (one per day), so collecting n of them is bounded.
    order = F.col("date").desc() if last else F.col("date").asc()
    return [r.date for r in views.select("date").distinct().orderBy(order).limit(n).collect()]


def returning_visitors(views: DataFrame, day_a: str | None = None, day_b: str | None = None) -> DataFrame:
    """Distinct visitors seen on both log dates (defaults: the first two dates present)."""
    if day_a is None or day_b is None:
        firsts = _first_dates(views, 2)
        day_a = day_a or firsts[0]
        day_b = day_b or firsts[-1]

    def seen_on(day: str) -> DataFrame:
        return views.where((F.col("date") == day) & F.col("guid").isNotNull()).select("guid")

    return seen_on(day_a).intersect(seen_on(day_b))


def lost_visitors(views: DataFrame, day_a: str | None = None, day_b: str | None = None) -> DataFrame:
    """Visitors seen on date A but on no row of date B (a null visitor is a value)."""
    if day_a is None:
        day_a = _first_dates(views, 1)[0]
    if day_b is None:
        day_b = _first_dates(views, 1, last=True)[0]
    a = views.where(F.col("date") == day_a).select("guid")
    b = views.where(F.col("date") == day_b).select("guid")
    return a.subtract(b)


def sample_fraction(views: DataFrame, fraction: float = 0.1, with_replacement: bool = False, seed: int = 7) -> DataFrame:
    """About ``fraction`` of the rows of a table read from files, drawn independently of each other.

    The draw depends on the seed and the row's place in its file, however the files are split into tasks.
    """
    draw = row_draw(seed)
    if not with_replacement:
        return views.where(draw < fraction)
    # With replacement the number of copies follows a Poisson distribution.
    shares = [math.exp(-fraction) * fraction**k / math.factorial(k) for k in range(30)]
    copies = sum(((draw >= sum(shares[:k + 1])).cast("int") for k in range(29)), F.lit(0))
    return views.select("*", copies.alias("_copies")).where("_copies > 0").select(
        *views.columns, F.explode(F.array_repeat(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy")


def sample_exact(df: DataFrame, n: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of a table read from files, chosen without replacement.

    The draw depends only on the seed and the row's place in its file, so
    reruns pick the same rows and equal rows are drawn apart.  The sort with a
    limit runs as a per-task top-n and a merge of n rows per task.
    """
    placed = df.select("*", row_draw(seed).alias("_draw"), F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return placed.orderBy("_draw", "_file", "_row").limit(n).select(*df.columns)


# --- loads and exports -------------------------------------------------------


def load_partitioned(spark: SparkSession, views: DataFrame, location: str, table: str) -> DataFrame:
    """Create an external table partitioned by (date, hour) at ``location`` and load the rows.

    Each row lands in the folder named by its own date and hour; null values go
    to the default partition.  The rebalance hint clusters rows by folder
    before writing, so each folder gets a few large files instead of one file
    per task, and adaptive execution splits a folder that is too big for one task.
    """
    (views.hint("rebalance", "date", "hour").write.mode("errorifexists").partitionBy("date", "hour")
     .option("path", location).saveAsTable(table))
    return spark.table(table)


def attach_partition(spark: SparkSession, table: str, date: str, hour: str, location: str) -> None:
    """Attach files already written at ``location`` as the (date, hour) partition of ``table``.

    The files are not moved or copied; the table's catalog entry points at them.
    """
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (date = '{date}', hour = '{hour}') LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def attach_folders(spark: SparkSession, table: str, location: str, folders: list[tuple[str, str, str]]) -> DataFrame:
    """A table over folders of tracking logs where they lie: ``folders`` has (date, hour, folder) for each delivery.

    The table is created at the empty folder ``location`` if it doesn't exist.  No file is copied, moved or changed, attaching a
    folder again changes nothing, and dropping the table leaves the files.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({SCHEMAS['page_views']}) USING parquet PARTITIONED BY (date, hour) LOCATION '{location}'")
    for start in range(0, len(folders), 500):
        parts = " ".join(f"PARTITION (date = '{date}', hour = '{hour}') LOCATION '{folder}'" for date, hour, folder in folders[start:start + 500])
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def url_parameter_usage(views: DataFrame) -> DataFrame:
    """How often each parameter of page addresses is used, on how many views, and with how many values."""
    register_url_parameters(views.sparkSession)
    return views.sparkSession.sql("""
        SELECT name, count(*) AS uses, count_if(first) AS views, count(DISTINCT value) AS distinct_values
        FROM (SELECT url_parameters(url) AS parameters FROM {views}) LATERAL VIEW inline(parameters) p GROUP BY name""", views=views)


def read_partition(spark: SparkSession, table: str, date: str, hour: str) -> DataFrame:
    """Rows of one (date, hour) partition; the filter prunes every other folder."""
    return spark.table(table).where((F.col("date") == date) & (F.col("hour") == hour))


def partition_sizes(table: DataFrame) -> DataFrame:
    """Rows and distinct visitors of every (date, hour) partition."""
    return table.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("guid").alias("guids"))


def routed_export(views: DataFrame, target: str, key: str = "province_id") -> None:
    """Write every row, unchanged, under the folder of its ``key`` value (null to the default folder).

    Rows are rebalanced by the key first: a few files per folder, hot folders split across tasks.
    """
    views.hint("rebalance", key).write.mode("errorifexists").partitionBy(key).parquet(target)


def read_routed(spark: SparkSession, target: str) -> DataFrame:
    """Read a routed export back with the declared tracking-log types."""
    return spark.read.schema(SCHEMAS["page_views"]).parquet(target)


def hourly_report_etl(spark: SparkSession, views: DataFrame, base: str, day: str | None = None) -> DataFrame:
    """Daily batch for day D: load D into an hour-partitioned table, report, export.

    * D's rows replace D's partitions of ``{base}/page_views`` ;
      the input is only read.
    * The report by hour and province replaces D's partition of ``{base}/report``.
    * The report is exported as tab-separated text to ``{base}/export/date=D``,
      replacing that day's export.
    Running the job twice for D leaves the same table, report and export.
    Only day D's partitions and export, which this job itself writes, are
    ever replaced; other days and the input are never touched.
    """
    if day is None:
        day = views.agg(F.max("date")).first()[0]
    day_rows = views.where(F.col("date") == day)
    # The day's whole folder is replaced, so an hour that the input no longer has goes too.
    (day_rows.drop("date").hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("hour").parquet(f"{base}/page_views/date={day}"))
    loaded = spark.read.schema(SCHEMAS["page_views"]).parquet(f"{base}/page_views").where(F.col("date") == day)
    report = loaded.groupBy("date", "hour", "province_id").agg(
        F.count("url").alias("pv"), F.count_distinct("guid").alias("uv")
    )
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(f"{base}/report"))
    stored = spark.read.schema(REPORT_SCHEMA).parquet(f"{base}/report").where(F.col("date") == day)
    (stored.drop("date").write.mode("overwrite").option("sep", "\t").option("nullValue", "")
     .csv(f"{base}/export/date={day}"))
    return stored.select("date", "hour", "province_id", "pv", "uv")


REPORT_SCHEMA = "hour STRING, province_id STRING, pv BIGINT, uv BIGINT, date STRING"


# --- access log --------------------------------------------------------------


def _flagged_lines(raw: DataFrame) -> tuple[DataFrame, Observation]:
    """Lines with their pieces and whether they parse, and an observation that counts blank lines.

    The observation also keeps filters on the match flag above the projection
    that splits each line once, so the split is never repeated inside a
    pushed-down filter.
    """
    line = F.col("line")
    split = raw.withColumn("_parts", access_log_pieces(line))
    flagged = split.withColumn("_ok", access_log_ok(line, F.col("_parts")))
    blanks = Observation()
    return flagged.observe(
        blanks, F.count_if(~F.coalesce(line.rlike(r"\S"), F.lit(False))).alias("blank_lines")), blanks


def _clean_fields(parsed: DataFrame, *others: str) -> DataFrame:
    """The eleven fields of parsing lines (blank values as NULL) and ``log_time``, beside ``others``."""
    raw_fields = parsed.select(*others, *access_log_fields(F.col("line"), F.col("_parts")))
    fields = [blank_to_null(name).alias(name) for name in ACCESS_LOG_FIELDS]
    return raw_fields.select(*others, *fields).withColumn("log_time", log_time("time_local"))


def parse_access_log(raw: DataFrame) -> tuple[DataFrame, DataFrame, Observation]:
    """Split raw access-log lines into clean rows and quarantined lines.

    Clean rows carry file_name, line_no, the eleven fields (blank values as
    NULL) and ``log_time``.  Quarantined rows carry file_name, line_no and the
    line as read.  The returned observation counts blank lines.
    """
    flagged, blanks = _flagged_lines(raw)
    rejects = flagged.where(~F.col("_ok")).select("file_name", "line_no", "line")
    return _clean_fields(flagged.where("_ok"), "file_name", "line_no"), rejects, blanks


def access_log_clean(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Parse every line once, write the outcome under ``target`` and read the clean rows back.

    ``target/lines`` has one folder per outcome: ``parsed=true`` holds the
    clean rows, ``parsed=false`` the quarantined lines as read.
    ``target/counts`` holds the number of blank lines.
    """
    flagged, blanks = _flagged_lines(raw)
    rejected = flagged.withColumn("rejected", F.when(~F.col("_ok"), F.col("line"))).withColumn("parsed", F.col("_ok"))
    lines = _clean_fields(rejected, "file_name", "line_no", "parsed", "rejected")
    only_parsed = [F.when(F.col("parsed"), F.col(c)).alias(c) for c in [*ACCESS_LOG_FIELDS, "log_time"]]
    lines = lines.select("file_name", "line_no", "parsed", *only_parsed, F.col("rejected").alias("line"))
    lines.write.partitionBy("parsed").parquet(f"{target}/lines")
    spark.createDataFrame([(blanks.get["blank_lines"],)], "blank_lines bigint").write.parquet(f"{target}/counts")
    stored = spark.read.schema(lines.schema).parquet(f"{target}/lines")
    return stored.where("parsed").drop("parsed", "line")


def status_counts_by_host(raw: DataFrame) -> DataFrame:
    """Per host of the parsed lines, a map from status text to request count.

    Counts are first reduced per (host, status); only those few rows per host
    are gathered into the map.
    """
    clean, _, _ = parse_access_log(raw)
    per_status = clean.groupBy("host", "status").agg(F.count(F.lit(1)).alias("n"))
    return per_status.groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("status", "n"))).alias("statuses")
    )


def host_capacity(raw: DataFrame, spare: int = 1) -> DataFrame:
    """Requests per hour that the servers must handle if all hosts peak together.

    A host's peak is its busiest clock hour.  Every host adds its peak and
    ``spare`` requests, and ``spare`` is added once more for the whole.
    """
    clean, _, _ = parse_access_log(raw)
    hours = clean.where("log_time is not null and host is not null").groupBy(
        "host", F.date_trunc("hour", "log_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    peaks = hours.groupBy("host").agg(F.max("n").alias("peak"))
    total = F.coalesce(F.sum(F.col("peak") + spare), F.lit(0)) + spare
    return peaks.agg(F.count(F.lit(1)).alias("hosts"), total.cast("bigint").alias("capacity"))


FUNNEL = ("%/item%", "%/cart%", "%/order/confirm%", "%/order/pay%")


def checkout_funnel(views: DataFrame, patterns: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Visitors who reach each stage of the checkout, having passed the earlier ones in order.

    Each stage keeps a visitor's earliest time of getting there, so only one
    row per visitor moves on, however many pages a visitor views.
    """
    exact = F.col("track_time").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")
    time = F.when(exact, F.try_to_timestamp("track_time", F.lit("yyyy-MM-dd HH:mm:ss")))
    timed = views.select("guid", "url", time.alias("at")).where("guid is not null and url is not null and at is not null")
    reached, stages = None, []
    for stage, pattern in enumerate(patterns, start=1):
        seen = timed.where(F.col("url").like(pattern)).select("guid", "at")
        if reached is not None:
            seen = seen.join(reached, "guid").where(F.col("at") >= F.col("since")).select("guid", "at")
        reached = seen.groupBy("guid").agg(F.min("at").alias("since"))
        stages.append(reached.agg(F.lit(stage).alias("stage"), F.lit(pattern).alias("pattern"), F.count(F.lit(1)).alias("visitors")))
    counts = reduce(DataFrame.union, stages)
    before = F.lag("visitors").over(Window.orderBy("stage"))  # one row per stage
    share = F.when(before > 0, F.col("visitors") / before)
    return counts.withColumn("share", share)


# --- jobs over a data folder -------------------------------------------------


def run_url_parameter_usage(spark: SparkSession, root: str) -> DataFrame:
    return url_parameter_usage(_views(spark, root))


def run_host_capacity_plan(spark, root):
    return host_capacity(read_table(spark, root, "access_logs"))


def run_checkout_funnel(spark, root):
    return checkout_funnel(_views(spark, root))


def _views(spark, root):
    return read_table(spark, root, "page_views")


def run_web_daily_pv(spark, root):
    return web_daily_pv(_views(spark, root))


def run_web_daily_pv_uv(spark, root):
    return web_daily_pv_uv(_views(spark, root))


def run_web_province_pv_uv(spark, root):
    return web_province_pv_uv(_views(spark, root))


def run_approx_province_uv(spark, root):
    return approx_province_uv(_views(spark, root))


def run_visitor_active_days(spark, root):
    return visitor_active_days(_views(spark, root))


def run_returning_visitors(spark, root):
    return returning_visitors(_views(spark, root))


def run_lost_visitors(spark, root):
    return lost_visitors(_views(spark, root))


def run_late_arrivals(spark, root):
    return late_arrivals(_views(spark, root))


def run_event_hour_pv_uv(spark, root):
    return event_hour_pv_uv(_views(spark, root))


def run_sample_fraction_views(spark, root):
    return sample_fraction(_views(spark, root))


def run_sample_exact_views(spark, root):
    return sample_exact(_views(spark, root))


def run_partitioned_page_views_load(spark: SparkSession, root: str) -> DataFrame:
    location = work_path(spark, "page_views_partitioned")
    table = "page_views_" + location.rsplit("-", 1)[-1]
    loaded = load_partitioned(spark, _views(spark, root), location, table)
    return partition_sizes(loaded)


def run_routed_province_export(spark: SparkSession, root: str) -> DataFrame:
    target = work_path(spark, "page_views_by_province")
    routed_export(_views(spark, root), target)
    return read_routed(spark, target).groupBy("province_id").agg(F.count(F.lit(1)).alias("rows"))


def run_web_hourly_report_etl(spark: SparkSession, root: str) -> DataFrame:
    return hourly_report_etl(spark, _views(spark, root), work_path(spark, "hourly_etl"))


def run_access_log_clean(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Clean rows of the access log; quarantined lines and the blank-line count stay in ``folder``."""
    return access_log_clean(spark, read_table(spark, root, "access_logs"), folder or work_path(spark, "access_log"))


def run_status_counts_by_host(spark, root):
    return status_counts_by_host(read_table(spark, root, "access_logs"))


# --- SQL stating each result (DuckDB dialect), checked by the tests ------------

WEB_DAILY_PV_SQL = """
SELECT substr(track_time, 1, 10) AS day, count(*) AS pv FROM page_views
WHERE url IS NOT NULL AND length(url) >= 1 GROUP BY 1
"""

WEB_DAILY_PV_UV_SQL = """
SELECT substr(track_time, 1, 10) AS day, count(*) AS pv, count(DISTINCT guid) AS uv FROM page_views
WHERE url IS NOT NULL AND length(url) >= 1 GROUP BY 1
"""

WEB_PROVINCE_PV_UV_SQL = """
SELECT date, province_id, count(url) AS pv, count(DISTINCT guid) AS uv FROM page_views GROUP BY 1, 2
"""

VISITOR_ACTIVE_DAYS_SQL = """
SELECT guid, substr(track_time, 1, 7) AS month, CAST(count(DISTINCT substr(track_time, 1, 10)) AS INTEGER) AS active_days
FROM page_views
WHERE guid IS NOT NULL
  AND regexp_full_match(substr(track_time, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
  AND try_strptime(substr(track_time, 1, 10), '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""

RETURNING_VISITORS_SQL = """
WITH d AS (SELECT DISTINCT date FROM page_views ORDER BY date LIMIT 2),
     p AS (SELECT min(date) AS a, max(date) AS b FROM d)
SELECT guid FROM page_views, p WHERE date = p.a AND guid IS NOT NULL
INTERSECT
SELECT guid FROM page_views, p WHERE date = p.b AND guid IS NOT NULL
"""

LOST_VISITORS_SQL = """
WITH p AS (SELECT min(date) AS a, max(date) AS b FROM page_views)
SELECT guid FROM page_views, p WHERE date = p.a
EXCEPT
SELECT guid FROM page_views, p WHERE date = p.b
"""

LATE_ARRIVALS_SQL = """
WITH t AS (
  SELECT date,
         CASE WHEN regexp_full_match(track_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN date_trunc('hour', try_strptime(track_time, '%Y-%m-%d %H:%M:%S')) END AS ev,
         try_strptime(date || hour, '%Y%m%d%H') AS fh
  FROM page_views)
SELECT date, count(*) AS rows, count(ev) AS parsed,
       count(*) FILTER (WHERE date_diff('hour', ev, fh) > 0) AS late,
       max(CASE WHEN date_diff('hour', ev, fh) > 0 THEN date_diff('hour', ev, fh) END) AS max_late_hours
FROM t GROUP BY date
"""

EVENT_HOUR_PV_UV_SQL = """
SELECT date_trunc('hour', try_strptime(track_time, '%Y-%m-%d %H:%M:%S'))::TIMESTAMP AS event_hour,
       count(url) AS pv, count(DISTINCT guid) AS uv
FROM page_views
WHERE regexp_full_match(track_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
  AND try_strptime(track_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1
"""

PARTITIONED_PAGE_VIEWS_LOAD_SQL = """
SELECT date, hour, count(*) AS rows, count(DISTINCT guid) AS guids FROM page_views GROUP BY 1, 2
"""

ROUTED_PROVINCE_EXPORT_SQL = "SELECT province_id, count(*) AS rows FROM page_views GROUP BY 1"

WEB_HOURLY_REPORT_ETL_SQL = """
SELECT date, hour, province_id, count(url) AS pv, count(DISTINCT guid) AS uv FROM page_views
WHERE date = (SELECT max(date) FROM page_views) GROUP BY 1, 2, 3
"""

_AL = '"([^"]*)" "([^"]*)" "([^"]*)" "([^"]*)" "(\\d+)" "(\\d+)" ([^ ]*) "([^"]*)" "([^"]*)" ([^ ]*) "([^"]*)"'
# DuckDB extracts at most nine groups, so the last five fields come from a pattern that skips the first six.
_AL_TAIL = '^(?:"[^"]*" ){4}(?:"\\d+" ){2}([^ ]*) "([^"]*)" "([^"]*)" ([^ ]*) "([^"]*)"$'


def _al_field(i: int) -> str:
    raw = f"regexp_extract(line, '^{_AL}$', {i})" if i <= 6 else f"regexp_extract(line, '{_AL_TAIL}', {i - 6})"
    return f"CASE WHEN regexp_matches({raw}, '\\S') THEN {raw} END"


ACCESS_LOG_CLEAN_SQL = (
    "WITH p AS (SELECT file_name, line_no, "
    + ", ".join(f"{_al_field(i + 1)} AS {name}" for i, name in enumerate(ACCESS_LOG_FIELDS))
    + f" FROM access_logs WHERE regexp_full_match(line, '{_AL}')) "
    "SELECT p.*, CASE WHEN regexp_full_match(substr(time_local, 1, 20), "
    "'\\d{2}/[A-Za-z]{3}/\\d{4}:\\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(substr(time_local, 1, 3) || upper(substr(time_local, 4, 1)) || lower(substr(time_local, 5, 2))"
    " || substr(time_local, 7, 14), '%d/%b/%Y:%H:%M:%S') END AS log_time FROM p"
)

STATUS_COUNTS_BY_HOST_SQL = f"""
WITH p AS (SELECT {_al_field(11)} AS host, {_al_field(5)} AS status
           FROM access_logs WHERE regexp_full_match(line, '{_AL}')),
     c AS (SELECT host, status, count(*) AS n FROM p GROUP BY 1, 2)
SELECT host, map_from_entries(list(struct_pack(k := status, v := n))) AS statuses FROM c GROUP BY host
"""

CHECKOUT_FUNNEL_SQL = """
WITH v AS (SELECT guid, url, try_strptime(track_time, '%Y-%m-%d %H:%M:%S') t FROM page_views
  WHERE guid IS NOT NULL AND url IS NOT NULL AND regexp_full_match(track_time, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')),
a AS (SELECT guid, min(t) t FROM v WHERE t IS NOT NULL AND contains(url, '/item') GROUP BY 1),
b AS (SELECT guid, min(v.t) t FROM v JOIN a USING (guid) WHERE v.t >= a.t AND contains(url, '/cart') GROUP BY 1),
c AS (SELECT guid, min(v.t) t FROM v JOIN b USING (guid) WHERE v.t >= b.t AND contains(url, '/order/confirm') GROUP BY 1),
d AS (SELECT guid, min(v.t) t FROM v JOIN c USING (guid) WHERE v.t >= c.t AND contains(url, '/order/pay') GROUP BY 1),
n AS (SELECT 1 stage, '%/item%' pattern, count(*) visitors FROM a UNION ALL SELECT 2, '%/cart%', count(*) FROM b
  UNION ALL SELECT 3, '%/order/confirm%', count(*) FROM c UNION ALL SELECT 4, '%/order/pay%', count(*) FROM d)
SELECT *, visitors / nullif(lag(visitors) OVER (ORDER BY stage), 0) AS share FROM n
"""

URL_PARAMETER_USAGE_SQL = r"""
WITH v AS (SELECT row_number() OVER () AS n, url FROM page_views WHERE contains(url, '?')),
p AS (SELECT n, unnest(string_split(string_split(url[strpos(url, '?') + 1:], '#')[1], '&')) AS piece FROM v),
q AS (SELECT n, string_split(piece, '=')[1] AS name, CASE WHEN contains(piece, '=') THEN piece[strpos(piece, '=') + 1:] ELSE '' END AS value FROM p WHERE piece <> '')
SELECT name, count(*) AS uses, count(DISTINCT n) AS views, count(DISTINCT value) AS distinct_values FROM q GROUP BY name
"""
