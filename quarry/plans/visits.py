"""Visitor jobs over the tracking log: visits, return rates, and the links that bring paying visitors.

One crawler can hold a tenth of all rows, so a visitor's views are dealt out by
slices of time.  Only what a slice leaves, such as its visits or its last link,
comes together by visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import exact_time
from quarry.operators.asof import latest_before
from quarry.session import work_path
from quarry.sources.tables import read_table


def timed_views(views: DataFrame, slice_unit: str | None = None) -> DataFrame:
    """Views with a visitor, a url and an exact time, as ``guid``, ``url`` and ``at``; repeated rows count once.

    With ``slice_unit`` they also have the start of their ``slice`` of time, and a visitor's views of one slice lie in
    one task, sorted by time.  So one shuffle and one sort find the repeated rows and serve all work within a slice.
    """
    known = views.where(F.col("guid").isNotNull() & F.col("url").isNotNull())
    timed = known.withColumn("at", exact_time("track_time")).where("at is not null").drop("track_time")
    if not slice_unit:
        return timed.distinct().select("guid", "url", "at")
    sliced = timed.withColumn("slice", F.date_trunc(slice_unit, "at")).repartition("guid", "slice")
    order = ["guid", "slice", "at"]
    copies = Window.partitionBy(*order, *[c for c in sliced.columns if c not in order]).orderBy("at")
    return sliced.withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("guid", "url", "at", "slice")


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str, pause: str, name: str) -> DataFrame:
    """Number rows within ``keys`` so that a row shares its number with the one before unless ``pause`` lies between."""
    order = Window.partitionBy(*keys).orderBy(start)
    new = F.col(start) >= F.lag(end).over(order) + F.expr(f"interval {pause}")
    return rows.withColumn("_new", F.coalesce(new, F.lit(False)).cast("int")).withColumn(name, F.sum("_new").over(order)).drop("_new")


def _joined(visits: DataFrame, keys: list[str], pause: str) -> DataFrame:
    """Join visits with equal ``keys`` unless ``pause`` lies between the end of one and the start of the next.

    Only the first and the last row of a joined visit are needed: the first has its start and ``entry_url``, the last
    its end, and the running totals of both give its views.  The rows stay sorted by time throughout.
    """
    order = Window.partitionBy(*keys).orderBy("visit_start")
    numbered = _numbered(visits, keys, "visit_start", "visit_end", pause, "visit")
    ends = numbered.select(
        "*", (~F.lag("visit").over(order).eqNullSafe(F.col("visit"))).alias("is_first"),
        (~F.lead("visit").over(order).eqNullSafe(F.col("visit"))).alias("is_last"),
        F.sum("views").over(order).alias("total")).where("is_first or is_last")

    def of_last(column: str) -> F.Column:
        return F.when(F.col("is_last"), F.col(column)).otherwise(F.lead(column).over(order))

    joined = ends.withColumns({"visit_end": of_last("visit_end"), "views": of_last("total") - F.col("total") + F.col("views")})
    return joined.where("is_first").select("guid", "visit_start", "visit_end", "views", "entry_url")


def visitor_sessions(views: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Visits: a visitor's views with less than ``pause`` between each and the next.

    Visits are built within each hour and then joined where they go on in the next one.  ``pause`` is at least a
    minute, so an hour leaves at most 60 visits of a visitor to join.
    """
    seconds = timed_views(views, "hour").where("url <> ''").groupBy("guid", "slice", "at").agg(
        F.col("at").alias("visit_start"), F.col("at").alias("visit_end"), F.count(F.lit(1)).alias("views"), F.min("url").alias("entry_url"))
    return _joined(_joined(seconds, ["guid", "slice"], pause), ["guid"], pause)


def daily_visits(visits: DataFrame) -> DataFrame:
    """Visits by the day they start on, and those of a single view."""
    return visits.groupBy(F.to_date("visit_start").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("views") == 1).alias("single_view_visits"))


def write_visits(views: DataFrame, target: str) -> DataFrame:
    """Write the tables ``target/visits`` and ``target/daily`` and return the visits."""
    spark = views.sparkSession
    visitor_sessions(views).write.parquet(f"{target}/visits")
    visits = spark.read.parquet(f"{target}/visits")
    daily_visits(visits).write.parquet(f"{target}/daily")
    return visits


def visitor_retention(views: DataFrame) -> DataFrame:
    """How many of the visitors who first came on a day come back a number of days later."""
    days = timed_views(views).where("url <> ''").select("guid", F.to_date("at").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("guid"))  # one row per visitor and day
    later = days.withColumn("first_day", first).withColumn("days_later", F.date_diff("day", "first_day"))
    counts = later.groupBy("first_day", "days_later").agg(F.count(F.lit(1)).alias("visitors"))
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("visitors") / everyone)


def link_source(url: str = "url") -> F.Column:
    """What follows ``from=`` in the first parameter that begins so; null if it is missing or empty."""
    parameters = F.regexp_extract(url, r"^[^?]*\?([^#]*)", 1)
    tagged = F.filter(F.split(parameters, "&"), lambda p: p.startswith("from="))
    return F.nullif(F.substr(F.get(tagged, F.lit(0)), F.lit(len("from=") + 1)), F.lit(""))


def payment_attribution(views: DataFrame, payment: str = "/order/pay") -> DataFrame:
    """Views, visitors and payments by link source; a payment goes to the last source its visitor came through."""
    sourced = timed_views(views).withColumn("source", link_source())
    paid = sourced.where(F.col("url").contains(payment)).select("guid", "at")
    arrivals = sourced.where("source is not null").groupBy("guid", "at").agg(F.min("source").alias("source"))
    credited = latest_before(paid, arrivals, "guid", "at", "arrival", same_time=True, slice_unit="day")
    payments = credited.groupBy(F.col("arrival.source").alias("source")).agg(F.count(F.lit(1)).alias("payments"))
    seen = sourced.groupBy("source").agg(F.count(F.lit(1)).alias("views"), F.count_distinct("guid").alias("visitors"))
    both = seen.select("*", F.lit(0).alias("payments")).unionByName(payments.select("source", F.lit(0).alias("views"), F.lit(0).alias("visitors"), "payments"))
    return both.groupBy("source").agg(*[F.sum(c).alias(c) for c in ("views", "visitors", "payments")])


def run_visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    return write_visits(read_table(spark, root, "page_views"), work_path(spark, "visits"))


def run_visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    return visitor_retention(read_table(spark, root, "page_views"))


def run_payment_attribution(spark: SparkSession, root: str) -> DataFrame:
    return payment_attribution(read_table(spark, root, "page_views"))


# --- SQL stating each result (DuckDB dialect), checked by the tests ------------

TIMED_VIEWS_SQL = r"""
timed AS (
  SELECT guid, url, try_strptime(track_time, '%Y-%m-%d %H:%M:%S') AS seen FROM (SELECT DISTINCT * FROM page_views)
  WHERE guid IS NOT NULL AND url IS NOT NULL AND regexp_full_match(track_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    AND try_strptime(track_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

VISITOR_SESSIONS_SQL = f"""
WITH {TIMED_VIEWS_SQL},
marked AS (SELECT *, coalesce(seen >= lag(seen) OVER (PARTITION BY guid ORDER BY seen) + INTERVAL 30 MINUTE, true)::int AS new FROM timed WHERE url <> ''),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY guid ORDER BY seen, new DESC ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT guid, min(seen) AS visit_start, max(seen) AS visit_end, count(*) AS views, arg_min(url, (seen, url)) AS entry_url
FROM numbered GROUP BY guid, visit
"""

VISITOR_RETENTION_SQL = f"""
WITH {TIMED_VIEWS_SQL},
days AS (SELECT DISTINCT guid, seen::date AS day FROM timed WHERE url <> ''),
firsts AS (SELECT guid, min(day) AS first_day FROM days GROUP BY guid)
SELECT first_day, (day - first_day)::int AS days_later, count(*) AS visitors,
       count(*) / (SELECT count(*) FROM firsts f WHERE f.first_day = firsts.first_day) AS share
FROM days JOIN firsts USING (guid) GROUP BY 1, 2
"""

PAYMENT_ATTRIBUTION_SQL = rf"""
WITH {TIMED_VIEWS_SQL},
sourced AS (SELECT *, nullif(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: starts_with(p, 'from='))[1][6:], '') AS source FROM timed),
paid AS (SELECT (SELECT s.source FROM sourced s WHERE s.guid = p.guid AND s.seen <= p.seen AND s.source IS NOT NULL ORDER BY s.seen DESC, s.source LIMIT 1) AS source
         FROM sourced p WHERE contains(url, '/order/pay'))
SELECT source, count(*) AS views, count(DISTINCT guid) AS visitors,
       (SELECT count(*) FROM paid WHERE paid.source IS NOT DISTINCT FROM sourced.source) AS payments
FROM sourced GROUP BY source
"""
