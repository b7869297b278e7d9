"""Sales reports over order headers, order lines and the calendar.

Join rules shared by every report: a header pairs with every line of the same
order number and with the calendar day of its ``dateid``; text keys match
exactly and null keys never match; repeated rows multiply; money is summed
exactly to the cent.

Scale notes.  Lines are the largest input, so the per-order reports first
reduce them to one row per order with a partial/final aggregate; the join to
headers then shuffles only the headers, because the aggregate's output is
already hash-partitioned on the order number.  Per-item reports join the lines
as they are (one shuffle) and sum per (year, item) with partial sums.  The calendar is a
fixed date dimension (one row per day) and small enough for Spark to broadcast.
Per-year maxima are computed as a small grouped table and joined back, never
as a window partitioned by year, so no task ever holds a whole year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.money import TOTAL, cents, total
from quarry.operators.joins import anti_join
from quarry.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "order_headers"),
        read_table(spark, root, "order_lines"),
        read_table(spark, root, "calendar_days"),
    )


def order_amounts(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Line amounts summed per order number (and any extra keys), cent-exact.

    Lines with a null order number can never join a header and are dropped here.
    """
    keys = ["ordernumber", *extra_keys]
    return (
        lines.where(F.col("ordernumber").isNotNull())
        .groupBy(*keys)
        .agg(F.sum(cents("amount")).alias("order_amount"))
    )


def sales_by_year(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct orders and revenue per calendar year."""
    per_order = order_amounts(lines)
    days = calendar.select("dateid", "theyear")
    joined = headers.select("ordernumber", "dateid").join(per_order, "ordernumber").join(days, "dateid")
    return (
        joined.groupBy(F.col("theyear").alias("the_year"))
        .agg(F.count_distinct("ordernumber").alias("order_count"), total("order_amount").alias("total_amount"))
        .orderBy("the_year")
    )


def sales_order_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue per (dateid, ordernumber) of the header-to-line join."""
    per_order = order_amounts(lines)
    return (
        headers.select("ordernumber", "dateid")
        .join(per_order, "ordernumber")
        .groupBy("dateid", "ordernumber")
        .agg(total("order_amount").alias("sum_of_amount"))
    )


def sales_largest_order_per_year(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Largest single order total of each year, newest year first."""
    totals = sales_order_totals(headers, lines)
    days = calendar.select("dateid", "theyear")
    return (
        totals.join(days, "dateid")
        .groupBy("theyear")
        .agg(F.max("sum_of_amount").alias("max_order_amount"))
        .orderBy(F.col("theyear").desc())
    )


def item_revenue(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue per (theyear, itemid) of the three-way join; a null item is a group.

    An order rarely repeats an item, so pre-aggregating lines per (order, item)
    would shrink them little and cost a shuffle of its own; the lines are
    joined as they are (one shuffle on the order number) and summed per (year,
    item) with map-side partial sums, which also absorb a best-selling item.
    """
    days = calendar.select("dateid", "theyear")
    line_amounts = lines.where(F.col("ordernumber").isNotNull()).select("ordernumber", "itemid", cents("amount").alias("a"))
    return (
        headers.select("ordernumber", "dateid")
        .join(line_amounts, "ordernumber")
        .join(days, "dateid")
        .groupBy("theyear", "itemid")
        .agg(total("a").alias("sum_of_amount"))
    )


def _year_max(items: DataFrame) -> DataFrame:
    # One row per year: bounded by the calendar, so safe to broadcast.
    return items.groupBy("theyear").agg(F.max("sum_of_amount").alias("max_of_year"))


def sales_item_totals_per_year(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue per year and item, with the year's highest item revenue beside it."""
    items = item_revenue(headers, lines, calendar)
    return items.join(F.broadcast(_year_max(items)), "theyear").select(
        "theyear", "itemid", "sum_of_amount", "max_of_year"
    )


def sales_best_item_per_year(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Best-selling items of each year, every item tied for first kept."""
    items = item_revenue(headers, lines, calendar)
    best = items.join(F.broadcast(_year_max(items)), "theyear").where(F.col("sum_of_amount") == F.col("max_of_year"))
    return best.select("theyear", "itemid", F.col("max_of_year").alias("max_of_amount")).orderBy("theyear", "itemid")


def top_k_orders(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k orders with the highest line revenue; ties by order number ascending.

    The sort with a limit plans as a per-partition top-k followed by a merge of
    k rows per partition, so no full sort of the orders happens.
    """
    totals = order_amounts(lines).where(F.col("order_amount").isNotNull())
    top = totals.orderBy(F.col("order_amount").desc(), F.col("ordernumber").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("order_amount").desc(), F.col("ordernumber").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "ordernumber", F.col("order_amount").cast(TOTAL).alias("total"))


def location_month_grid(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every location times every calendar month, with revenue or 0.00.

    The months come from the fixed calendar as one small array (a scalar
    subquery, computed once) exploded on each location row, so the grid is
    built with no join and grows only with the output itself.
    """
    per_order = order_amounts(lines)
    days = calendar.select("dateid", F.col("years").alias("month_id"))
    revenue = (
        headers.select("ordernumber", "locationid", "dateid")
        .where(F.col("locationid").isNotNull())
        .join(per_order, "ordernumber")
        .join(days, "dateid")
        .groupBy("locationid", "month_id")
        .agg(F.sum("order_amount").alias("revenue"))
    )
    locations = headers.select("locationid").where(F.col("locationid").isNotNull()).distinct()
    months = calendar.select(F.array_sort(F.collect_set("years"))).scalar()
    grid = locations.select("locationid", F.explode(months).alias("month_id"))
    return grid.join(revenue, ["locationid", "month_id"], "left").select(
        "locationid",
        F.col("month_id").cast("int"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"),
    )


def order_item_lists(lines: DataFrame) -> DataFrame:
    """Every order's item ids as one sorted list (repeats kept) with its line count."""
    return lines.groupBy("ordernumber").agg(
        F.array_sort(F.collect_list("itemid")).alias("items"), F.count(F.lit(1)).alias("line_count")
    )


def item_peak_line_total(lines: DataFrame) -> DataFrame:
    """Per item, the largest line amount of each order summed over the orders: a two-level aggregate.

    The inner level (per order and item) and the outer level (per item) both
    merge partially before their shuffles, so a best-selling item costs one
    partial row per task at each level.
    """
    peaks = (
        lines.where(F.col("ordernumber").isNotNull())
        .groupBy("itemid", "ordernumber")
        .agg(F.max(cents("amount")).alias("peak"))
    )
    return peaks.groupBy("itemid").agg(total("peak").alias("peak_total"), F.count(F.lit(1)).alias("orders"))


def orders_without_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Header rows whose order number names no line; null order numbers always qualify."""
    return anti_join(headers, lines, ["ordernumber"])


def lines_without_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Line rows whose order number names no header: orphans."""
    return anti_join(lines, headers, ["ordernumber"])


# --- jobs over a data folder -------------------------------------------------


def sales_calendar_rollup(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct orders and revenue per month, quarter and year and for all years, in one pass.

    Columns that a total runs over are null.  An order with headers on several dates counts once in every period that has one.
    """
    days = calendar.select("dateid", "theyear", "quarter", "month")
    joined = headers.select("ordernumber", "dateid").join(order_amounts(lines), "ordernumber").join(days, "dateid")
    return joined.rollup("theyear", "quarter", "month").agg(
        F.count_distinct("ordernumber").alias("order_count"), total("order_amount").alias("total_amount"))


def run_sales_calendar_rollup(spark: SparkSession, root: str) -> DataFrame:
    return sales_calendar_rollup(*_inputs(spark, root))


def run_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_year(*_inputs(spark, root))


def run_sales_order_totals(spark: SparkSession, root: str) -> DataFrame:
    h, lines, _ = _inputs(spark, root)
    return sales_order_totals(h, lines)


def run_sales_largest_order_per_year(spark: SparkSession, root: str) -> DataFrame:
    return sales_largest_order_per_year(*_inputs(spark, root))


def run_sales_item_totals_per_year(spark: SparkSession, root: str) -> DataFrame:
    return sales_item_totals_per_year(*_inputs(spark, root))


def run_sales_best_item_per_year(spark: SparkSession, root: str) -> DataFrame:
    return sales_best_item_per_year(*_inputs(spark, root))


def run_top_k_orders(spark: SparkSession, root: str) -> DataFrame:
    return top_k_orders(read_table(spark, root, "order_lines"))


def run_location_month_grid(spark: SparkSession, root: str) -> DataFrame:
    return location_month_grid(*_inputs(spark, root))


def run_order_item_lists(spark: SparkSession, root: str) -> DataFrame:
    return order_item_lists(read_table(spark, root, "order_lines"))


def run_item_peak_line_total(spark: SparkSession, root: str) -> DataFrame:
    return item_peak_line_total(read_table(spark, root, "order_lines"))


def run_orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    h, lines, _ = _inputs(spark, root)
    return orders_without_lines(h, lines)


def run_lines_without_orders(spark: SparkSession, root: str) -> DataFrame:
    h, lines, _ = _inputs(spark, root)
    return lines_without_orders(h, lines)


# --- SQL stating each result (DuckDB dialect), checked by the tests ------------

SALES_JOIN = """
  order_headers h
  JOIN order_lines l ON h.ordernumber = l.ordernumber
  JOIN calendar_days c ON h.dateid = c.dateid
"""

SALES_BY_YEAR_SQL = f"""
SELECT c.theyear AS the_year,
       count(DISTINCT h.ordernumber) AS order_count,
       CAST(sum(CAST(l.amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_amount
FROM {SALES_JOIN}
GROUP BY c.theyear ORDER BY 1
"""

# Every level by a query of its own.
SALES_CALENDAR_ROLLUP_SQL = "\nUNION ALL\n".join(
    f"""SELECT {columns}, count(DISTINCT h.ordernumber) AS order_count,
       CAST(sum(CAST(l.amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_amount
FROM {SALES_JOIN} {grouping}"""
    for columns, grouping in [
        ("c.theyear, c.quarter, c.month", "GROUP BY 1, 2, 3"), ("c.theyear, c.quarter, NULL", "GROUP BY 1, 2"),
        ("c.theyear, NULL, NULL", "GROUP BY 1"), ("NULL, NULL, NULL", "HAVING count(*) > 0")])

SALES_ORDER_TOTALS_SQL = """
SELECT h.dateid, h.ordernumber,
       CAST(sum(CAST(l.amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS sum_of_amount
FROM order_headers h JOIN order_lines l ON h.ordernumber = l.ordernumber
GROUP BY h.dateid, h.ordernumber
"""

SALES_LARGEST_ORDER_PER_YEAR_SQL = f"""
SELECT c.theyear, max(t.sum_of_amount) AS max_order_amount
FROM ({SALES_ORDER_TOTALS_SQL}) t JOIN calendar_days c ON t.dateid = c.dateid
GROUP BY c.theyear ORDER BY c.theyear DESC
"""

ITEM_REVENUE_SQL = f"""
SELECT c.theyear, l.itemid,
       CAST(sum(CAST(l.amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS sum_of_amount
FROM {SALES_JOIN}
GROUP BY c.theyear, l.itemid
"""

SALES_ITEM_TOTALS_PER_YEAR_SQL = f"""
SELECT theyear, itemid, sum_of_amount, max(sum_of_amount) OVER (PARTITION BY theyear) AS max_of_year
FROM ({ITEM_REVENUE_SQL}) t
"""

SALES_BEST_ITEM_PER_YEAR_SQL = f"""
WITH t AS ({ITEM_REVENUE_SQL})
SELECT t.theyear, t.itemid, t.sum_of_amount AS max_of_amount
FROM t JOIN (SELECT theyear, max(sum_of_amount) m FROM t GROUP BY theyear) y
  ON t.theyear = y.theyear AND t.sum_of_amount = y.m
ORDER BY t.theyear, t.itemid
"""

TOP_K_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, ordernumber ASC) AS INTEGER) AS rank, ordernumber, total
FROM (SELECT ordernumber, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total
      FROM order_lines WHERE ordernumber IS NOT NULL GROUP BY ordernumber) t
WHERE total IS NOT NULL
ORDER BY total DESC, ordernumber ASC
LIMIT 10
"""

LOCATION_MONTH_GRID_SQL = f"""
WITH loc AS (SELECT DISTINCT locationid FROM order_headers WHERE locationid IS NOT NULL),
     mon AS (SELECT DISTINCT years AS month_id FROM calendar_days),
     rev AS (SELECT h.locationid, c.years AS month_id, sum(CAST(l.amount AS DECIMAL(18,2))) AS revenue
             FROM {SALES_JOIN} GROUP BY 1, 2)
SELECT loc.locationid, CAST(mon.month_id AS INTEGER) AS month_id,
       CAST(coalesce(rev.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM loc CROSS JOIN mon
LEFT JOIN rev ON rev.locationid = loc.locationid AND rev.month_id = mon.month_id
"""

ORDER_ITEM_LISTS_SQL = """
SELECT ordernumber,
       list_sort(coalesce(list(itemid) FILTER (WHERE itemid IS NOT NULL), [])) AS items,
       count(*) AS line_count
FROM order_lines GROUP BY ordernumber
"""

ITEM_PEAK_LINE_TOTAL_SQL = """
SELECT itemid, CAST(sum(peak) AS DECIMAL(38,2)) AS peak_total, count(*) AS orders
FROM (SELECT itemid, ordernumber, max(CAST(amount AS DECIMAL(18,2))) AS peak FROM order_lines
      WHERE ordernumber IS NOT NULL GROUP BY 1, 2) t
GROUP BY itemid
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT h.* FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.ordernumber = h.ordernumber)
"""

LINES_WITHOUT_ORDERS_SQL = """
SELECT l.* FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.ordernumber = l.ordernumber)
"""
