"""Sales reports against independent SQL over the same tables."""

import pytest

from oracle import data_dir, assert_same
from quarry.plans import sales

CASES = [
    (sales.run_sales_by_year, sales.SALES_BY_YEAR_SQL),
    (sales.run_sales_calendar_rollup, sales.SALES_CALENDAR_ROLLUP_SQL),
    (sales.run_sales_order_totals, sales.SALES_ORDER_TOTALS_SQL),
    (sales.run_sales_largest_order_per_year, sales.SALES_LARGEST_ORDER_PER_YEAR_SQL),
    (sales.run_sales_item_totals_per_year, sales.SALES_ITEM_TOTALS_PER_YEAR_SQL),
    (sales.run_sales_best_item_per_year, sales.SALES_BEST_ITEM_PER_YEAR_SQL),
    (sales.run_top_k_orders, sales.TOP_K_ORDERS_SQL),
    (sales.run_location_month_grid, sales.LOCATION_MONTH_GRID_SQL),
    (sales.run_order_item_lists, sales.ORDER_ITEM_LISTS_SQL),
    (sales.run_orders_without_lines, sales.ORDERS_WITHOUT_LINES_SQL),
    (sales.run_item_peak_line_total, sales.ITEM_PEAK_LINE_TOTAL_SQL),
    (sales.run_lines_without_orders, sales.LINES_WITHOUT_ORDERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_report_matches_sql(spark, fn, sql, scale):
    
    root = data_dir(scale)
    assert_same(fn(spark, root), root, sql)


def test_sales_by_year_is_ordered(spark, sf001):
    years = [r.the_year for r in sales.run_sales_by_year(spark, sf001).collect()]
    assert years == sorted(years) and len(years) > 0


def test_built_rows_repeats_multiply_and_null_amounts(spark):
    # Small rows built for the test: a repeated header, a null amount, an orphan line.
    h = spark.createDataFrame(
        [("SO1", "L1", "2020-1-1"), ("SO1", "L1", "2020-1-1"), ("SO2", "L2", "2021-1-1"), (None, "L3", "2021-1-1")],
        "ordernumber string, locationid string, dateid string",
    )
    lines = spark.createDataFrame(
        [("SO1", 1, "A", 1, 1.0, 1.10), ("SO2", 1, "B", 1, 1.0, None), ("SO9", 1, "C", 1, 1.0, 5.0)],
        "ordernumber string, rownum int, itemid string, number int, price double, amount double",
    )
    cal = spark.createDataFrame([("2020-1-1", 2020), ("2021-1-1", 2021)], "dateid string, theyear int")
    rows = {r.the_year: r for r in sales.sales_by_year(h, lines, cal).collect()}
    assert str(rows[2020].total_amount) == "2.20" and rows[2020].order_count == 1
    assert rows[2021].total_amount is None and rows[2021].order_count == 1
    assert [r.ordernumber for r in sales.lines_without_orders(h, lines).collect()] == ["SO9"]
    assert sorted(str(r.ordernumber) for r in sales.orders_without_lines(h, lines).collect()) == ["None"]
