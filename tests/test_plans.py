"""Physical plans: pruning and pushdown reach the scans, top-n limits are partial, and no job
evaluates Python per row or builds a cartesian product unless that is its purpose."""

import pytest

from oracle import data_dir

from quarry.plans import cells, messages, sales, slowlog, staff, staff_graph, weblog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_scan_reads_only_needed_columns(spark, sf001):
    p = plan(sales.run_sales_by_year(spark, sf001))
    assert "ReadSchema: struct<ordernumber:string,amount:double>" in p
    assert "IsNotNull(ordernumber)" in p


def test_top_n_limits_before_the_shuffle(spark, sf001):
    p = plan(staff.run_top2_salaries_per_dept(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_key_filters_reach_the_cell_scan(spark, sf001):
    p = plan(cells.run_cells_range_scan(spark, sf001))
    assert "GreaterThanOrEqual(row_key,20260305)" in p and "LessThan(row_key,20260308)" in p
    p = plan(cells.run_cells_get_rows(spark, sf001))
    assert "In(row_key" in p


PURE = [
    sales.run_sales_by_year, sales.run_sales_best_item_per_year, sales.run_location_month_grid,
    staff.run_dept_staff_full_join, staff.run_check_employee_constraints, staff.run_namesake_pairs,
    weblog.run_web_daily_pv_uv, weblog.run_visitor_active_days, weblog.run_status_counts_by_host,
    cells.run_cells_current_state, cells.run_cells_keep_versions, cells.run_cells_snapshot_diff,
    staff_graph.run_graph_degrees, staff_graph.run_graph_triplets, messages.run_word_count,
    slowlog.run_slow_query_digest,
]


@pytest.mark.parametrize("fn", PURE, ids=[f.__name__ for f in PURE])
def test_no_python_rows_and_no_cartesian_product(spark, fn):
    p = plan(fn(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in p, node


def test_partitioned_load_writes_one_file_per_folder(spark, sf001, tmp_path):
    import os

    from quarry.sources.tables import read_table

    views = read_table(spark, sf001, "page_views")
    location = str(tmp_path / "pv")
    weblog.load_partitioned(spark, views, location, "pv_layout_test")
    counts = [len([f for f in names if f.endswith(".parquet")])
              for folder, _, names in os.walk(location) if "hour=" in os.path.basename(folder)]
    assert counts and max(counts) == 1
