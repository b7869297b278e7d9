"""Staff jobs against independent SQL, plus built-row cases for ties, nulls and cycles."""

import pytest

from oracle import data_dir, assert_same
from quarry.plans import staff

CASES = [
    (staff.run_salary_stats_by_dept, staff.SALARY_STATS_BY_DEPT_SQL),
    (staff.run_top2_salaries_per_dept, staff.TOP2_SALARIES_PER_DEPT_SQL),
    (staff.run_highest_paid_per_dept, staff.HIGHEST_PAID_PER_DEPT_SQL),
    (staff.run_highest_paid_overall, staff.HIGHEST_PAID_OVERALL_SQL),
    (staff.run_dept_staff_full_join, staff.DEPT_STAFF_FULL_JOIN_SQL),
    (staff.run_dept_staff_unmatched, staff.DEPT_STAFF_UNMATCHED_SQL),
    (staff.run_dept_staff_cogroup, staff.DEPT_STAFF_COGROUP_SQL),
    (staff.run_managers_in_staff, staff.MANAGERS_IN_STAFF_SQL),
    (staff.run_namesake_pairs, staff.NAMESAKE_PAIRS_SQL),
    (staff.run_staff_dept_manager_chain, staff.STAFF_DEPT_MANAGER_CHAIN_SQL),
    (staff.run_manager_tenure_at_hire, staff.MANAGER_TENURE_AT_HIRE_SQL),
    (staff.run_total_pay, staff.TOTAL_PAY_SQL),
    (staff.run_hire_anniversaries_next_month, staff.HIRE_ANNIVERSARIES_NEXT_MONTH_SQL),
    (staff.run_probation_end_dates, staff.PROBATION_END_DATES_SQL),
    (staff.run_update_commission, staff.UPDATE_COMMISSION_SQL),
    (staff.run_check_employee_constraints, staff.CHECK_EMPLOYEE_CONSTRAINTS_SQL),
    (staff.run_column_selectivity, staff.COLUMN_SELECTIVITY_SQL),
    (staff.run_management_chain_depth, staff.MANAGEMENT_CHAIN_DEPTH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staff_job_matches_sql(spark, fn, sql, scale):
    root = data_dir(scale)
    assert_same(fn(spark, root), root, sql)


EMP = "empno bigint, ename string, job string, mgr bigint, hiredate string, sal double, comm double, deptno bigint"


def test_chain_depth_with_cycle_and_unknown_manager(spark):
    # Made-up staff rows: 1 <- 2 <- 3 chain, 4 names an unknown manager, 5 <-> 6 cycle, 7 into the cycle.
    rows = [(1, "A", None), (2, "B", 1), (3, "C", 2), (4, "D", 99), (5, "E", 6), (6, "F", 5), (7, "G", 5)]
    emp = spark.createDataFrame([(e, n, "CLERK", m, "2020-01-01", 1.0, None, 10) for e, n, m in rows], EMP)
    got = {r.empno: (r.top_empno, r.depth) for r in staff.management_chain_depth(emp).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (4, 0), 5: (None, None), 6: (None, None), 7: (None, None)}


def test_long_chain_resolves_in_log_rounds(spark):
    n = 300
    emp = spark.range(1, n + 1).selectExpr(
        "id AS empno", "'X' AS ename", "'CLERK' AS job", "CASE WHEN id > 1 THEN id - 1 END AS mgr",
        "'2020-01-01' AS hiredate", "1.0 AS sal", "CAST(NULL AS DOUBLE) AS comm", "10L AS deptno")
    got = {r.empno: (r.top_empno, r.depth) for r in staff.management_chain_depth(emp).collect()}
    assert all(got[i] == (1, i - 1) for i in range(1, n + 1))


def test_tenure_counts_month_and_day(spark):
    # Made-up pairs of hire dates.
    from quarry.functions.dates import completed_years

    df = spark.createDataFrame(
        [("2020-02-29", "2021-02-28"), ("2020-06-01", "2019-07-01"), ("2020-06-01", "2019-05-01"),
         ("2019-03-01", "2020-03-01")], "a string, b string")
    got = [r[0] for r in df.select(completed_years(df.a.cast("date"), df.b.cast("date"))).collect()]
    assert got == [0, 0, -1, 1]


def test_strict_date_rejects_loose_text(spark):
    # Made-up date texts, most of them malformed on purpose.
    from quarry.functions.dates import strict_date

    df = spark.createDataFrame([("2020-1-5",), ("2019-02-30",), ("2020-01-05 ",), ("2020-01-05",), (None,)], "d string")
    got = [r[0] for r in df.select(strict_date("d").cast("string")).collect()]
    assert got == [None, None, None, "2020-01-05", None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_commission_diff(spark, scale):
    root = data_dir(scale)
    assert_same(staff.run_staff_commission_diff(spark, root), root, staff.STAFF_COMMISSION_DIFF_SQL)


def test_snapshot_diff_kinds(spark):
    from quarry.operators.diff import snapshot_diff

    old = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (3, "c", None)], "k int, s string, x double")
    new = spark.createDataFrame([(1, "a", None), (2, "b", 2.0), (4, "d", None)], "k int, s string, x double")
    got = {r.k: r.change for r in snapshot_diff(old, new, ["k"]).collect()}
    assert got == {2: "changed", 3: "removed", 4: "added"}
