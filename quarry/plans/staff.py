"""Staff database jobs: departments, employees and their management links.

Department tables are dimensions: Spark joins them by broadcast as long as they
are small, and then a department that holds a third of all staff causes no skew.  Grouped maxima are computed with
partial aggregation and joined back on (department, salary) instead of a
window over a department.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import completed_years, next_month_number, strict_date
from quarry.operators.hierarchy import chain_tops
from quarry.operators.joins import anti_join, cogroup, distinct_keys, semi_join
from quarry.session import work_path
from quarry.sources.tables import read_table

# Job titles the staff table allows, spelled exactly.
ALLOWED_JOBS = ["CLERK", "SALESMAN", "ANALYST", "MANAGER", "ENGINEER", "PRESIDENT"]
# Salary range the staff table allows, inclusive.
SAL_MIN, SAL_MAX = 0.0, 100000.0


def salary_stats_by_dept(emp: DataFrame) -> DataFrame:
    """Head count, paid count and salary sum, true mean and maximum per department."""
    return emp.groupBy("deptno").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("sal").alias("paid"),
        F.sum("sal").alias("total_sal"),
        F.avg("sal").alias("avg_sal"),
        F.max("sal").alias("max_sal"),
    )


def top_n_per_group(df: DataFrame, keys: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of every group by ``order``; ``order`` must end in a unique key.

    A ``row_number() <= n`` filter plans with a partial group limit before the
    shuffle, so each task forwards at most ``n`` rows per group and a hot
    group cannot pile up in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top2_salaries_per_dept(emp: DataFrame) -> DataFrame:
    ranked = top_n_per_group(emp, ["deptno"], [F.col("sal").desc_nulls_last(), F.col("empno").asc()], 2)
    return ranked.select("deptno", F.col("rank").cast("int"), "empno", "ename", "sal")


def highest_paid_per_dept(emp: DataFrame) -> DataFrame:
    """Employees whose salary equals their department's maximum, ties kept."""
    paid = emp.where(F.col("deptno").isNotNull() & F.col("sal").isNotNull())
    tops = paid.groupBy("deptno").agg(F.max("sal").alias("sal"))
    return paid.join(tops, ["deptno", "sal"], "left_semi").select("empno", "ename", "deptno", "sal")


def highest_paid_overall(emp: DataFrame) -> DataFrame:
    """Employees whose salary equals the company maximum, ties kept."""
    top = emp.agg(F.max("sal").alias("sal"))  # exactly one row
    return emp.join(F.broadcast(top), "sal", "left_semi").select("empno", "ename", "sal")


def dept_staff_full_join(dept: DataFrame, emp: DataFrame) -> DataFrame:
    """Full outer join of departments and employees on deptno; null never matches.

    Built as a left join of employees to the broadcast departments (matched
    rows and employees without a department in one pass, no shuffle of the
    employees even when one department is huge) plus the departments that no
    employee names, found from the distinct department numbers in use.
    """
    d = dept.select(F.col("deptno").alias("dept_deptno"), "dname", "loc")
    e = emp.select("empno", "ename", F.col("deptno").alias("emp_deptno"))
    staff_side = e.join(d, F.col("emp_deptno") == F.col("dept_deptno"), "left")
    used = distinct_keys(e.select(F.col("emp_deptno").alias("dept_deptno")), "dept_deptno")
    lonely_dept = d.join(used, "dept_deptno", "left_anti")
    cols = ["dept_deptno", "dname", "loc", "empno", "ename", "emp_deptno"]
    return staff_side.select(*cols).unionByName(lonely_dept, allowMissingColumns=True).select(*cols)


def dept_staff_unmatched(dept: DataFrame, emp: DataFrame) -> DataFrame:
    """Departments without staff and staff without a known department."""
    d_small = dept.select("deptno")
    lonely_emp = emp.join(d_small, "deptno", "left_anti").select(
        F.lit("emp").alias("side"), "deptno", F.lit(None).cast("string").alias("dname"), "empno"
    )
    lonely_dept = anti_join(dept, emp, ["deptno"]).select(
        F.lit("dept").alias("side"), "deptno", "dname", F.lit(None).cast("bigint").alias("empno")
    )
    return lonely_dept.unionByName(lonely_emp)


def dept_staff_cogroup(dept: DataFrame, emp: DataFrame) -> DataFrame:
    """Per department number, sorted department names and employee numbers."""
    return cogroup(dept, emp, "deptno", "dname", "empno", "dnames", "empnos")


def managers_in_staff(emp: DataFrame) -> DataFrame:
    """Employees named as the manager of at least one employee."""
    mgrs = emp.select(F.col("mgr").alias("empno"))
    return semi_join(emp, mgrs, ["empno"]).select("empno", "ename", "job")


def namesake_pairs(emp: DataFrame) -> DataFrame:
    """Pairs of employees of one department with exactly the same name."""
    base = emp.where(F.col("deptno").isNotNull() & F.col("ename").isNotNull()).select("deptno", "ename", "empno")
    a = base.alias("a")
    b = base.select("deptno", "ename", F.col("empno").alias("empno_b")).alias("b")
    return (
        a.join(b, ["deptno", "ename"])
        .where(F.col("empno") < F.col("empno_b"))
        .select("deptno", "ename", F.col("empno").alias("empno_a"), "empno_b")
    )


def staff_dept_manager_chain(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Each employee with department name, location and manager name (two outer joins)."""
    d = dept.select("deptno", "dname", "loc")
    m = emp.select(F.col("empno").alias("m_empno"), F.col("ename").alias("mgr_name"))
    return (
        emp.join(d, "deptno", "left")
        .join(m, F.col("mgr") == F.col("m_empno"), "left")
        .select("empno", "ename", "dname", "loc", "mgr_name")
    )


def manager_tenure_at_hire(emp: DataFrame) -> DataFrame:
    """Completed years the manager had served when each report was hired."""
    e = emp.where(F.col("mgr").isNotNull()).select("empno", "mgr", strict_date("hiredate").alias("hired"))
    m = emp.select(F.col("empno").alias("m_empno"), strict_date("hiredate").alias("m_hired"))
    return e.join(m, F.col("mgr") == F.col("m_empno")).select(
        "empno", "mgr", completed_years("m_hired", "hired").alias("tenure_years")
    )


def total_pay(emp: DataFrame) -> DataFrame:
    """Salary plus commission, a missing commission counting as zero."""
    return emp.select("empno", "ename", (F.col("sal") + F.coalesce(F.col("comm"), F.lit(0.0))).alias("total_pay"))


def hire_anniversaries_next_month(emp: DataFrame, as_of: str = "2026-12-15") -> DataFrame:
    """Employees hired in the month after ``as_of`` (any year)."""
    dated = emp.select("empno", "ename", strict_date("hiredate").alias("hire_date"))
    return dated.where(F.month("hire_date") == next_month_number(as_of))


def probation_end_dates(emp: DataFrame, days: int = 90) -> DataFrame:
    """Valid hire date and the date probation ends, ``days`` later."""
    dated = emp.select("empno", strict_date("hiredate").alias("hire_date"))
    return dated.withColumn("probation_end", F.date_add("hire_date", days))


def update_commission(emp: DataFrame) -> DataFrame:
    """Salesmen with no commission get 0.0; every other row and value is unchanged."""
    fix = (F.col("job") == "SALESMAN") & F.col("comm").isNull()
    return emp.withColumn("comm", F.when(fix, F.lit(0.0)).otherwise(F.col("comm")))


def check_employee_constraints(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """One row per (rule, employee) violated, with the offending value as text.

    The staff table is read once: two left joins flag known departments
    and known managers (distinct employee numbers),
    then every row builds the array of its violations, which is exploded.
    """
    known_depts = dept.select(F.col("deptno").alias("_d")).distinct().withColumn("_dept_ok", F.lit(True))
    known_mgrs = distinct_keys(emp.select(F.col("empno").alias("_m")), "_m").withColumn("_mgr_ok", F.lit(True))
    flagged = (
        emp.join(known_depts, F.col("deptno") == F.col("_d"), "left")
        .join(known_mgrs, F.col("mgr") == F.col("_m"), "left")
    )

    def rule(name: str, broken, value) -> F.Column:
        return F.when(broken, F.struct(F.lit(name).alias("rule"), value.cast("string").alias("value")))

    checks = F.array(
        rule("ename_missing", F.col("ename").isNull() | (F.trim("ename") == ""), F.col("ename")),
        # A job is one of the titles, spelled exactly; a missing one is a violation too.
        rule("job_invalid", F.coalesce(~F.col("job").isin(*ALLOWED_JOBS), F.lit(True)), F.col("job")),
        rule("sal_range", F.col("sal").isNull() | ~F.col("sal").between(SAL_MIN, SAL_MAX), F.col("sal")),
        rule("dept_unknown", F.col("_dept_ok").isNull(), F.col("deptno")),
        rule("mgr_unknown", F.col("mgr").isNotNull() & F.col("_mgr_ok").isNull(), F.col("mgr")),
        rule("hiredate_invalid", strict_date("hiredate").isNull(), F.col("hiredate")),
    )
    found = flagged.select("empno", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("v"))
    return found.select(F.col("v.rule").alias("rule"), "empno", F.col("v.value").alias("value"))


def column_selectivity(df: DataFrame) -> DataFrame:
    """Distinct non-null values over row count, for every column of ``df``.

    Every column is counted by a query of its own that reads only that column, so
    no row is repeated per column as one query with many distinct counts would do.
    """
    stats = [df.agg(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"),
                    F.count_distinct(F.col(f"`{c}`")).alias("distinct_values")) for c in df.columns]
    share = F.when(F.col("rows") > 0, F.col("distinct_values") / F.col("rows")).otherwise(F.lit(0.0))
    return reduce(DataFrame.union, stats).withColumn("selectivity", share)


def management_chain_depth(emp: DataFrame) -> DataFrame:
    """Top of every employee's management chain and the steps to it (null on cycles)."""
    return chain_tops(emp.select("empno", "mgr"), "empno", "mgr")


# --- jobs over a data folder -------------------------------------------------


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def _dept(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departments")


def run_salary_stats_by_dept(spark, root):
    return salary_stats_by_dept(_emp(spark, root))


def run_top2_salaries_per_dept(spark, root):
    return top2_salaries_per_dept(_emp(spark, root))


def run_highest_paid_per_dept(spark, root):
    return highest_paid_per_dept(_emp(spark, root))


def run_highest_paid_overall(spark, root):
    return highest_paid_overall(_emp(spark, root))


def run_dept_staff_full_join(spark, root):
    return dept_staff_full_join(_dept(spark, root), _emp(spark, root))


def run_dept_staff_unmatched(spark, root):
    return dept_staff_unmatched(_dept(spark, root), _emp(spark, root))


def run_dept_staff_cogroup(spark, root):
    return dept_staff_cogroup(_dept(spark, root), _emp(spark, root))


def run_managers_in_staff(spark, root):
    return managers_in_staff(_emp(spark, root))


def run_namesake_pairs(spark, root):
    return namesake_pairs(_emp(spark, root))


def run_staff_dept_manager_chain(spark, root):
    return staff_dept_manager_chain(_emp(spark, root), _dept(spark, root))


def run_manager_tenure_at_hire(spark, root):
    return manager_tenure_at_hire(_emp(spark, root))


def run_total_pay(spark, root):
    return total_pay(_emp(spark, root))


def run_hire_anniversaries_next_month(spark, root):
    return hire_anniversaries_next_month(_emp(spark, root))


def run_probation_end_dates(spark, root):
    return probation_end_dates(_emp(spark, root))


def run_update_commission(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corrected staff table as a new table (the source is only read) and reads it back."""
    target = work_path(spark, "employees_commission")
    table = "employees_commission_" + target.rsplit("-", 1)[-1]
    update_commission(_emp(spark, root)).write.mode("errorifexists").option("path", target).saveAsTable(table)
    return spark.table(table)


def run_staff_commission_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows the commission update changed: the stored staff table against its corrected copy."""
    from quarry.operators.diff import snapshot_diff

    emp = _emp(spark, root)
    changed = run_update_commission(spark, root)
    diff = snapshot_diff(emp, changed, ["empno"])
    return diff.select("empno", "change", F.col("old.comm").alias("old_comm"), F.col("new.comm").alias("new_comm"))


def run_check_employee_constraints(spark, root):
    return check_employee_constraints(_emp(spark, root), _dept(spark, root))


def run_column_selectivity(spark, root):
    return column_selectivity(_emp(spark, root))


def run_management_chain_depth(spark, root):
    return management_chain_depth(_emp(spark, root))


# --- SQL stating each result (DuckDB dialect), checked by the tests ------------

STRICT_HIRE_DATE = (
    "CASE WHEN regexp_full_match(hiredate, '\\d{4}-\\d{2}-\\d{2}') "
    "THEN CAST(try_strptime(hiredate, '%Y-%m-%d') AS DATE) END"
)

SALARY_STATS_BY_DEPT_SQL = """
SELECT deptno, count(*) AS headcount, count(sal) AS paid, sum(sal) AS total_sal,
       sum(sal) / nullif(count(sal), 0) AS avg_sal, max(sal) AS max_sal
FROM employees GROUP BY deptno
"""

TOP2_SALARIES_PER_DEPT_SQL = """
SELECT deptno, CAST(rank AS INTEGER) AS rank, empno, ename, sal FROM (
  SELECT deptno, row_number() OVER (PARTITION BY deptno ORDER BY sal DESC NULLS LAST, empno) AS rank,
         empno, ename, sal FROM employees) t
WHERE rank <= 2
"""

HIGHEST_PAID_PER_DEPT_SQL = """
SELECT empno, ename, deptno, sal FROM employees e
WHERE deptno IS NOT NULL AND sal IS NOT NULL
  AND sal = (SELECT max(sal) FROM employees x WHERE x.deptno = e.deptno)
"""

HIGHEST_PAID_OVERALL_SQL = """
SELECT empno, ename, sal FROM employees WHERE sal = (SELECT max(sal) FROM employees)
"""

DEPT_STAFF_FULL_JOIN_SQL = """
SELECT d.deptno AS dept_deptno, d.dname, d.loc, e.empno, e.ename, e.deptno AS emp_deptno
FROM departments d FULL OUTER JOIN employees e ON d.deptno = e.deptno
"""

DEPT_STAFF_UNMATCHED_SQL = """
SELECT 'dept' AS side, d.deptno, d.dname, CAST(NULL AS BIGINT) AS empno FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.deptno = d.deptno)
UNION ALL
SELECT 'emp', e.deptno, NULL, e.empno FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.deptno = e.deptno)
"""

DEPT_STAFF_COGROUP_SQL = """
WITH k AS (SELECT deptno FROM departments UNION SELECT deptno FROM employees)
SELECT k.deptno,
  coalesce((SELECT list_sort(list(dname)) FROM departments d
            WHERE d.deptno IS NOT DISTINCT FROM k.deptno AND dname IS NOT NULL), []) AS dnames,
  coalesce((SELECT list_sort(list(empno)) FROM employees e WHERE e.deptno IS NOT DISTINCT FROM k.deptno), [])
    AS empnos
FROM k
"""

MANAGERS_IN_STAFF_SQL = """
SELECT empno, ename, job FROM employees WHERE empno IN (SELECT mgr FROM employees WHERE mgr IS NOT NULL)
"""

NAMESAKE_PAIRS_SQL = """
SELECT a.deptno, a.ename, a.empno AS empno_a, b.empno AS empno_b
FROM employees a JOIN employees b ON a.deptno = b.deptno AND a.ename = b.ename AND a.empno < b.empno
"""

STAFF_DEPT_MANAGER_CHAIN_SQL = """
SELECT e.empno, e.ename, d.dname, d.loc, m.ename AS mgr_name
FROM employees e LEFT JOIN departments d ON e.deptno = d.deptno
LEFT JOIN employees m ON e.mgr = m.empno
"""

MANAGER_TENURE_AT_HIRE_SQL = f"""
WITH x AS (SELECT empno, mgr, {STRICT_HIRE_DATE} AS h FROM employees)
SELECT e.empno, e.mgr, CAST(
  CASE WHEN year(e.h) - year(m.h) > 0 AND month(e.h) * 100 + day(e.h) < month(m.h) * 100 + day(m.h)
         THEN year(e.h) - year(m.h) - 1
       WHEN year(e.h) - year(m.h) < 0 AND month(e.h) * 100 + day(e.h) > month(m.h) * 100 + day(m.h)
         THEN year(e.h) - year(m.h) + 1
       ELSE year(e.h) - year(m.h) END AS INTEGER) AS tenure_years
FROM x e JOIN x m ON e.mgr = m.empno
"""

TOTAL_PAY_SQL = "SELECT empno, ename, sal + coalesce(comm, 0) AS total_pay FROM employees"

HIRE_ANNIVERSARIES_NEXT_MONTH_SQL = f"""
SELECT empno, ename, hire_date FROM (SELECT empno, ename, {STRICT_HIRE_DATE} AS hire_date FROM employees) t
WHERE month(hire_date) = month(DATE '2026-12-15' + INTERVAL 1 MONTH)
"""

PROBATION_END_DATES_SQL = f"""
SELECT empno, hire_date, CAST(hire_date + INTERVAL 90 DAY AS DATE) AS probation_end
FROM (SELECT empno, {STRICT_HIRE_DATE} AS hire_date FROM employees) t
"""

UPDATE_COMMISSION_SQL = """
SELECT empno, ename, job, mgr, hiredate, sal,
       CASE WHEN job = 'SALESMAN' AND comm IS NULL THEN 0.0 ELSE comm END AS comm, deptno
FROM employees
"""

STAFF_COMMISSION_DIFF_SQL = """
SELECT empno, 'changed' AS change, comm AS old_comm, 0.0 AS new_comm FROM employees
WHERE job = 'SALESMAN' AND comm IS NULL
"""

CHECK_EMPLOYEE_CONSTRAINTS_SQL = f"""
SELECT 'ename_missing' AS rule, empno, ename AS value FROM employees WHERE ename IS NULL OR trim(ename) = ''
UNION ALL
SELECT 'job_invalid', empno, job FROM employees
WHERE job IS NULL OR job NOT IN ('CLERK', 'SALESMAN', 'ANALYST', 'MANAGER', 'ENGINEER', 'PRESIDENT')
UNION ALL
SELECT 'sal_range', empno, CAST(sal AS VARCHAR) FROM employees WHERE sal IS NULL OR sal < 0 OR sal > 100000
UNION ALL
SELECT 'dept_unknown', empno, CAST(deptno AS VARCHAR) FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.deptno = e.deptno)
UNION ALL
SELECT 'mgr_unknown', empno, CAST(mgr AS VARCHAR) FROM employees e
WHERE mgr IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees m WHERE m.empno = e.mgr)
UNION ALL
SELECT 'hiredate_invalid', empno, hiredate FROM employees WHERE ({STRICT_HIRE_DATE}) IS NULL
"""

COLUMN_SELECTIVITY_SQL = """
WITH n AS (SELECT count(*) AS rows FROM employees)
SELECT column_name, rows, distinct_values,
       CASE WHEN rows > 0 THEN distinct_values / rows ELSE 0.0 END AS selectivity
FROM (
  SELECT 'empno' AS column_name, count(DISTINCT empno) AS distinct_values FROM employees UNION ALL
  SELECT 'ename', count(DISTINCT ename) FROM employees UNION ALL
  SELECT 'job', count(DISTINCT job) FROM employees UNION ALL
  SELECT 'mgr', count(DISTINCT mgr) FROM employees UNION ALL
  SELECT 'hiredate', count(DISTINCT hiredate) FROM employees UNION ALL
  SELECT 'sal', count(DISTINCT sal) FROM employees UNION ALL
  SELECT 'comm', count(DISTINCT comm) FROM employees UNION ALL
  SELECT 'deptno', count(DISTINCT deptno) FROM employees) c, n
"""

MANAGEMENT_CHAIN_DEPTH_SQL = """
WITH RECURSIVE
  n AS (SELECT count(*) AS c FROM employees),
  link AS (SELECT e.empno, m.empno AS up FROM employees e JOIN employees m ON e.mgr = m.empno),
  walk(start, cur, steps) AS (
    SELECT empno, empno, 0 FROM employees
    UNION ALL
    SELECT w.start, l.up, w.steps + 1 FROM walk w JOIN link l ON l.empno = w.cur, n
    WHERE w.steps < n.c),
  last AS (SELECT start, arg_max(cur, steps) AS top, max(steps) AS depth FROM walk GROUP BY start)
SELECT start AS empno,
       CASE WHEN depth < (SELECT c FROM n) THEN top END AS top_empno,
       CAST(CASE WHEN depth < (SELECT c FROM n) THEN depth END AS INTEGER) AS depth
FROM last
"""
