"""Staff reports: joins to departments and managers, group statistics,
subqueries, rankings, pages and published views.

Department, grade and country tables are small and fixed; staff tables grow.
Group statistics are therefore pre-aggregated per key (map-side partial
aggregation) and joined back, instead of being computed with windows that
would shuffle and sort every staff row by a skewed department key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions import (
    above_avg,
    exact_avg,
    full_name,
    is_active,
    round_div,
    years_between,
)
from relata.operators.aggregates import best_per_group, desc_nulls_last_key
from relata.operators.joins import band_join, lookup_or
from relata.operators.ranking import page
from relata.plans.common import (
    active_staff,
    assignments,
    contacts,
    dept_pay,
    departments,
    grades,
    projects,
    staff,
    with_known_department,
)
from relata.sources.tables import read_table
from relata.sources.workdir import new_work_path

# The report date used for years of service and experience.
AS_OF = "2025-01-05"

def salary_order():
    """Salary descending with NULLs last, then emp_id: a total order of the staff."""
    return [F.col("salary").desc_nulls_last(), F.col("emp_id").asc()]


def active_staff_with_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active employees with a known department, their name and pay."""
    emps = with_known_department(active_staff(spark, base_dir), departments(spark, base_dir), "dept_name")
    return emps.select(
        "emp_id", full_name().alias("full_name"), "job_title", "dept_name", "salary"
    )


ACTIVE_STAFF_WITH_DEPARTMENT_SQL = """
SELECT DISTINCT e.emp_id, e.first_name || ' ' || e.last_name AS full_name, e.job_title,
       d.dept_name, e.salary
FROM employees e JOIN departments d ON e.dept_id = d.dept_id
WHERE lower(rtrim(e.status)) = 'active'
"""


def department_headcount_active(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every department with its active headcount and average pay (0 and NULL when none)."""
    pay = dept_pay(active_staff(spark, base_dir))
    d = departments(spark, base_dir)
    return d.join(pay, "dept_id", "left").select(
        "dept_id",
        "dept_name",
        F.coalesce("_rows", F.lit(0)).cast("long").alias("headcount"),
        exact_avg(F.col("_sum"), F.col("_n")).alias("avg_salary"),
    )


DEPARTMENT_HEADCOUNT_ACTIVE_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees WHERE lower(rtrim(status)) = 'active')
SELECT d.dept_id, d.dept_name, count(e.emp_id) AS headcount,
       CAST(round(avg(e.salary), 2) AS DECIMAL(14,2)) AS avg_salary
FROM departments d LEFT JOIN e ON e.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name
"""


def department_salary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay statistics of active staff for departments that have active staff."""
    stats = active_staff(spark, base_dir).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.min("salary").alias("min_sal"),
        F.max("salary").alias("max_sal"),
        F.sum("salary").alias("total_payroll"),
        F.count("salary").alias("_n"),
    )
    return with_known_department(stats, departments(spark, base_dir), "dept_name").select(
        "dept_id",
        "dept_name",
        "headcount",
        "min_sal",
        "max_sal",
        exact_avg(F.col("total_payroll"), F.col("_n")).alias("avg_sal"),
        "total_payroll",
    )


def department_headcount_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every department with its headcount of any status and total salary (0 when none)."""
    pay = dept_pay(staff(spark, base_dir))
    return departments(spark, base_dir).join(pay, "dept_id", "left").select(
        "dept_id",
        "dept_name",
        F.coalesce("_rows", F.lit(0)).cast("long").alias("headcount"),
        F.coalesce("_sum", F.lit(0).cast("decimal(20,2)")).alias("total_salary"),
    )


DEPARTMENT_HEADCOUNT_ALL_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT d.dept_id, d.dept_name, count(e.emp_id) AS headcount,
       coalesce(sum(e.salary), 0) AS total_salary
FROM departments d LEFT JOIN e ON e.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name
"""


def department_project_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every department with its project count and total budget (0 when none)."""
    per_dept = projects(spark, base_dir).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum("budget").alias("_budget")
    )
    return departments(spark, base_dir).join(per_dept, "dept_id", "left").select(
        "dept_id",
        "dept_name",
        F.coalesce("_cnt", F.lit(0)).cast("long").alias("project_count"),
        F.coalesce("_budget", F.lit(0).cast("decimal(25,2)")).alias("total_budget"),
    )


DEPARTMENT_PROJECT_TOTALS_SQL = """
SELECT d.dept_id, d.dept_name, count(p.project_id) AS project_count,
       coalesce(sum(p.budget), 0) AS total_budget
FROM departments d LEFT JOIN projects p ON p.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name
"""


def staff_without_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees whose dept_id is NULL or names no department."""
    d = departments(spark, base_dir).select("dept_id")
    return staff(spark, base_dir).join(d, "dept_id", "left_anti").select(
        "emp_id", "first_name", "dept_id"
    )


STAFF_WITHOUT_DEPARTMENT_SQL = """
SELECT DISTINCT e.emp_id, e.first_name, e.dept_id FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = e.dept_id)
"""


def _departments_without_staff(emps: DataFrame, depts: DataFrame) -> DataFrame:
    # The staff side is reduced to its distinct dept_ids (partial aggregation
    # per task), so the skewed department key never concentrates staff rows.
    used = emps.select("dept_id").where(F.col("dept_id").isNotNull()).distinct()
    return depts.join(used, "dept_id", "left_anti")


def unmatched_staff_and_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unmatched rows of a full outer match of staff and departments on dept_id.

    Computed as the two anti joins that make up those rows: staff against the
    broadcast departments, and departments against the distinct staff dept_ids.
    """
    emps = staff(spark, base_dir)
    depts = departments(spark, base_dir)
    lonely_staff = emps.join(depts.select("dept_id"), "dept_id", "left_anti").select(
        F.lit("employee").alias("side"),
        "emp_id",
        "first_name",
        "dept_id",
        F.lit(None).cast("string").alias("dept_name"),
    )
    empty_depts = _departments_without_staff(emps, depts).select(
        F.lit("department").alias("side"),
        F.lit(None).cast("bigint").alias("emp_id"),
        F.lit(None).cast("string").alias("first_name"),
        "dept_id",
        "dept_name",
    )
    return lonely_staff.unionByName(empty_depts)


UNMATCHED_STAFF_AND_DEPARTMENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT CASE WHEN e.emp_id IS NULL THEN 'department' ELSE 'employee' END AS side,
       e.emp_id, e.first_name, coalesce(e.dept_id, d.dept_id) AS dept_id, d.dept_name
FROM e FULL OUTER JOIN departments d ON e.dept_id = d.dept_id
WHERE e.emp_id IS NULL OR d.dept_id IS NULL
"""


def employee_department_full_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee with the matching department name, plus departments without staff."""
    emps = staff(spark, base_dir)
    depts = departments(spark, base_dir)
    matched = emps.join(depts.select("dept_id", "dept_name"), "dept_id", "left").select(
        "emp_id", "first_name", "dept_id", "dept_name"
    )
    empty_depts = _departments_without_staff(emps, depts).select(
        F.lit(None).cast("bigint").alias("emp_id"),
        F.lit(None).cast("string").alias("first_name"),
        "dept_id",
        "dept_name",
    )
    return matched.unionByName(empty_depts)


EMPLOYEE_DEPARTMENT_FULL_LISTING_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT e.emp_id, e.first_name, coalesce(e.dept_id, d.dept_id) AS dept_id, d.dept_name
FROM e FULL OUTER JOIN departments d ON e.dept_id = d.dept_id
"""


def employee_department_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee with their department name or 'No Department'."""
    out = lookup_or(
        staff(spark, base_dir), departments(spark, base_dir), "dept_id", "dept_name",
        "dept_name", "No Department",
    )
    return out.select("emp_id", "first_name", "dept_name")


EMPLOYEE_DEPARTMENT_LABEL_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT e.emp_id, e.first_name, coalesce(d.dept_name, 'No Department') AS dept_name
FROM e LEFT JOIN departments d ON e.dept_id = d.dept_id
"""


def department_grade_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every department paired with every grade and the headcount in that cell."""
    depts = departments(spark, base_dir)
    g = grades(spark, base_dir)
    counts = (
        band_join(staff(spark, base_dir).select("dept_id", "salary"), "salary", g,
                  "min_salary", "max_salary")
        .groupBy("dept_id", "grade")
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    # Both sides of the grid are fixed lookup tables (40 x 5 rows).
    grid = depts.select("dept_id", "dept_name").crossJoin(F.broadcast(g.select("grade")))
    return grid.join(counts, ["dept_id", "grade"], "left").select(
        "dept_id", "dept_name", "grade",
        F.coalesce("_cnt", F.lit(0)).cast("long").alias("headcount"),
    )


DEPARTMENT_GRADE_GRID_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT d.dept_id, d.dept_name, g.grade,
       (SELECT count(*) FROM e WHERE e.dept_id = d.dept_id
          AND e.salary BETWEEN g.min_salary AND g.max_salary) AS headcount
FROM departments d CROSS JOIN salary_grades g
"""


def _managers(emps: DataFrame) -> DataFrame:
    return emps.select(
        F.col("emp_id").alias("manager_id"),
        F.col("first_name").alias("manager"),
        F.col("salary").alias("mgr_salary"),
        full_name().alias("manager_full_name"),
    )


def paid_more_than_manager(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees whose salary is strictly above their manager's."""
    emps = staff(spark, base_dir)
    joined = emps.join(_managers(emps), "manager_id", "inner")
    return joined.where(F.col("salary") > F.col("mgr_salary")).select(
        "emp_id", F.col("first_name").alias("employee"), "salary", "manager_id", "manager",
        "mgr_salary",
    )


PAID_MORE_THAN_MANAGER_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT e.emp_id, e.first_name AS employee, e.salary, e.manager_id,
       m.first_name AS manager, m.salary AS mgr_salary
FROM e JOIN e m ON e.manager_id = m.emp_id WHERE e.salary > m.salary
"""


def team_peer_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unordered pair of employees with the same non-NULL manager_id, once.

    The result itself holds every pair within a team, so its size is the sum of
    the squared team sizes; the self join is on manager_id and adaptive skew
    handling splits a large team across tasks.
    """
    emps = staff(spark, base_dir).where(F.col("manager_id").isNotNull()).select(
        "manager_id", "emp_id"
    )
    a = emps.select("manager_id", F.col("emp_id").alias("emp_id_a"))
    b = emps.select("manager_id", F.col("emp_id").alias("emp_id_b"))
    return a.join(b, "manager_id").where(F.col("emp_id_a") < F.col("emp_id_b"))


TEAM_PEER_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT emp_id, manager_id FROM employees WHERE manager_id IS NOT NULL)
SELECT a.manager_id, a.emp_id AS emp_id_a, b.emp_id AS emp_id_b
FROM e a JOIN e b ON a.manager_id = b.manager_id AND a.emp_id < b.emp_id
"""


def manager_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee with the full name of their manager or 'No Manager'."""
    emps = staff(spark, base_dir)
    mgr = emps.select(F.col("emp_id").alias("manager_id"), full_name().alias("_mgr_name"))
    out = lookup_or(emps, mgr, "manager_id", "_mgr_name", "reports_to", "No Manager")
    return out.select("emp_id", full_name().alias("employee"), "reports_to")


MANAGER_REPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS employee,
       CASE WHEN m.emp_id IS NULL THEN 'No Manager'
            ELSE m.first_name || ' ' || m.last_name END AS reports_to
FROM e LEFT JOIN e m ON e.manager_id = m.emp_id
"""


def pay_grade_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee with the grade whose closed band contains the salary."""
    out = band_join(staff(spark, base_dir), "salary", grades(spark, base_dir),
                    "min_salary", "max_salary")
    return out.select("emp_id", "first_name", "salary", "grade", "label")


PAY_GRADE_ASSIGNMENT_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT e.emp_id, e.first_name, e.salary, g.grade, g.label
FROM e JOIN salary_grades g ON e.salary BETWEEN g.min_salary AND g.max_salary
"""


def _ranked_active_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    emps = with_known_department(active_staff(spark, base_dir), departments(spark, base_dir),
                                 "dept_name")
    return emps.select("emp_id", full_name().alias("name"), "dept_name", "salary")


def top_paid_employees(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` best-paid active employees with a known department."""
    top = page(_ranked_active_staff(spark, base_dir), salary_order(), 0, n)
    return top.select("position", "emp_id", "name", "dept_name", "salary")


TOP_PAID_EMPLOYEES_SQL = """
WITH c AS (
  SELECT DISTINCT e.emp_id, e.first_name || ' ' || e.last_name AS name, d.dept_name, e.salary
  FROM employees e JOIN departments d ON e.dept_id = d.dept_id
  WHERE lower(rtrim(e.status)) = 'active')
SELECT CAST(row_number() OVER (ORDER BY salary DESC NULLS LAST, emp_id) AS INTEGER) AS position,
       emp_id, name, dept_name, salary
FROM c ORDER BY salary DESC NULLS LAST, emp_id LIMIT 5
"""


def employee_salary_page(
    spark: SparkSession, base_dir: str, skip: int = 5, take: int = 5
) -> DataFrame:
    """One page of the active staff list by pay: rows ``skip + 1`` to ``skip + take``."""
    rows = page(_ranked_active_staff(spark, base_dir), salary_order(), skip, take)
    return rows.select("position", "emp_id", "name", "salary", "dept_name")


EMPLOYEE_SALARY_PAGE_SQL = """
WITH c AS (
  SELECT DISTINCT e.emp_id, e.first_name || ' ' || e.last_name AS name, d.dept_name, e.salary
  FROM employees e JOIN departments d ON e.dept_id = d.dept_id
  WHERE lower(rtrim(e.status)) = 'active'),
r AS (SELECT CAST(row_number() OVER (ORDER BY salary DESC NULLS LAST, emp_id) AS INTEGER)
             AS position, * FROM c)
SELECT position, emp_id, name, salary, dept_name FROM r WHERE position BETWEEN 6 AND 10
"""


def status_counts_case_insensitive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount per status, grouped ignoring case and trailing spaces."""
    return (
        staff(spark, base_dir)
        .groupBy(F.lower(F.rtrim("status")).alias("status"))
        .agg(F.count(F.lit(1)).alias("headcount"))
    )


STATUS_COUNTS_CASE_INSENSITIVE_SQL = """
SELECT lower(rtrim(status, ' ')) AS status, count(*) AS headcount
FROM (SELECT DISTINCT * FROM employees) GROUP BY 1
"""


def hired_in_year(spark: SparkSession, base_dir: str, year: int = 2022) -> DataFrame:
    """Employees hired in ``year``, read from a copy sorted by hire_date.

    The half-open range ``[year-01-01, year+1-01-01)`` is pushed to the Parquet
    scan; because the copy is range-partitioned and sorted on hire_date, each
    file covers a narrow date range and files outside the year are skipped by
    their min/max statistics.
    """
    path = new_work_path(spark, "staff_by_hire_date")
    (
        staff(spark, base_dir)
        .repartitionByRange("hire_date")
        .sortWithinPartitions("hire_date")
        .write.parquet(path)
    )
    lo, hi = f"{year}-01-01", f"{year + 1}-01-01"
    copy = spark.read.parquet(path)
    return copy.where(
        (F.col("hire_date") >= F.lit(lo).cast("date")) & (F.col("hire_date") < F.lit(hi).cast("date"))
    ).select("emp_id", "first_name", "hire_date")


HIRED_IN_YEAR_SQL = """
SELECT DISTINCT emp_id, first_name, hire_date FROM employees
WHERE hire_date >= DATE '2022-01-01' AND hire_date < DATE '2023-01-01'
"""


def _department_report(emps: DataFrame) -> DataFrame:
    return emps.select(
        "emp_id",
        full_name().alias("name"),
        "job_title",
        "salary",
        years_between(AS_OF, "hire_date").alias("years_exp"),
    )


def department_report(
    spark: SparkSession, base_dir: str, dept_name: str = "Engineering"
) -> DataFrame:
    """Active staff of the departments named ``dept_name`` (case and trailing spaces ignored)."""
    depts = departments(spark, base_dir).where(
        F.lower(F.rtrim("dept_name")) == F.lit(dept_name.rstrip(" ").lower())
    )
    return _department_report(with_known_department(active_staff(spark, base_dir), depts))


def department_report_by_id(spark: SparkSession, base_dir: str, dept_id: int = 1) -> DataFrame:
    """The same report for one dept_id; the filter reaches the staff scan."""
    emps = active_staff(spark, base_dir).where(F.col("dept_id") == dept_id)
    return _department_report(with_known_department(emps, departments(spark, base_dir)))


DEPARTMENT_REPORT_SQL = """
SELECT DISTINCT e.emp_id, e.first_name || ' ' || e.last_name AS name, e.job_title, e.salary,
       CAST(2025 - year(e.hire_date) AS INTEGER) AS years_exp
FROM employees e JOIN departments d ON e.dept_id = d.dept_id
WHERE lower(rtrim(d.dept_name)) = 'engineering' AND lower(rtrim(e.status)) = 'active'
"""


def public_employee_view(spark: SparkSession, base_dir: str, view: str = "v_emp_public") -> DataFrame:
    """The staff table without salary, email, phone or other sensitive columns, as a view."""
    staff(spark, base_dir).select(
        "emp_id", full_name().alias("full_name"), "status", "dept_id", "hire_date"
    ).createOrReplaceTempView(view)
    return spark.table(view)


def active_employees_view(
    spark: SparkSession, base_dir: str, view: str = "v_active_employees"
) -> DataFrame:
    """A named view of active staff with department name and location, if any."""
    depts = departments(spark, base_dir).select("dept_id", "dept_name", "location")
    active_staff(spark, base_dir).join(depts, "dept_id", "left").select(
        "emp_id", "first_name", "last_name", "salary", "age", "dept_name", "location"
    ).createOrReplaceTempView(view)
    return spark.table(view)


ACTIVE_EMPLOYEES_VIEW_SQL = """
SELECT DISTINCT e.emp_id, e.first_name, e.last_name, e.salary, e.age, d.dept_name, d.location
FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id
WHERE lower(rtrim(e.status)) = 'active'
"""


def employee_json_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each employee as one JSON object text, NULLs written as null.

    The JSON lines are written to ``out_dir`` (a fresh work folder by default).
    """
    doc = F.to_json(
        F.struct("emp_id", "first_name", "last_name", "email", "salary", "status", "dept_id"),
        {"ignoreNullFields": "false"},
    )
    docs = staff(spark, base_dir).select("emp_id", doc.alias("doc"))
    docs.select("doc").write.text(out_dir or new_work_path(spark, "employee_json"))
    return docs


def company_pay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row over the whole staff table: counts and salary statistics."""
    return staff(spark, base_dir).agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.count("salary").alias("salary_count"),
        F.sum("salary").alias("total_salary"),
        exact_avg(F.sum("salary"), F.count("salary")).alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


COMPANY_PAY_SUMMARY_SQL = """
SELECT count(*) AS employee_count, count(salary) AS salary_count,
       sum(salary) AS total_salary, CAST(round(avg(salary), 2) AS DECIMAL(14,2)) AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM (SELECT DISTINCT * FROM employees)
"""


def department_status_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dept_id: headcount, distinct titles and countries, and status counts."""
    st = F.lower(F.rtrim("status"))
    return staff(spark, base_dir).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_distinct("job_title").alias("distinct_titles"),
        F.count_distinct("country_id").alias("distinct_countries"),
        F.count_if(st == "active").alias("active_cnt"),
        F.count_if(st == "inactive").alias("inactive_cnt"),
        F.count_if(st == "pending").alias("pending_cnt"),
    )


DEPARTMENT_STATUS_PROFILE_SQL = """
SELECT dept_id, count(*) AS headcount, count(DISTINCT job_title) AS distinct_titles,
       count(DISTINCT country_id) AS distinct_countries,
       count(*) FILTER (WHERE lower(rtrim(status)) = 'active') AS active_cnt,
       count(*) FILTER (WHERE lower(rtrim(status)) = 'inactive') AS inactive_cnt,
       count(*) FILTER (WHERE lower(rtrim(status)) = 'pending') AS pending_cnt
FROM (SELECT DISTINCT * FROM employees) GROUP BY dept_id
"""


def duplicate_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails, exactly as stored, that occur on more than one stored row."""
    return (
        read_table(spark, base_dir, "employees")
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


DUPLICATE_EMAILS_SQL = """
SELECT email, count(*) AS cnt FROM employees GROUP BY email HAVING count(*) > 1
"""


def departments_avg_above_70000(
    spark: SparkSession, base_dir: str, threshold: int = 70000
) -> DataFrame:
    """Groups of active staff by dept_id whose average salary exceeds ``threshold``."""
    pay = dept_pay(active_staff(spark, base_dir))
    return pay.where(F.col("_sum") > F.col("_n") * F.lit(threshold)).select(
        "dept_id",
        F.col("_rows").alias("cnt"),
        exact_avg(F.col("_sum"), F.col("_n")).alias("avg_sal"),
    )


DEPARTMENTS_AVG_ABOVE_70000_SQL = """
SELECT dept_id, count(*) AS cnt, CAST(round(avg(salary), 2) AS DECIMAL(14,2)) AS avg_sal
FROM (SELECT DISTINCT * FROM employees) WHERE lower(rtrim(status)) = 'active'
GROUP BY dept_id HAVING avg(salary) > 70000
"""


def above_company_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active employees paid strictly above the company-wide active average."""
    act = active_staff(spark, base_dir)
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    company = act.agg(F.sum("salary").alias("_sum"), F.count("salary").alias("_n"))
    return (
        act.crossJoin(F.broadcast(company))
        .where(above_avg(F.col("salary"), F.col("_sum"), F.col("_n")))
        .select("emp_id", "first_name", "salary",
                exact_avg(F.col("_sum"), F.col("_n")).alias("company_avg"))
    )


ABOVE_COMPANY_AVERAGE_SQL = """
WITH a AS (SELECT DISTINCT * FROM employees WHERE lower(rtrim(status)) = 'active')
SELECT emp_id, first_name, salary,
       CAST(round((SELECT avg(salary) FROM a), 2) AS DECIMAL(14,2)) AS company_avg
FROM a WHERE salary > (SELECT avg(salary) FROM a)
"""


def _above_department_average(spark: SparkSession, base_dir: str) -> DataFrame:
    act = active_staff(spark, base_dir)
    pay = dept_pay(act).select("dept_id", "_sum", "_n")
    emps = with_known_department(act, departments(spark, base_dir), "dept_name")
    # The per-department aggregate is one row per department: broadcast by size.
    joined = emps.join(pay, "dept_id").where(above_avg(F.col("salary"), F.col("_sum"), F.col("_n")))
    return joined.withColumns(
        {
            "dept_avg": exact_avg(F.col("_sum"), F.col("_n")),
            "above_by": exact_avg(F.col("salary") * F.col("_n") - F.col("_sum"), F.col("_n")),
        }
    )


def above_department_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active staff paid above their department's active average, with the margin."""
    return _above_department_average(spark, base_dir).select(
        "emp_id", full_name().alias("full_name"), "dept_name", "salary", "dept_avg", "above_by"
    )


def above_avg_with_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active staff above their department's active average, with their salary grade."""
    above = _above_department_average(spark, base_dir)
    graded = band_join(above, "salary", grades(spark, base_dir), "min_salary", "max_salary")
    return graded.select("emp_id", "first_name", "salary", "dept_name", "dept_avg", "above_by",
                         "grade")


ABOVE_AVG_WITH_GRADE_SQL = """
WITH a AS (SELECT DISTINCT * FROM employees WHERE lower(rtrim(status)) = 'active'),
da AS (SELECT dept_id, sum(salary) AS s, count(salary) AS n FROM a GROUP BY dept_id)
SELECT a.emp_id, a.first_name, a.salary, d.dept_name,
       CAST(round(da.s / da.n, 2) AS DECIMAL(14,2)) AS dept_avg,
       CAST(round(a.salary - da.s / da.n, 2) AS DECIMAL(14,2)) AS above_by, g.grade
FROM a JOIN departments d ON a.dept_id = d.dept_id
JOIN da ON da.dept_id = a.dept_id
JOIN salary_grades g ON a.salary BETWEEN g.min_salary AND g.max_salary
WHERE a.salary * da.n > da.s
"""


def departments_without_active_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departments with no active employee (NOT EXISTS, NULL-safe)."""
    return _departments_without_staff(active_staff(spark, base_dir),
                                      departments(spark, base_dir)).select("dept_id", "dept_name")


DEPARTMENTS_WITHOUT_ACTIVE_STAFF_SQL = """
SELECT d.dept_id, d.dept_name FROM departments d WHERE NOT EXISTS (
  SELECT 1 FROM employees e WHERE e.dept_id = d.dept_id AND lower(rtrim(e.status)) = 'active')
"""


def departments_not_in_staff_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departments whose id is NOT IN the active staff's dept_ids, SQL NULL rule included.

    The list is reduced to its distinct values and one NULL flag before the
    anti join, so the rule "a NULL in the list empties the result" costs one
    aggregate row instead of a null-aware nested-loop join.
    """
    ids = active_staff(spark, base_dir).select("dept_id")
    has_null = ids.agg(F.max(F.col("dept_id").isNull().cast("int")).alias("_has_null"))
    kept = departments(spark, base_dir).join(
        ids.where(F.col("dept_id").isNotNull()).distinct(), "dept_id", "left_anti"
    )
    return (
        kept.crossJoin(F.broadcast(has_null))
        .where(F.coalesce(F.col("_has_null"), F.lit(0)) == 0)
        .select("dept_id", "dept_name")
    )


DEPARTMENTS_NOT_IN_STAFF_LIST_SQL = """
SELECT dept_id, dept_name FROM departments WHERE dept_id NOT IN (
  SELECT dept_id FROM employees WHERE lower(rtrim(status)) = 'active')
"""


def second_third_highest_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2nd and 3rd highest distinct salaries of active staff, with their rank."""
    top = active_staff(spark, base_dir).select("salary").where(F.col("salary").isNotNull())
    ranked = page(top.distinct(), [F.col("salary").desc()], 0, 3, "rnk")
    return ranked.where(F.col("rnk") >= 2).select("salary", "rnk")


SECOND_THIRD_HIGHEST_SALARY_SQL = """
WITH s AS (SELECT DISTINCT salary FROM employees
           WHERE lower(rtrim(status)) = 'active' AND salary IS NOT NULL),
r AS (SELECT salary, CAST(dense_rank() OVER (ORDER BY salary DESC) AS INTEGER) AS rnk FROM s)
SELECT salary, rnk FROM r WHERE rnk IN (2, 3)
"""


def second_highest_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest salary strictly below the maximum; one NULL row when none."""
    emps = staff(spark, base_dir).select("salary")
    top = emps.agg(F.max("salary").alias("_max"))
    return (
        emps.crossJoin(F.broadcast(top))
        .where(F.col("salary") < F.col("_max"))
        .agg(F.max("salary").alias("second_highest"))
    )


SECOND_HIGHEST_SALARY_SQL = """
SELECT max(salary) AS second_highest FROM employees
WHERE salary < (SELECT max(salary) FROM employees)
"""


def _top_earners(spark: SparkSession, base_dir: str) -> DataFrame:
    key = desc_nulls_last_key("salary", "emp_id")
    return best_per_group(active_staff(spark, base_dir), ["dept_id"], key,
                          ["emp_id", "first_name", "salary"])


def top_earner_per_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-paid active employee of each department that has one."""
    best = with_known_department(_top_earners(spark, base_dir), departments(spark, base_dir),
                                 "dept_name")
    return best.select("dept_id", "dept_name", "emp_id", "first_name", "salary")


TOP_EARNER_PER_DEPARTMENT_SQL = """
WITH a AS (SELECT DISTINCT * FROM employees WHERE lower(rtrim(status)) = 'active'),
r AS (SELECT a.*, row_number() OVER (PARTITION BY dept_id
                                     ORDER BY salary DESC NULLS LAST, emp_id) AS rn FROM a)
SELECT d.dept_id, d.dept_name, r.emp_id, r.first_name, r.salary
FROM r JOIN departments d ON r.dept_id = d.dept_id WHERE rn = 1
"""


def top_earner_per_department_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every department with its top earner's first name, or 'No employees'."""
    best = _top_earners(spark, base_dir).withColumn("_hit", F.lit(True))
    out = departments(spark, base_dir).join(best, "dept_id", "left")
    return out.select(
        "dept_id",
        "dept_name",
        F.when(F.col("_hit"), F.col("first_name")).otherwise(F.lit("No employees")).alias("top_earner"),
        "salary",
    )


def salary_analytics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank, gap to the average, payroll share and neighbouring salaries per department.

    The order within a department is salary DESC NULLS LAST, emp_id. Rather
    than sorting every row of a (possibly huge) department in one task, the
    work is done on the distinct salaries of each department:

    * rank = 1 + the rows with a higher salary (a running sum over distinct
      salaries);
    * the previous row of an employee has the same salary unless the employee
      has the smallest emp_id of that salary, when it is the next higher
      distinct salary; the next row mirrors this with the largest emp_id.

    Department totals are pre-aggregated and joined back.
    """
    emps = with_known_department(active_staff(spark, base_dir), departments(spark, base_dir),
                                 "dept_name")
    levels = emps.groupBy("dept_id", "salary").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min("emp_id").alias("_first_emp"),
        F.max("emp_id").alias("_last_emp"),
    )
    w = Window.partitionBy("dept_id").orderBy(F.col("salary").desc_nulls_last())
    levels = levels.select(
        "dept_id",
        F.col("salary").alias("_lvl_salary"),
        "_first_emp",
        "_last_emp",
        (F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("_higher"),
        F.lag("salary").over(w).alias("_prev_salary"),
        F.lead("salary").over(w).alias("_next_salary"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_levels_before"),
        F.count(F.lit(1)).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("_levels_after"),
    )
    pay = dept_pay(emps).select("dept_id", "_sum", "_n")
    # Joined on (dept_id, salary) with NULL equal to NULL, which spreads a large
    # department over as many tasks as it has distinct salaries.
    joined = emps.join(
        levels,
        (emps["dept_id"] == levels["dept_id"]) & emps["salary"].eqNullSafe(levels["_lvl_salary"]),
    ).drop(levels["dept_id"]).join(pay, "dept_id")
    s = F.col("salary")
    return joined.select(
        "dept_name",
        "emp_id",
        full_name().alias("full_name"),
        "salary",
        (F.coalesce("_higher", F.lit(0)) + 1).cast("int").alias("dept_rank"),
        exact_avg(s * F.col("_n") - F.col("_sum"), F.col("_n")).alias("vs_avg"),
        _share(s, F.col("_sum")).alias("pct_payroll"),
        F.when(F.col("emp_id") != F.col("_first_emp"), s)
        .when(F.col("_levels_before") > 0, F.col("_prev_salary"))
        .alias("next_higher"),
        F.when(F.col("emp_id") != F.col("_last_emp"), s)
        .when(F.col("_levels_after") > 0, F.col("_next_salary"))
        .alias("next_lower"),
    )


def _share(x, total):
    """Percentage of ``total`` to one place; NULL when the total is 0."""
    return F.when(total != 0, round_div(x * F.lit(100), total, 1, "decimal(10,1)"))


def employee_full_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per employee with a known department and per distinct contact city."""
    emps = staff(spark, base_dir)
    known = with_known_department(emps, departments(spark, base_dir), "dept_name", "location")
    mgr = emps.select(F.col("emp_id").alias("manager_id"), full_name().alias("_mgr_name"))
    known = lookup_or(known, mgr, "manager_id", "_mgr_name", "manager", "Top")
    cities = contacts(spark, base_dir).select("emp_id", "city").distinct()
    work = assignments(spark, base_dir).groupBy("emp_id").agg(
        F.count_distinct("project_id").alias("project_count"),
        F.sum("hours").alias("_hours"),
    )
    out = known.join(cities, "emp_id", "left").join(work, "emp_id", "left")
    band = (
        F.when(F.col("salary") >= 90000, "Senior")
        .when(F.col("salary") >= 70000, "Mid")
        .otherwise("Junior")
    )
    return out.select(
        "emp_id",
        full_name().alias("full_name"),
        "job_title",
        "salary",
        "hire_date",
        years_between(AS_OF, "hire_date").alias("years_service"),
        "dept_name",
        "location",
        "manager",
        "city",
        F.coalesce("project_count", F.lit(0)).cast("long").alias("project_count"),
        F.coalesce("_hours", F.lit(0)).cast("long").alias("total_hours"),
        band.alias("band"),
        F.coalesce(is_active("status"), F.lit(False)).alias("is_active"),
    )


SALARY_ANALYTICS_REPORT_SQL = """
WITH a AS (SELECT DISTINCT e.*, d.dept_name FROM employees e
           JOIN departments d ON e.dept_id = d.dept_id
           WHERE lower(rtrim(e.status)) = 'active'),
t AS (SELECT dept_id, sum(salary) AS s, count(salary) AS n FROM a GROUP BY dept_id)
SELECT a.dept_name, a.emp_id, a.first_name || ' ' || a.last_name AS full_name, a.salary,
  CAST(rank() OVER (PARTITION BY a.dept_id ORDER BY a.salary DESC NULLS LAST) AS INTEGER)
    AS dept_rank,
  CAST(round(a.salary - t.s / t.n, 2) AS DECIMAL(14,2)) AS vs_avg,
  CAST(CASE WHEN t.s <> 0 THEN round(a.salary * 100 / t.s, 1) END AS DECIMAL(10,1))
    AS pct_payroll,
  lag(a.salary) OVER (PARTITION BY a.dept_id ORDER BY a.salary DESC NULLS LAST, a.emp_id)
    AS next_higher,
  lead(a.salary) OVER (PARTITION BY a.dept_id ORDER BY a.salary DESC NULLS LAST, a.emp_id)
    AS next_lower
FROM a JOIN t ON a.dept_id = t.dept_id
"""


ABOVE_DEPARTMENT_AVERAGE_SQL = """
WITH a AS (SELECT DISTINCT * FROM employees WHERE lower(rtrim(status)) = 'active'),
da AS (SELECT dept_id, sum(salary) AS s, count(salary) AS n FROM a GROUP BY dept_id)
SELECT a.emp_id, a.first_name || ' ' || a.last_name AS full_name, d.dept_name, a.salary,
       CAST(round(da.s / da.n, 2) AS DECIMAL(14,2)) AS dept_avg,
       CAST(round(a.salary - da.s / da.n, 2) AS DECIMAL(14,2)) AS above_by
FROM a JOIN departments d ON a.dept_id = d.dept_id JOIN da ON da.dept_id = a.dept_id
WHERE a.salary * da.n > da.s
"""

DEPARTMENT_SALARY_STATS_SQL = """
WITH a AS (SELECT DISTINCT * FROM employees WHERE lower(rtrim(status)) = 'active')
SELECT d.dept_id, d.dept_name, count(*) AS headcount, min(a.salary) AS min_sal,
       max(a.salary) AS max_sal, CAST(round(avg(a.salary), 2) AS DECIMAL(14,2)) AS avg_sal,
       sum(a.salary) AS total_payroll
FROM a JOIN departments d ON a.dept_id = d.dept_id GROUP BY d.dept_id, d.dept_name
"""

TOP_EARNER_PER_DEPARTMENT_OUTER_SQL = """
WITH a AS (SELECT DISTINCT * FROM employees WHERE lower(rtrim(status)) = 'active'),
r AS (SELECT a.*, row_number() OVER (PARTITION BY dept_id
                                     ORDER BY salary DESC NULLS LAST, emp_id) AS rn FROM a)
SELECT d.dept_id, d.dept_name, coalesce(r.first_name, 'No employees') AS top_earner, r.salary
FROM departments d LEFT JOIN r ON r.dept_id = d.dept_id AND r.rn = 1
"""

PUBLIC_EMPLOYEE_VIEW_SQL = """
SELECT DISTINCT emp_id, first_name || ' ' || last_name AS full_name, status, dept_id, hire_date
FROM employees
"""

EMPLOYEE_FULL_REPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees),
ep AS (SELECT DISTINCT * FROM emp_projects),
w AS (SELECT emp_id, count(DISTINCT project_id) AS pc, sum(hours) AS h FROM ep GROUP BY emp_id),
c AS (SELECT DISTINCT emp_id, city FROM employee_contacts)
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS full_name, e.job_title, e.salary, e.hire_date,
       CAST(2025 - year(e.hire_date) AS INTEGER) AS years_service, d.dept_name, d.location,
       CASE WHEN m.emp_id IS NULL THEN 'Top' ELSE m.first_name || ' ' || m.last_name END AS manager,
       c.city, coalesce(w.pc, 0) AS project_count, CAST(coalesce(w.h, 0) AS BIGINT) AS total_hours,
       CASE WHEN e.salary >= 90000 THEN 'Senior' WHEN e.salary >= 70000 THEN 'Mid' ELSE 'Junior' END AS band,
       coalesce(lower(rtrim(e.status)) = 'active', false) AS is_active
FROM e JOIN departments d ON e.dept_id = d.dept_id
LEFT JOIN e m ON e.manager_id = m.emp_id
LEFT JOIN c ON c.emp_id = e.emp_id LEFT JOIN w ON w.emp_id = e.emp_id
"""


def salaries_in_band_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees whose salary lies in no grade band, with the nearest grades below and above.

    The bands are closed and leave gaps (a salary between one band's maximum
    and the next band's minimum has no grade). The grade table is fixed and
    tiny, so every staff row is compared with every band in a broadcast
    nested-loop join; the staff side is never shuffled for it.
    """
    g = grades(spark, base_dir).select("grade", "min_salary", "max_salary")
    emps = staff(spark, base_dir).where(F.col("salary").isNotNull()).select("emp_id", "first_name", "salary")
    ungraded = emps.join(F.broadcast(g), (F.col("salary") >= F.col("min_salary"))
                         & (F.col("salary") <= F.col("max_salary")), "left_anti")
    near = ungraded.crossJoin(F.broadcast(g)).groupBy("emp_id", "first_name", "salary").agg(
        F.max_by(F.when(F.col("max_salary") < F.col("salary"), F.col("grade")),
                 F.when(F.col("max_salary") < F.col("salary"), F.col("max_salary"))).alias("grade_below"),
        F.min_by(F.when(F.col("min_salary") > F.col("salary"), F.col("grade")),
                 F.when(F.col("min_salary") > F.col("salary"), F.col("min_salary"))).alias("grade_above"),
    )
    return near.select("emp_id", "first_name", "salary", "grade_below", "grade_above")


SALARIES_IN_BAND_GAPS_SQL = """
WITH e AS (SELECT DISTINCT emp_id, first_name, salary FROM employees WHERE salary IS NOT NULL),
u AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM salary_grades g
                                        WHERE e.salary BETWEEN g.min_salary AND g.max_salary))
SELECT u.emp_id, u.first_name, u.salary,
       (SELECT g.grade FROM salary_grades g WHERE g.max_salary < u.salary
        ORDER BY g.max_salary DESC LIMIT 1) AS grade_below,
       (SELECT g.grade FROM salary_grades g WHERE g.min_salary > u.salary
        ORDER BY g.min_salary LIMIT 1) AS grade_above
FROM u
"""


def department_budget_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every department's payroll (all staff, non-NULL salaries) against its budget.

    pct_of_budget is payroll times 100 over the budget, rounded half away from
    zero to one place (NULL without a positive budget); over_budget is NULL
    when the budget is unknown.
    """
    pay = dept_pay(staff(spark, base_dir)).select("dept_id", "_sum")
    out = departments(spark, base_dir).join(pay, "dept_id", "left")
    payroll = F.coalesce("_sum", F.lit(0).cast("decimal(20,2)"))
    return out.select(
        "dept_id",
        "dept_name",
        "budget",
        payroll.alias("payroll"),
        F.when(F.col("budget") > 0, round_div(payroll * F.lit(100), F.col("budget"), 1, "decimal(10,1)"))
        .alias("pct_of_budget"),
        (payroll > F.col("budget")).alias("over_budget"),
    )


DEPARTMENT_BUDGET_USE_SQL = """
WITH p AS (SELECT dept_id, sum(salary) AS s FROM (SELECT DISTINCT * FROM employees) GROUP BY dept_id)
SELECT d.dept_id, d.dept_name, d.budget, coalesce(p.s, 0) AS payroll,
       CAST(CASE WHEN d.budget > 0 THEN round(coalesce(p.s, 0) * 100 / d.budget, 1) END AS DECIMAL(10,1))
         AS pct_of_budget,
       coalesce(p.s, 0) > d.budget AS over_budget
FROM departments d LEFT JOIN p ON p.dept_id = d.dept_id
"""


def employees_json_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each department with a JSON array of its employees' ids in ascending order, ``[]`` without any."""
    ids = staff(spark, base_dir).groupBy("dept_id").agg(
        F.to_json(F.sort_array(F.collect_list("emp_id"))).alias("_ids")
    )
    return departments(spark, base_dir).join(ids, "dept_id", "left").select(
        "dept_id", "dept_name", F.coalesce("_ids", F.lit("[]")).alias("emp_ids")
    )


EMPLOYEES_JSON_ARRAYS_SQL = """
SELECT d.dept_id, d.dept_name,
       '[' || coalesce((SELECT string_agg(CAST(emp_id AS VARCHAR), ',' ORDER BY emp_id)
                        FROM (SELECT DISTINCT emp_id, dept_id FROM employees) e WHERE e.dept_id = d.dept_id), '')
           || ']' AS emp_ids
FROM departments d
"""
