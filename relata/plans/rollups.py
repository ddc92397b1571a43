"""Subtotal reports: ROLLUP, CUBE and GROUPING SETS over staff, and the grade
reports that band-join salaries first.

Levels and labels come from ``grouping()`` so that a real NULL value is never
mistaken for a subtotal row. Spark expands each input row once per grouping
set and aggregates partially before the shuffle, so subtotals cost one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import exact_avg, int_avg, is_active
from relata.operators.joins import band_join
from relata.plans.common import assignments, departments, grades, staff, with_known_department


def _level(*grouping_cols: str):
    """Number of rolled-up columns: 0 for detail rows, one more per subtotal level."""
    total = F.lit(0)
    for c in grouping_cols:
        total = total + F.grouping(c)
    return total.cast("int")


def department_status_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount and pay by department name and status, with subtotals and a total."""
    emps = with_known_department(staff(spark, base_dir), departments(spark, base_dir), "dept_name")
    out = emps.rollup("dept_name", "status").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").alias("total_salary"),
        F.count("salary").alias("_n"),
        _level("dept_name", "status").alias("level"),
        F.grouping("dept_name").alias("_g_dept"),
        F.grouping("status").alias("_g_status"),
    )
    return out.select(
        F.when(F.col("_g_dept") == 1, F.lit("GRAND TOTAL")).otherwise(F.col("dept_name")).alias("dept"),
        F.when(F.col("_g_status") == 1, F.lit("ALL STATUSES")).otherwise(F.col("status")).alias("status"),
        "level",
        "headcount",
        "total_salary",
        exact_avg(F.col("total_salary"), F.col("_n")).alias("avg_salary"),
    )


DEPARTMENT_STATUS_ROLLUP_SQL = """
WITH e AS (SELECT DISTINCT e.*, d.dept_name FROM employees e
           JOIN departments d ON e.dept_id = d.dept_id)
SELECT CASE WHEN grouping(dept_name) = 1 THEN 'GRAND TOTAL' ELSE dept_name END AS dept,
       CASE WHEN grouping(status) = 1 THEN 'ALL STATUSES' ELSE status END AS status,
       CAST(grouping(dept_name) + grouping(status) AS INTEGER) AS level,
       count(*) AS headcount, sum(salary) AS total_salary,
       CAST(round(avg(salary), 2) AS DECIMAL(14,2)) AS avg_salary
FROM e GROUP BY ROLLUP (dept_name, status)
"""


def department_status_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount and total pay for every combination of dept_id and status."""
    return staff(spark, base_dir).cube("dept_id", "status").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").alias("total_salary"),
    ).select("dept_id", "status", "grouping_id", "headcount", "total_salary")


DEPARTMENT_STATUS_CUBE_SQL = """
SELECT dept_id, status, CAST(grouping(dept_id, status) AS INTEGER) AS grouping_id,
       count(*) AS headcount, sum(salary) AS total_salary
FROM (SELECT DISTINCT * FROM employees) GROUP BY CUBE (dept_id, status)
"""


def department_status_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount by department, by status and overall, in one pass."""
    return (
        staff(spark, base_dir)
        .groupingSets([["dept_id"], ["status"], []], "dept_id", "status")
        .agg(F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("headcount"))
        .select("dept_id", "status", "grouping_id", "headcount")
    )


DEPARTMENT_STATUS_GROUPING_SETS_SQL = """
SELECT dept_id, status, CAST(grouping(dept_id, status) AS INTEGER) AS grouping_id,
       count(*) AS headcount
FROM (SELECT DISTINCT * FROM employees) GROUP BY GROUPING SETS ((dept_id), (status), ())
"""


def grade_rollup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount and average pay by department name and grade, with subtotals."""
    emps = with_known_department(staff(spark, base_dir), departments(spark, base_dir), "dept_name")
    graded = band_join(emps, "salary", grades(spark, base_dir), "min_salary", "max_salary")
    out = graded.rollup("dept_name", "grade").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").alias("_sum"),
        F.count("salary").alias("_n"),
        _level("dept_name", "grade").alias("level"),
        F.grouping("dept_name").alias("_g_dept"),
        F.grouping("grade").alias("_g_grade"),
    )
    return out.select(
        F.when(F.col("_g_dept") == 1, F.lit("ALL")).otherwise(F.col("dept_name")).alias("dept"),
        F.when(F.col("_g_grade") == 1, F.lit("ALL")).otherwise(F.col("grade")).alias("grade"),
        "level",
        "headcount",
        exact_avg(F.col("_sum"), F.col("_n")).alias("avg_salary"),
    )


GRADE_ROLLUP_REPORT_SQL = """
WITH e AS (SELECT DISTINCT e.*, d.dept_name FROM employees e
           JOIN departments d ON e.dept_id = d.dept_id),
g AS (SELECT e.*, s.grade FROM e JOIN salary_grades s
      ON e.salary BETWEEN s.min_salary AND s.max_salary)
SELECT CASE WHEN grouping(dept_name) = 1 THEN 'ALL' ELSE dept_name END AS dept,
       CASE WHEN grouping(grade) = 1 THEN 'ALL' ELSE grade END AS grade,
       CAST(grouping(dept_name) + grouping(grade) AS INTEGER) AS level,
       count(*) AS headcount, CAST(round(avg(salary), 2) AS DECIMAL(14,2)) AS avg_salary
FROM g GROUP BY ROLLUP (dept_name, grade)
"""


def grade_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every grade with its assignment-weighted active headcount and integer average hours."""
    g = grades(spark, base_dir)
    active = staff(spark, base_dir).where(is_active("status")).select("emp_id", "salary")
    graded = band_join(active, "salary", g.select("grade", "min_salary", "max_salary"),
                       "min_salary", "max_salary")
    work = assignments(spark, base_dir).select("emp_id", "hours")
    pairs = graded.join(work, "emp_id", "left")
    per_grade = pairs.groupBy("grade").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.count_distinct("emp_id").alias("_emps"),
        F.sum("hours").alias("_hours"),
        F.count("hours").alias("_n"),
    )
    return g.join(per_grade, "grade", "left").select(
        "grade",
        "label",
        F.coalesce("_pairs", F.lit(0)).cast("long").alias("employee_count"),
        F.coalesce("_emps", F.lit(0)).cast("long").alias("distinct_employees"),
        int_avg(F.col("_hours"), F.col("_n")).alias("avg_proj_hours"),
    )


GRADE_COVERAGE_REPORT_SQL = """
WITH a AS (SELECT DISTINCT emp_id, salary FROM employees WHERE lower(rtrim(status)) = 'active'),
ep AS (SELECT DISTINCT * FROM emp_projects),
p AS (SELECT s.grade, a.emp_id, ep.hours FROM a
      JOIN salary_grades s ON a.salary BETWEEN s.min_salary AND s.max_salary
      LEFT JOIN ep ON ep.emp_id = a.emp_id)
SELECT g.grade, g.label, count(p.grade) AS employee_count,
       count(DISTINCT p.emp_id) AS distinct_employees,
       CAST(trunc(sum(p.hours) / count(p.hours)) AS INTEGER) AS avg_proj_hours
FROM salary_grades g LEFT JOIN p ON p.grade = g.grade GROUP BY g.grade, g.label
"""


# Statuses turned into columns by the pivot, in output order.
PIVOT_STATUSES = ["active", "inactive", "pending"]


def department_status_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per department with staff: one headcount column per listed status, 0 for an empty cell.

    Statuses are matched ignoring case and trailing spaces; other statuses and
    NULL are not counted in any column. The values are listed, so the pivot
    needs no extra pass to find them.
    """
    emps = with_known_department(staff(spark, base_dir), departments(spark, base_dir), "dept_name")
    counted = (
        emps.withColumn("_status", F.lower(F.rtrim("status")))
        .groupBy("dept_id", "dept_name")
        .pivot("_status", PIVOT_STATUSES)
        .count()
    )
    return counted.select(
        "dept_id", "dept_name", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in PIVOT_STATUSES]
    )


DEPARTMENT_STATUS_PIVOT_SQL = """
WITH e AS (SELECT DISTINCT e.*, d.dept_name FROM employees e JOIN departments d ON e.dept_id = d.dept_id)
SELECT dept_id, dept_name,
       count(*) FILTER (WHERE lower(rtrim(status, ' ')) = 'active') AS active,
       count(*) FILTER (WHERE lower(rtrim(status, ' ')) = 'inactive') AS inactive,
       count(*) FILTER (WHERE lower(rtrim(status, ' ')) = 'pending') AS pending
FROM e GROUP BY dept_id, dept_name
"""
