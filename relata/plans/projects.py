"""Project and assignment queries: multi-way joins through the assignment
table, per-project statistics, period checks and per-employee selections.

Assignments are the large side; projects and staff are joined on their keys,
and statistics are aggregated per key before any join to the smaller side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import int_avg, norm_text
from relata.operators.aggregates import best_per_group, desc_nulls_last_key
from relata.operators.changes import delete_where
from relata.operators.joins import overlapping_pair_count
from relata.plans.common import (
    active_staff,
    assignments,
    departments,
    projects,
    staff,
    with_known_department,
)
from relata.sources.tables import deal_by, read_table
from relata.sources.workdir import cut, new_work_path


def busy_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects with two or more members whose integer average hours exceed 40."""
    per_project = assignments(spark, base_dir).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("hours").alias("total_hours"),
        F.count("hours").alias("_n"),
    )
    out = per_project.join(projects(spark, base_dir).select("project_id", "project_name"),
                           "project_id")
    avg_hours = int_avg(F.col("total_hours"), F.col("_n"))
    return out.where((F.col("members") >= 2) & (avg_hours > 40)).select(
        "project_id", "project_name", "members", avg_hours.alias("avg_hours"),
        F.col("total_hours").cast("long").alias("total_hours"),
    )


BUSY_PROJECTS_SQL = """
WITH ep AS (SELECT DISTINCT * FROM emp_projects)
SELECT p.project_id, p.project_name, count(*) AS members,
       CAST(trunc(sum(ep.hours) / count(ep.hours)) AS INTEGER) AS avg_hours,
       CAST(sum(ep.hours) AS BIGINT) AS total_hours
FROM ep JOIN projects p ON ep.project_id = p.project_id
GROUP BY p.project_id, p.project_name
HAVING count(*) >= 2 AND trunc(sum(ep.hours) / count(ep.hours)) > 40
"""


def assignment_details(spark: SparkSession, base_dir: str, strategy: str | None = None) -> DataFrame:
    """Active staff with their department, projects, roles and hours.

    ``strategy`` is an optional join hint for the staff join ('broadcast',
    'merge', 'shuffle_hash' or 'shuffle_replicate_nl'): it changes the physical
    join, never the rows.
    """
    emps = with_known_department(active_staff(spark, base_dir), departments(spark, base_dir),
                                 "dept_name").select("emp_id", "first_name", "dept_name")
    if strategy:
        emps = emps.hint(strategy)
    proj = projects(spark, base_dir).select("project_id", "project_name")
    return (
        assignments(spark, base_dir)
        .join(emps, "emp_id")
        .join(proj, "project_id")
        .select("emp_id", "first_name", "dept_name", "project_id", "project_name", "role", "hours")
    )


def assignment_details_merged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The assignment details with a sort-merge join forced on the staff side, for staff tables too large to broadcast."""
    return assignment_details(spark, base_dir, "merge")


ASSIGNMENT_DETAILS_SQL = """
WITH ep AS (SELECT DISTINCT * FROM emp_projects),
e AS (SELECT DISTINCT * FROM employees WHERE lower(rtrim(status)) = 'active')
SELECT e.emp_id, e.first_name, d.dept_name, p.project_id, p.project_name, ep.role, ep.hours
FROM ep JOIN e ON ep.emp_id = e.emp_id JOIN departments d ON e.dept_id = d.dept_id
JOIN projects p ON ep.project_id = p.project_id
"""


def members_paid_above_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project members who earn more than every lead of the same project.

    The best-paid lead is reduced to one row per project first, so members are
    compared with one value instead of with every lead.
    """
    pay = staff(spark, base_dir).select("emp_id", "salary")
    work = assignments(spark, base_dir).join(pay, "emp_id")
    is_lead = norm_text("role") == "lead"
    top_lead = work.where(is_lead).groupBy("project_id").agg(
        F.max("salary").alias("top_lead_salary")
    ).where(F.col("top_lead_salary").isNotNull())
    members = work.where(~is_lead | F.col("role").isNull()).select(
        "project_id", F.col("emp_id").alias("member_id"), F.col("salary").alias("member_salary")
    ).distinct()
    return members.join(top_lead, "project_id").where(
        F.col("member_salary") > F.col("top_lead_salary")
    ).select("project_id", "member_id", "member_salary", "top_lead_salary")


MEMBERS_PAID_ABOVE_LEAD_SQL = """
WITH w AS (SELECT DISTINCT ep.project_id, ep.emp_id, ep.role, e.salary
           FROM (SELECT DISTINCT * FROM emp_projects) ep
           JOIN (SELECT DISTINCT * FROM employees) e ON ep.emp_id = e.emp_id),
l AS (SELECT project_id, max(salary) AS top FROM w
      WHERE lower(rtrim(role)) = 'lead' GROUP BY project_id)
SELECT DISTINCT w.project_id, w.emp_id AS member_id, w.salary AS member_salary,
       l.top AS top_lead_salary
FROM w JOIN l ON w.project_id = l.project_id
WHERE (w.role IS NULL OR lower(rtrim(w.role)) <> 'lead') AND w.salary > l.top
"""


def assignments_in_project_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each assignment with its project's period and whether it joined inside it."""
    proj = projects(spark, base_dir).select("project_id", "start_date", "end_date")
    out = assignments(spark, base_dir).join(proj, "project_id")
    j, s, e = F.col("joined_at"), F.col("start_date"), F.col("end_date")
    in_period = F.when(j.isNull() | s.isNull(), F.lit(None).cast("boolean")).otherwise(
        (j >= s) & (e.isNull() | (j <= e))
    )
    return out.select("emp_id", "project_id", "hours", "joined_at", "start_date", "end_date",
                      in_period.alias("in_period"))


ASSIGNMENTS_IN_PROJECT_PERIOD_SQL = """
SELECT ep.emp_id, ep.project_id, ep.hours, ep.joined_at, p.start_date, p.end_date,
       CASE WHEN ep.joined_at IS NULL OR p.start_date IS NULL THEN NULL
            ELSE ep.joined_at >= p.start_date
                 AND (p.end_date IS NULL OR ep.joined_at <= p.end_date) END AS in_period
FROM (SELECT DISTINCT * FROM emp_projects) ep JOIN projects p ON ep.project_id = p.project_id
"""


def employee_double_booking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee, the number of pairs of their projects whose periods overlap."""
    proj = projects(spark, base_dir).where(F.col("start_date").isNotNull()).select(
        "project_id", "start_date", "end_date"
    )
    mine = (
        assignments(spark, base_dir).select("emp_id", "project_id").distinct().join(proj, "project_id")
    )
    counts = overlapping_pair_count(mine, "emp_id", "start_date", "end_date")
    return counts.where(F.col("overlapping_pairs") > 0)


EMPLOYEE_DOUBLE_BOOKING_SQL = """
WITH m AS (SELECT DISTINCT ep.emp_id, p.project_id, p.start_date, p.end_date
           FROM emp_projects ep JOIN projects p ON ep.project_id = p.project_id
           WHERE p.start_date IS NOT NULL)
SELECT a.emp_id, count(*) AS overlapping_pairs
FROM m a JOIN m b ON a.emp_id = b.emp_id AND a.project_id < b.project_id
WHERE greatest(a.start_date, b.start_date)
      <= least(coalesce(a.end_date, DATE '9999-12-31'), coalesce(b.end_date, DATE '9999-12-31'))
GROUP BY a.emp_id
"""


def staff_on_open_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees assigned to at least one project without an end date."""
    open_projects = projects(spark, base_dir).where(F.col("end_date").isNull()).select("project_id")
    on_open = assignments(spark, base_dir).select("emp_id", "project_id").join(
        open_projects, "project_id", "left_semi"
    )
    return staff(spark, base_dir).join(on_open, "emp_id", "left_semi").select(
        "emp_id", "first_name", "last_name"
    )


STAFF_ON_OPEN_PROJECTS_SQL = """
SELECT DISTINCT e.emp_id, e.first_name, e.last_name FROM employees e
WHERE e.emp_id IN (SELECT ep.emp_id FROM emp_projects ep JOIN projects p
                   ON ep.project_id = p.project_id WHERE p.end_date IS NULL)
"""


def top_project_per_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee with the assigned project of largest budget, or 'No Projects'."""
    proj = projects(spark, base_dir).select("project_id", "project_name", "budget")
    mine = assignments(spark, base_dir).select("emp_id", "project_id").distinct().join(
        proj, "project_id"
    )
    best = best_per_group(mine, ["emp_id"], desc_nulls_last_key("budget", "project_id"),
                          ["project_id", "project_name", "budget"]).withColumn("_hit", F.lit(True))
    out = staff(spark, base_dir).select("emp_id", "first_name").join(best, "emp_id", "left")
    return out.select(
        "emp_id",
        "first_name",
        "project_id",
        F.when(F.col("_hit"), F.col("project_name")).otherwise(F.lit("No Projects")).alias("top_project"),
        "budget",
    )


TOP_PROJECT_PER_EMPLOYEE_SQL = """
WITH m AS (SELECT DISTINCT ep.emp_id, p.project_id, p.project_name, p.budget
           FROM emp_projects ep JOIN projects p ON ep.project_id = p.project_id),
r AS (SELECT m.*, row_number() OVER (PARTITION BY emp_id
                                     ORDER BY budget DESC NULLS LAST, project_id) AS rn FROM m)
SELECT e.emp_id, e.first_name, r.project_id, coalesce(r.project_name, 'No Projects') AS top_project,
       r.budget
FROM (SELECT DISTINCT emp_id, first_name FROM employees) e
LEFT JOIN r ON r.emp_id = e.emp_id AND r.rn = 1
"""


def split_assignment_sheet(sheet: DataFrame) -> DataFrame:
    """Split a wide assignment sheet into employee, project and assignment rows.

    The sheet has emp_id, project_id, emp_name, project_name, role and hours,
    keyed by (emp_id, project_id). Names depend on one part of the key, so each
    moves to its own entity; joining the three back reproduces the sheet.
    """
    null_long = F.lit(None).cast("bigint")
    null_str = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    employee = sheet.select(F.lit("employee").alias("entity"), "emp_id", null_long.alias("project_id"),
                            F.col("emp_name").alias("name"), null_str.alias("role"),
                            null_int.alias("hours"))
    project = sheet.select(F.lit("project").alias("entity"), null_long.alias("emp_id"), "project_id",
                           F.col("project_name").alias("name"), null_str.alias("role"),
                           null_int.alias("hours"))
    assignment = sheet.select(F.lit("assignment").alias("entity"), "emp_id", "project_id",
                              null_str.alias("name"), "role", "hours")
    return employee.union(project).union(assignment).distinct()


def purge_orphan_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete assignments without an employee or a project; returns the removed rows as stored.

    The remaining rows are written as the new assignment table, in a new folder.
    """
    stored = read_table(spark, base_dir, "emp_projects")
    flagged = stored
    for table, key in (("employees", "emp_id"), ("projects", "project_id")):
        known = read_table(spark, base_dir, table).select(key).distinct().withColumn(f"_in_{table}", F.lit(True))
        flagged = flagged.join(known, key, "left")
    orphan = F.col("_in_employees").isNull() | F.col("_in_projects").isNull()
    kept, removed = delete_where(cut(flagged), orphan)
    kept.select(*stored.columns).write.parquet(new_work_path(spark, "emp_projects_purged"))
    return removed.select(*stored.columns)


PURGE_ORPHAN_ASSIGNMENTS_SQL = """
SELECT * FROM emp_projects ep
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.emp_id = ep.emp_id)
   OR NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = ep.project_id)
"""


def staff_project_calendar(spark: SparkSession, base_dir: str, as_of: str = "2025-01-05") -> DataFrame:
    """Per employee and month: projects engaged on, project days, and the most projects on one day.

    An assignment runs from the later of the project's start and the joining date to
    the earlier of the project's end and ``as_of``. The days of a month are kept as
    the bits of one number, so rows multiply by months, not by days, and repeated
    assignments merge with a bitwise OR. Employees are dealt over the tasks before their
    rows multiply, so the months of a whole file split never meet in one task.
    """
    proj = projects(spark, base_dir).select("project_id", "start_date", "end_date")
    month_start, month_end = F.greatest("month", "_from"), F.least(F.last_day("month"), "_to")
    one = F.lit(1).cast("long")
    days = F.call_function("shiftleft", one, F.day(month_end)) - F.call_function(
        "shiftleft", one, F.day(month_start) - 1
    )
    periods = (
        read_table(spark, base_dir, "emp_projects")
        .join(proj, "project_id")
        .select(
            "emp_id",
            "project_id",
            F.greatest("start_date", "joined_at").alias("_from"),
            F.least("end_date", F.lit(as_of).cast("date")).alias("_to"),
        )
        .where("_from <= _to")
    )
    engaged = (
        deal_by(periods, "emp_id")
        .withColumn(
            "month",
            F.explode(F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), F.expr("interval 1 month"))),
        )
        .groupBy("emp_id", "month", "project_id")
        .agg(F.bit_or(days).alias("_days"))
    )
    return engaged.groupBy("emp_id", "month").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum(F.bit_count("_days")).alias("project_days"),
        F.greatest(*[F.sum(F.getbit("_days", F.lit(day))) for day in range(31)]).alias("peak_projects"),
    )


STAFF_PROJECT_CALENDAR_SQL = """
WITH p AS (SELECT ep.emp_id, ep.project_id, greatest(p.start_date, ep.joined_at) AS a,
                  least(p.end_date, DATE '2025-01-05') AS b
           FROM emp_projects ep JOIN projects p ON p.project_id = ep.project_id),
d AS (SELECT DISTINCT emp_id, project_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day
      FROM p WHERE a <= b),
n AS (SELECT *, count(*) OVER (PARTITION BY emp_id, day) AS at_once FROM d)
SELECT emp_id, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT project_id) AS projects,
       count(*) AS project_days, max(at_once) AS peak_projects
FROM n GROUP BY ALL
"""


def project_labour_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every project's labour cost, with each employee's pay spread over their projects by hours, against its budget.

    Assignments count with hours above 0 and a known employee; those to unknown projects take
    their part of the pay too. Hours are summed per employee first, so the pay is split without a window.
    """
    work = assignments(spark, base_dir).where("hours > 0")
    hours = work.groupBy("emp_id").agg(F.sum("hours").alias("_all_hours"))
    rates = staff(spark, base_dir).join(hours, "emp_id").select("emp_id", (F.coalesce("salary", F.lit(0)).cast("double") / F.col("_all_hours")).alias("_rate"))
    costs = work.join(rates, "emp_id").groupBy("project_id").agg(
        F.count_distinct("emp_id").alias("members"), F.sum(F.col("hours") * F.col("_rate")).alias("labour_cost")
    )
    cost = F.coalesce("labour_cost", F.lit(0.0))
    return projects(spark, base_dir).join(costs, "project_id", "left").select(
        "project_id",
        "project_name",
        F.coalesce("members", F.lit(0)).alias("members"),
        cost.alias("labour_cost"),
        "budget",
        F.when(F.col("budget") > 0, cost / F.col("budget").cast("double")).alias("budget_share"),
    )


PROJECT_LABOUR_COST_SQL = """
WITH w AS (SELECT DISTINCT ep.* FROM emp_projects ep WHERE hours > 0 AND emp_id IN (SELECT emp_id FROM employees)),
part AS (SELECT w.project_id, w.emp_id,
                coalesce(e.salary, 0)::DOUBLE * w.hours / sum(w.hours) OVER (PARTITION BY w.emp_id) AS cost
         FROM w JOIN (SELECT DISTINCT emp_id, salary FROM employees) e ON e.emp_id = w.emp_id),
c AS (SELECT project_id, count(DISTINCT emp_id) AS members, sum(cost) AS cost FROM part GROUP BY project_id)
SELECT p.project_id, p.project_name, coalesce(c.members, 0) AS members, coalesce(c.cost, 0) AS labour_cost, p.budget,
       CASE WHEN p.budget > 0 THEN coalesce(c.cost, 0) / p.budget::DOUBLE END AS budget_share
FROM projects p LEFT JOIN c ON c.project_id = p.project_id
"""
