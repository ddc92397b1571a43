"""Set-based changes to the HR tables: the change feed and its audit trail,
maintained aggregates, referential actions, raises and transfers.

Every job writes each new table version to a new folder under the session's
shared work folder and returns the rows the change produced. Nothing is ever
written over a table that is being read.
"""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import is_active, norm_text
from relata.operators.changes import DELETE, delete_where, update_where
from relata.plans.common import changes, contacts, departments, projects, staff
from relata.plans.staff_feed import (
    EMPLOYEE_COLUMNS,
    EVENT_TIME_ORDER,
    StaffFeedJob,
    audit_events,
    fold_staff_feed,
    number_audit,
    staff_after,
    summary_of,
    summary_view,
)
from relata.sources.table_set import TableSet
from relata.sources.tables import read_table
from relata.sources.workdir import cut, new_work_path


def _folded_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot and whole feed, folded in event-time order."""
    return fold_staff_feed(staff(spark, base_dir), changes(spark, base_dir), EVENT_TIME_ORDER)


def final_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staff table after the whole change feed, in one pass."""
    return staff_after(_folded_feed(spark, base_dir), EVENT_TIME_ORDER)


def run_feed_job(
    spark: SparkSession, base_dir: str, batches_per_commit: int = 100, keep_rejects: bool = True,
    keep_summary: bool = True,
) -> StaffFeedJob:
    """Apply the change feed batch group by batch group to a fresh versioned store."""
    job = StaffFeedJob(spark, new_work_path(spark, "staff_feed"), EVENT_TIME_ORDER,
                       keep_rejects=keep_rejects, keep_summary=keep_summary)
    job.initialise(staff(spark, base_dir))
    job.run(read_table(spark, base_dir, "employee_changes"), batches_per_commit)
    return job


def apply_employee_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staff table after the last change, applied commit by commit.

    Each commit also writes the rejected feed rows with their reason.
    """
    return run_feed_job(spark, base_dir, keep_summary=False).staff()


def employee_audit_trail(spark: SparkSession, base_dir: str, tables: TableSet | None = None) -> DataFrame:
    """The audit rows insert, update and delete triggers would log, appended to the audit table.

    In an existing table set their ids go on from the last one stored; without one a new table begins.
    """
    tables = tables or TableSet(spark, new_work_path(spark, "employee_audit"))
    last = tables.counter("audit_id")
    events = audit_events(_folded_feed(spark, base_dir).where(F.col("op") != "SNAPSHOT"))
    audit = number_audit(events, EVENT_TIME_ORDER, start=last + 1)
    tables.commit(added={"employee_audit": audit}, counters={"audit_id": last + audit.count()})
    return audit


def archive_deleted_employees(spark: SparkSession, base_dir: str, tables: TableSet | None = None) -> DataFrame:
    """Rows removed by applied DELETEs, as they stood before, with who and when; appended to the archive of ``tables``."""
    folded = _folded_feed(spark, base_dir)
    deletes = folded.where((F.col("op") == DELETE) & F.col("_applied"))
    rows = deletes.select(
        "change_id", "emp_id", "_feed_before.*", "_rest_before.*",
        F.col("changed_at").alias("deleted_at"), F.col("changed_by").alias("deleted_by"),
    )
    archive = cut(rows.select("change_id", *EMPLOYEE_COLUMNS, "deleted_at", "deleted_by"))
    tables = tables or TableSet(spark, new_work_path(spark, "employee_archive"))
    tables.commit(added={"employee_archive": archive})
    return archive


def dept_summary_materialized(
    spark: SparkSession, base_dir: str, table: str | None = None
) -> DataFrame:
    """Store the per-department summary as a named table and read it back by name.

    Without a name the table gets a fresh one per run; an existing table is
    never replaced.
    """
    table = table or f"dept_summary_{uuid.uuid4().hex[:8]}"
    summary = summary_view(summary_of(staff(spark, base_dir)))
    summary.write.option("path", new_work_path(spark, table)).mode("errorifexists").saveAsTable(table)
    stored = spark.table(table)
    return stored.join(departments(spark, base_dir).select("dept_id", "dept_name"), "dept_id").select(
        "dept_id", "dept_name", "headcount", "total_sal", "active_cnt"
    )


DEPT_SUMMARY_MATERIALIZED_SQL = """
SELECT e.dept_id, d.dept_name, count(*) AS headcount, sum(e.salary) AS total_sal,
       count(*) FILTER (WHERE lower(rtrim(e.status)) = 'active') AS active_cnt
FROM (SELECT DISTINCT * FROM employees) e JOIN departments d ON e.dept_id = d.dept_id
GROUP BY e.dept_id, d.dept_name
"""


def dept_summary_maintained(spark: SparkSession, base_dir: str) -> DataFrame:
    """The department summary kept current by each commit's signed deltas."""
    return run_feed_job(spark, base_dir, keep_rejects=False).summary()


def changed_employees_null_safe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees in both the snapshot and the final table whose salary, status or
    department differ, NULL comparing equal to NULL."""
    before = staff(spark, base_dir).select(
        "emp_id", F.col("salary").alias("_s0"), F.col("status").alias("_t0"), F.col("dept_id").alias("_d0")
    )
    after = final_staff(spark, base_dir).select("emp_id", "salary", "status", "dept_id")
    both = before.join(after, "emp_id")
    out = both.select(
        "emp_id",
        (~F.col("_s0").eqNullSafe(F.col("salary"))).alias("salary_changed"),
        (~F.col("_t0").eqNullSafe(F.col("status"))).alias("status_changed"),
        (~F.col("_d0").eqNullSafe(F.col("dept_id"))).alias("dept_changed"),
    )
    return out.where(F.col("salary_changed") | F.col("status_changed") | F.col("dept_changed"))


def deleted_employee_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """emp_ids in the snapshot and absent after the whole feed."""
    before = staff(spark, base_dir).select("emp_id")
    return before.join(final_staff(spark, base_dir).select("emp_id"), "emp_id", "left_anti")


def employee_delete_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carry employee deletions to assignments and contacts (ON DELETE CASCADE)."""
    deleted = cut(deleted_employee_ids(spark, base_dir))
    work = read_table(spark, base_dir, "emp_projects")
    cont = contacts(spark, base_dir)
    work.join(deleted, "emp_id", "left_anti").write.parquet(new_work_path(spark, "emp_projects"))
    cont.join(deleted, "emp_id", "left_anti").write.parquet(new_work_path(spark, "employee_contacts"))
    removed_work = work.join(deleted, "emp_id", "left_semi").groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("assignments_removed")
    )
    removed_contacts = cont.join(deleted, "emp_id", "left_semi").groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("contacts_removed")
    )
    return deleted.join(removed_work, "emp_id", "left").join(removed_contacts, "emp_id", "left").select(
        "emp_id",
        F.coalesce("assignments_removed", F.lit(0)).cast("long").alias("assignments_removed"),
        F.coalesce("contacts_removed", F.lit(0)).cast("long").alias("contacts_removed"),
    )


# The change log's emp_id default: the id deleted employees are pointed at.
DEFAULT_EMP_ID = 0
# Ids that log rows may hold although no employee has them.
PARENTLESS_EMP_IDS = (0,)


def change_log_set_default(
    spark: SparkSession, base_dir: str, default_id: int = DEFAULT_EMP_ID
) -> DataFrame:
    """Point change-log rows of deleted employees at the default id (ON DELETE SET DEFAULT).

    A default id that is neither an employee's nor allowed to have no parent row is
    refused before anything is written.
    """
    if default_id not in PARENTLESS_EMP_IDS and final_staff(spark, base_dir).where(F.col("emp_id") == default_id).isEmpty():
        raise ValueError(f"no employee has the default id {default_id}")
    log = changes(spark, base_dir)
    deleted = deleted_employee_ids(spark, base_dir).withColumn("_hit", F.lit(True))
    marked = log.join(deleted, "emp_id", "left")
    hit = F.coalesce("_hit", F.lit(False))
    reset = marked.withColumn("_new_emp_id", F.when(hit, F.lit(default_id).cast("bigint")).otherwise(F.col("emp_id")))
    reset = cut(reset)
    reset.select(*[F.col("_new_emp_id").alias("emp_id") if c == "emp_id" else F.col(c) for c in log.columns]).write.parquet(
        new_work_path(spark, "employee_changes_reset")
    )
    return reset.where(hit).select(
        "change_id", F.col("emp_id").alias("old_emp_id"), F.col("_new_emp_id").alias("new_emp_id")
    )


def apply_column_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill the columns an INSERT feed omits with their defaults, keeping explicit NULLs.

    hire_date and created_at default to the insert time; phone, job_title and
    country_id have no default. status is carried by the feed, so its value,
    NULL included, is kept; only a feed without the column would take the
    current default.
    """
    inserts = changes(spark, base_dir, F.col("op") == "INSERT")
    return fill_defaults(inserts, staff_defaults()).select(
        "change_id", "emp_id", "status", "hire_date", "created_at", "phone", "job_title", "country_id"
    )


def staff_defaults() -> dict:
    """Declared defaults of the staff table; status 'pending' replaced the earlier 'active'."""
    return {
        "status": F.lit("pending"),
        "hire_date": F.to_date(F.col("changed_at")),
        "created_at": F.col("changed_at"),
        "phone": F.lit(None).cast("string"),
        "job_title": F.lit(None).cast("string"),
        "country_id": F.lit(None).cast("int"),
    }


def fill_defaults(rows: DataFrame, defaults: dict) -> DataFrame:
    """Add each defaulted column the rows do not carry; carried columns keep their values."""
    missing = {c: e for c, e in defaults.items() if c not in rows.columns}
    return rows.withColumns(missing)


def salary_raise_by_department(
    spark: SparkSession, base_dir: str, dept_ids: tuple[int, ...] = (1, 3), factor: str = "1.10"
) -> DataFrame:
    """Raise salaries in the listed departments; write the new table, return old and new images."""
    emps = staff(spark, base_dir)
    raised = update_where(
        emps.withColumn("_old_salary", F.col("salary")),
        F.col("dept_id").isin(*dept_ids),
        {"salary": F.round(F.col("salary") * F.lit(Decimal(factor)), 2)},
    )
    raised.select(*EMPLOYEE_COLUMNS).write.parquet(new_work_path(spark, "staff_raised"))
    return raised.select(
        "emp_id",
        F.col("_old_salary").alias("old_salary"),
        F.col("salary").alias("new_salary"),
        (F.col("_targeted") & F.col("_old_salary").isNotNull()).alias("changed"),
    )


SALARY_RAISE_BY_DEPARTMENT_SQL = """
SELECT emp_id, salary AS old_salary,
       CASE WHEN dept_id IN (1, 3) THEN CAST(round(salary * 1.10, 2) AS DECIMAL(10,2))
            ELSE salary END AS new_salary,
       coalesce(dept_id IN (1, 3), false) AND salary IS NOT NULL AS changed
FROM (SELECT DISTINCT * FROM employees)
"""


def _raise(emps: DataFrame, dept_id: int, factor: Decimal) -> DataFrame:
    return update_where(emps, F.col("dept_id") == dept_id,
                        {"salary": F.round(F.col("salary") * F.lit(factor), 2)}).drop("_targeted")


def _over_budget(emps: DataFrame, depts: DataFrame) -> int:
    """Number of departments whose payroll exceeds a known budget (one number to the Spark driver)."""
    payroll = emps.groupBy("dept_id").agg(F.sum("salary").alias("_payroll"))
    over = depts.where(F.col("budget").isNotNull()).join(payroll, "dept_id").where(
        F.col("_payroll") > F.col("budget")
    )
    return over.count()


def raises_with_savepoint(
    spark: SparkSession, base_dir: str, steps: tuple[int, ...] = (1, 3), factor: str = "1.10"
) -> DataFrame:
    """Apply department raises in sequence, keeping each step only while the budget check holds."""
    depts = departments(spark, base_dir)
    kept = cut(staff(spark, base_dir))
    kept_steps = 0
    for dept_id in steps:
        candidate = cut(_raise(kept, dept_id, Decimal(factor)))
        if _over_budget(candidate, depts):
            break
        kept, kept_steps = candidate, kept_steps + 1
    kept.write.parquet(new_work_path(spark, "staff_after_raises"))
    return kept.where(F.col("dept_id").isin(*steps)).select(
        "emp_id", "dept_id", "salary", F.lit(kept_steps).alias("steps_kept")
    )


def budget_transfer(
    spark: SparkSession, base_dir: str, amount: str = "500000.00", from_dept: int = 2, to_dept: int = 1
) -> DataFrame:
    """Move ``amount`` of budget between two departments, all or nothing."""
    depts = departments(spark, base_dir)
    amt = F.lit(Decimal(amount))
    check = depts.agg(
        F.count_if(F.col("dept_id") == from_dept).alias("_src_rows"),
        F.count_if(F.col("dept_id") == to_dept).alias("_dst_rows"),
        F.max(F.when(F.col("dept_id") == from_dept, F.col("budget"))).alias("_src_budget"),
        F.max(F.when(F.col("dept_id") == to_dept, F.col("budget"))).alias("_dst_budget"),
    )
    ok = (
        (F.col("_src_rows") == 1) & (F.col("_dst_rows") == 1) & F.col("_src_budget").isNotNull()
        & F.col("_dst_budget").isNotNull() & (F.col("_src_budget") - amt >= 0)
    )
    applied = bool(check.select(F.coalesce(ok, F.lit(False)).alias("ok")).first().ok)
    moved = depts.withColumn(
        "budget",
        F.when(F.lit(applied) & (F.col("dept_id") == from_dept), F.col("budget") - amt)
        .when(F.lit(applied) & (F.col("dept_id") == to_dept), F.col("budget") + amt)
        .otherwise(F.col("budget"))
        .cast("decimal(15,2)"),
    )
    if applied:
        moved.write.parquet(new_work_path(spark, "departments"))
    return moved.select("dept_id", "dept_name", "budget", F.lit(applied).alias("applied"))


def department_delete_set_null(
    spark: SparkSession, base_dir: str, dept_name: str = "Human Resources"
) -> DataFrame:
    """Delete departments by name and clear the department of their staff and projects."""
    depts = departments(spark, base_dir)
    gone = norm_text("dept_name") == dept_name.rstrip(" ").lower()
    kept, deleted = delete_where(depts, gone)
    deleted_ids = deleted.select("dept_id").withColumn("_hit", F.lit(True))
    kept.write.parquet(new_work_path(spark, "departments"))
    changed = []
    for table, frame, key in (
        ("employees", staff(spark, base_dir), "emp_id"),
        ("projects", projects(spark, base_dir), "project_id"),
    ):
        marked = frame.join(F.broadcast(deleted_ids), "dept_id", "left")
        hit = F.coalesce("_hit", F.lit(False))
        marked.withColumn("dept_id", F.when(hit, F.lit(None).cast("int")).otherwise(F.col("dept_id"))).select(
            *frame.columns
        ).write.parquet(new_work_path(spark, table))
        changed.append(
            marked.where(hit).select(
                F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                F.col("dept_id").alias("old_dept_id"), F.lit(None).cast("int").alias("new_dept_id"),
            )
        )
    return changed[0].unionByName(changed[1])


def project_delete_blocked(spark: SparkSession, base_dir: str, status: str = "Completed") -> DataFrame:
    """Delete projects with ``status`` unless assignments still refer to them (NO ACTION)."""
    proj = projects(spark, base_dir)
    asked = proj.where(norm_text("status") == status.rstrip(" ").lower()).select("project_id")
    refs = read_table(spark, base_dir, "emp_projects").join(asked, "project_id", "left_semi").groupBy(
        "project_id"
    ).agg(F.count(F.lit(1)).alias("_refs"))
    report = asked.join(refs, "project_id", "left").select(
        "project_id",
        (F.coalesce("_refs", F.lit(0)) > 0).alias("blocked"),
        F.coalesce("_refs", F.lit(0)).cast("long").alias("referring_rows"),
    )
    report = cut(report)
    if report.where("blocked").limit(1).count() == 0:
        proj.join(asked, "project_id", "left_anti").write.parquet(new_work_path(spark, "projects"))
    return report


def department_renumber_cascade(spark: SparkSession, base_dir: str, shift: int = 1000) -> DataFrame:
    """Give every department id + ``shift`` and carry it to staff and projects (ON UPDATE CASCADE)."""
    depts = departments(spark, base_dir)
    key_map = depts.select(F.col("dept_id"), (F.col("dept_id") + shift).alias("_new_dept_id"))
    depts.withColumn("dept_id", F.col("dept_id") + shift).write.parquet(new_work_path(spark, "departments"))
    changed = [
        key_map.select(F.lit("departments").alias("table_name"), F.col("dept_id").cast("bigint").alias("row_id"),
                       F.col("dept_id").alias("old_dept_id"), F.col("_new_dept_id").alias("new_dept_id"))
    ]
    for table, frame, key in (
        ("employees", staff(spark, base_dir), "emp_id"),
        ("projects", projects(spark, base_dir), "project_id"),
    ):
        marked = frame.join(F.broadcast(key_map), "dept_id", "left")
        marked.withColumn("dept_id", F.coalesce("_new_dept_id", "dept_id")).select(*frame.columns).write.parquet(
            new_work_path(spark, table)
        )
        changed.append(
            marked.where(F.col("_new_dept_id").isNotNull()).select(
                F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                F.col("dept_id").alias("old_dept_id"), F.col("_new_dept_id").alias("new_dept_id"),
            )
        )
    return changed[0].unionByName(changed[1]).unionByName(changed[2])


def employee_table_reshape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop phone, add is_active and a defaulted bonus_pct, and rewrite the staff table."""
    reshaped = staff(spark, base_dir).drop("phone").withColumns(
        {
            "is_active": F.coalesce(is_active("status"), F.lit(False)),
            "bonus_pct": F.lit(Decimal("0.00")).cast("decimal(5,2)"),
        }
    )
    path = new_work_path(spark, "staff_reshaped")
    reshaped.write.parquet(path)
    return spark.read.parquet(path)


def identity_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per keyed table: the highest key stored, with seed 1 and step 1."""
    parts = []
    for table, key in (("employees", "emp_id"), ("projects", "project_id"),
                       ("customer_orders", "order_id"), ("employee_changes", "change_id")):
        parts.append(
            read_table(spark, base_dir, table).agg(F.max(key).cast("bigint").alias("current_identity")).select(
                F.lit(table).alias("table_name"), "current_identity",
                F.lit(1).cast("bigint").alias("seed"), F.lit(1).cast("bigint").alias("increment"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


IDENTITY_STATUS_SQL = """
SELECT 'employees' AS table_name, max(emp_id) AS current_identity, 1::BIGINT AS seed,
       1::BIGINT AS increment FROM employees
UNION ALL SELECT 'projects', max(project_id), 1, 1 FROM projects
UNION ALL SELECT 'customer_orders', max(order_id), 1, 1 FROM customer_orders
UNION ALL SELECT 'employee_changes', max(change_id), 1, 1 FROM employee_changes
"""


APPLY_COLUMN_DEFAULTS_SQL = """
SELECT DISTINCT change_id, emp_id, status, CAST(changed_at AS DATE) AS hire_date, changed_at AS created_at,
       NULL::VARCHAR AS phone, NULL::VARCHAR AS job_title, NULL::INTEGER AS country_id
FROM employee_changes WHERE op = 'INSERT'
"""

DEPARTMENT_DELETE_SET_NULL_SQL = """
WITH gone AS (SELECT dept_id FROM departments WHERE lower(rtrim(dept_name, ' ')) = 'human resources')
SELECT DISTINCT 'employees' AS table_name, emp_id AS row_id, dept_id AS old_dept_id, NULL::INTEGER AS new_dept_id
FROM employees WHERE dept_id IN (SELECT dept_id FROM gone)
UNION ALL
SELECT 'projects', project_id, dept_id, NULL FROM projects WHERE dept_id IN (SELECT dept_id FROM gone)
"""

PROJECT_DELETE_BLOCKED_SQL = """
SELECT p.project_id, count(ep.project_id) > 0 AS blocked, count(ep.project_id) AS referring_rows
FROM projects p LEFT JOIN emp_projects ep ON ep.project_id = p.project_id
WHERE lower(rtrim(p.status, ' ')) = 'completed' GROUP BY p.project_id
"""

DEPARTMENT_RENUMBER_CASCADE_SQL = """
SELECT 'departments' AS table_name, CAST(dept_id AS BIGINT) AS row_id, dept_id AS old_dept_id,
       dept_id + 1000 AS new_dept_id FROM departments
UNION ALL SELECT DISTINCT 'employees', emp_id, dept_id, dept_id + 1000 FROM employees
  WHERE dept_id IN (SELECT dept_id FROM departments)
UNION ALL SELECT 'projects', project_id, dept_id, dept_id + 1000 FROM projects
  WHERE dept_id IN (SELECT dept_id FROM departments)
"""

BUDGET_TRANSFER_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE dept_id = 2) = 1 AND count(*) FILTER (WHERE dept_id = 1) = 1
                  AND max(budget) FILTER (WHERE dept_id = 2) IS NOT NULL
                  AND max(budget) FILTER (WHERE dept_id = 1) IS NOT NULL
                  AND max(budget) FILTER (WHERE dept_id = 2) - 500000 >= 0 AS ok FROM departments)
SELECT dept_id, dept_name,
       CAST(CASE WHEN coalesce(c.ok, false) AND dept_id = 2 THEN budget - 500000
                 WHEN coalesce(c.ok, false) AND dept_id = 1 THEN budget + 500000
                 ELSE budget END AS DECIMAL(15,2)) AS budget,
       coalesce(c.ok, false) AS applied
FROM departments, c
"""

EMPLOYEE_TABLE_RESHAPE_SQL = """
SELECT DISTINCT emp_id, first_name, last_name, email, job_title, salary, age, status, dept_id, country_id,
       manager_id, hire_date, created_at, coalesce(lower(rtrim(status, ' ')) = 'active', false) AS is_active,
       CAST(0 AS DECIMAL(5,2)) AS bonus_pct
FROM employees
"""

RAISES_WITH_SAVEPOINT_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees),
s1 AS (SELECT emp_id, dept_id,
              CASE WHEN dept_id = 1 THEN CAST(round(salary * 1.10, 2) AS DECIMAL(10,2)) ELSE salary END AS salary
       FROM e),
s2 AS (SELECT emp_id, dept_id,
              CASE WHEN dept_id = 3 THEN CAST(round(salary * 1.10, 2) AS DECIMAL(10,2)) ELSE salary END AS salary
       FROM s1),
ok1 AS (SELECT count(*) = 0 AS ok FROM (SELECT dept_id, sum(salary) AS p FROM s1 GROUP BY dept_id) x
        JOIN departments d ON d.dept_id = x.dept_id WHERE d.budget IS NOT NULL AND x.p > d.budget),
ok2 AS (SELECT count(*) = 0 AS ok FROM (SELECT dept_id, sum(salary) AS p FROM s2 GROUP BY dept_id) x
        JOIN departments d ON d.dept_id = x.dept_id WHERE d.budget IS NOT NULL AND x.p > d.budget),
k AS (SELECT CASE WHEN NOT ok1.ok THEN 0 WHEN NOT ok2.ok THEN 1 ELSE 2 END AS steps FROM ok1, ok2)
SELECT e.emp_id, e.dept_id,
       CASE k.steps WHEN 0 THEN e.salary WHEN 1 THEN s1.salary ELSE s2.salary END AS salary,
       CAST(k.steps AS INTEGER) AS steps_kept
FROM e JOIN s1 USING (emp_id) JOIN s2 USING (emp_id), k WHERE e.dept_id IN (1, 3)
"""
