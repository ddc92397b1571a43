"""Edits made on views of the staff table, carried to the staff table and its audit table.

Each edit is one action on a ``TableSet`` with the tables ``employees``,
``employee_audit`` and ``employee_archive``: the staff rows and the audit rows become
visible together, and audit ids go on from action to action.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import norm_text
from relata.functions.stamps import run_stamp
from relata.operators.changes import DELETE, INSERT, UPDATE, update_from_join
from relata.operators.keys import dense_number
from relata.plans.staff_feed import AUDIT_COLUMNS, EMPLOYEE_COLUMNS
from relata.sources.table_set import TableSet
from relata.sources.tables import SCHEMAS
from relata.sources.workdir import cut

AUDIT_SCHEMA = (
    "audit_id bigint, change_id bigint, action string, emp_id bigint, old_salary decimal(10,2), new_salary decimal(10,2), "
    "old_status string, new_status string, changed_at timestamp_ntz, changed_by string"
)
#: Columns of the employee-with-department view that reach the staff table.
VIEW_WRITABLE = ["first_name", "last_name", "salary", "status"]


def stored_staff(tables: TableSet) -> DataFrame:
    return tables.read("employees", SCHEMAS["employees"])


def stored_audit(tables: TableSet) -> DataFrame:
    return tables.read("employee_audit", AUDIT_SCHEMA)


def _numbered(tables: TableSet, events: DataFrame, stamp: dict[str, Column]) -> tuple[DataFrame, int]:
    """Audit rows for ``events`` with the ids that follow the last stored one; and the new last id."""
    last = tables.counter("audit_id")
    rows = dense_number(events.withColumns(stamp), ["emp_id", "action"], "audit_id", start=last + 1)
    rows = rows.withColumn("change_id", F.lit(None).cast("bigint")).select(*AUDIT_COLUMNS)
    return rows, last + rows.count()


def edit_public_view(
    tables: TableSet,
    inserted: DataFrame | None = None,
    deleted: DataFrame | None = None,
    at: dt.datetime | None = None,
    user: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Carry rows inserted into and deleted from the public employee view to the staff table.

    ``inserted`` has emp_id, first_name, last_name, status, dept_id and the insert time
    ``changed_at``, from which hire_date and created_at follow; what the view doesn't carry is
    NULL. ``deleted`` has emp_id. Returns the action's audit rows, stamped with one time and
    one user (by default those of the run), and the removed staff rows. The view has no key:
    an inserted id that exists already gets a second row.
    """
    spark, staff = tables.spark, stored_staff(tables)
    nobody = spark.createDataFrame([], SCHEMAS["employees"])
    new = nobody if inserted is None else cut(as_staff_rows(inserted).select(*EMPLOYEE_COLUMNS))
    removed = nobody if deleted is None else cut(staff.join(deleted.select("emp_id"), "emp_id", "left_semi").select(*EMPLOYEE_COLUMNS))
    money, text = F.lit(None).cast("decimal(10,2)"), F.lit(None).cast("string")
    events = new.select(
        F.lit(INSERT).alias("action"), "emp_id", money.alias("old_salary"), money.alias("new_salary"),
        text.alias("old_status"), F.col("status").alias("new_status"),
    ).union(removed.select(F.lit(DELETE), "emp_id", "salary", money, "status", text))
    audit, last = _numbered(tables, events, run_stamp(spark, at, user))
    if deleted is None:
        tables.commit(added={"employees": new, "employee_audit": audit}, counters={"audit_id": last})
    else:
        left = staff.join(deleted.select("emp_id"), "emp_id", "left_anti").select(*EMPLOYEE_COLUMNS)
        tables.commit({"employees": left.union(new)}, {"employee_audit": audit}, {"audit_id": last})
    return audit, removed


def as_staff_rows(view_rows: DataFrame) -> DataFrame:
    """Rows of the public view with the staff columns that it lacks: the times from ``changed_at``, the rest NULL."""
    types = dict(view_rows.sparkSession.createDataFrame([], SCHEMAS["employees"]).dtypes)
    filled = {c: F.lit(None) for c in EMPLOYEE_COLUMNS if c not in view_rows.columns}
    filled |= {"hire_date": F.to_date("changed_at"), "created_at": F.col("changed_at")}
    return view_rows.withColumns({c: value.cast(types[c]) for c, value in filled.items()})


def edit_employee_view(
    tables: TableSet, edits: DataFrame, at: dt.datetime | None = None, user: str | None = None
) -> DataFrame:
    """Carry edits of the employee-with-department view to the staff table.

    ``edits`` has emp_id and the view's columns (first_name, last_name, salary, status,
    dept_name), one row per emp_id. Only the four staff columns are written, by emp_id.
    An edit is logged when salary or status differ; a comparison with NULL is no
    difference, and status ignores case and trailing spaces. Returns every edited
    employee with old and new values and whether the edit was logged.
    """
    staff = stored_staff(tables)
    before = staff.select("emp_id", F.col("salary").alias("old_salary"), F.col("status").alias("old_status"))
    updated = cut(update_from_join(staff, edits.select("emp_id", *VIEW_WRITABLE), "emp_id", VIEW_WRITABLE))
    differs = (F.col("old_salary") != F.col("new_salary")) | (norm_text("old_status") != norm_text("new_status"))
    edited = (
        updated.where("_matched")
        .select("emp_id", F.col("salary").alias("new_salary"), F.col("status").alias("new_status"), "dept_id")
        .join(before, "emp_id")
        .select("emp_id", "old_salary", "new_salary", "old_status", "new_status", "dept_id", F.coalesce(differs, F.lit(False)).alias("audit_logged"))
    )
    edited = cut(edited)
    events = edited.where("audit_logged").drop("dept_id", "audit_logged").withColumn("action", F.lit(UPDATE))
    audit, last = _numbered(tables, events, run_stamp(tables.spark, at, user))
    tables.commit({"employees": updated.select(*EMPLOYEE_COLUMNS)}, {"employee_audit": audit}, {"audit_id": last})
    return edited


def staff_tables(spark: SparkSession, root: str, staff: DataFrame) -> TableSet:
    """A new table set at ``root`` that holds the given staff rows."""
    tables = TableSet(spark, root)
    tables.commit({"employees": staff.select(*EMPLOYEE_COLUMNS)})
    return tables
