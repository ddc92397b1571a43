"""Copies and corrections of the staff data: without one user's changes, without anything personal, with repaired managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import norm_text
from relata.operators.changes import DELETE
from relata.operators.hierarchy import circle_members, nearest_marked
from relata.plans.common import assignments, changes, staff
from relata.plans.staff_feed import EMPLOYEE_COLUMNS, EVENT_TIME_ORDER, fold_staff_feed, staff_after
from relata.sources.workdir import cut, new_work_path


def undo_user_changes(spark: SparkSession, base_dir: str, user: str = "payroll_batch") -> DataFrame:
    """Take back all changes of ``user`` and keep the others, as if that user's had never come.

    Writes the corrected staff table. Returns what turns the present table into it: one row
    per employee that differs, with action INSERT, UPDATE or DELETE and the corrected values.
    Only employees whom the user changed are applied again; for all others the tables agree.
    """
    feed, snapshot = changes(spark, base_dir), staff(spark, base_dir)
    by_user = F.coalesce(norm_text("changed_by") == user.rstrip(" ").lower(), F.lit(False))
    touched = cut(feed.where(by_user).select("emp_id").distinct())

    def applied(rows: DataFrame, people: DataFrame) -> DataFrame:
        return staff_after(fold_staff_feed(people, rows, EVENT_TIME_ORDER), EVENT_TIME_ORDER)

    present = cut(applied(feed, snapshot))
    corrected = cut(
        applied(feed.where(~by_user).join(touched, "emp_id", "left_semi"), snapshot.join(touched, "emp_id", "left_semi"))
    )
    present.join(touched, "emp_id", "left_anti").select(*EMPLOYEE_COLUMNS).unionByName(corrected).write.parquet(
        new_work_path(spark, "staff_corrected")
    )
    rest = [c for c in EMPLOYEE_COLUMNS if c != "emp_id"]
    old = present.join(touched, "emp_id", "left_semi").select("emp_id", F.struct(*rest).alias("_old"))
    both = old.join(corrected.select("emp_id", F.struct(*rest).alias("_new")), "emp_id", "full")
    action = F.when(F.col("_old").isNull(), "INSERT").when(F.col("_new").isNull(), "DELETE").otherwise("UPDATE")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select("emp_id", action.alias("action"), "_new.*")


def anonymised_staff_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy staff and assignments with a random id in place of every employee id, and nothing personal.

    The list of ids is written apart from the copies. The ids are drawn once and stored
    before anything uses them, so all tables of a run agree; the copies are sorted by the
    random id, so their order gives nothing away. Returns the staff copy with emp_id added.
    """
    emps, work = staff(spark, base_dir), assignments(spark, base_dir)
    known = emps.select("emp_id").union(emps.select("manager_id")).union(work.select("emp_id")).where("emp_id is not null")
    root = new_work_path(spark, "anonymised")
    known.distinct().withColumn("public_id", F.uuid()).write.parquet(f"{root}/ids")
    ids = spark.read.parquet(f"{root}/ids")

    managers = ids.select(F.col("emp_id").alias("manager_id"), F.col("public_id").alias("manager_public_id"))
    people = cut(
        emps.select("emp_id", "manager_id", "status", "dept_id", "hire_date")
        .join(ids, "emp_id")
        .join(managers, "manager_id", "left")
        .select("emp_id", "public_id", "manager_public_id", "status", "dept_id", "hire_date")
    )
    jobs = work.join(ids, "emp_id", "left").select("public_id", *[c for c in work.columns if c != "emp_id"])
    for name, copy in (("staff", people.drop("emp_id")), ("assignments", jobs)):
        copy.repartition("public_id").sortWithinPartitions("public_id").write.parquet(f"{root}/copies/{name}")
    return people


def repaired_managers(staff_rows: DataFrame, left: DataFrame) -> DataFrame:
    """Employees whose manager isn't on the staff: emp_id, old_manager_id and new_manager_id.

    The new manager is the nearest person further up who is on the staff. The way up
    leads through ``left``, people who are gone, with the manager they had (emp_id,
    manager_id). It is NULL when nobody is there or when the way leads back to the employee.
    """
    present = staff_rows.select("emp_id", "manager_id", F.lit(True).alias("present"))
    people = cut(present.unionByName(left.select("emp_id", "manager_id", F.lit(False).alias("present"))))
    orphans = present.where("manager_id is not null").join(present.select(F.col("emp_id").alias("manager_id")), "manager_id", "left_anti")
    nearest = nearest_marked(people, "emp_id", "manager_id", "present").withColumnRenamed("emp_id", "manager_id")
    circles = circle_members(people, "emp_id", "manager_id").withColumn("_circle", F.lit(True))
    return orphans.join(nearest, "manager_id", "left").join(circles, "emp_id", "left").select(
        "emp_id",
        F.col("manager_id").alias("old_manager_id"),
        F.when(F.col("_circle").isNull(), F.col("nearest")).alias("new_manager_id"),
    )


def repair_reporting_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """After the whole change feed, give everyone whose manager is gone the next one up who is still there.

    Writes the staff table with the repaired managers and returns the repaired employees.
    """
    folded = fold_staff_feed(staff(spark, base_dir), changes(spark, base_dir), EVENT_TIME_ORDER)
    present = cut(staff_after(folded, EVENT_TIME_ORDER))
    last_row = F.max_by("_feed_before.manager_id", F.struct("changed_at", "change_id")).alias("manager_id")
    left = folded.where((F.col("op") == DELETE) & F.col("_applied")).groupBy("emp_id").agg(last_row)
    repaired = cut(repaired_managers(present, left.join(present, "emp_id", "left_anti")))
    mended = present.join(repaired.withColumn("_mended", F.lit(True)), "emp_id", "left").withColumn(
        "manager_id", F.when(F.col("_mended"), F.col("new_manager_id")).otherwise(F.col("manager_id"))
    )
    mended.select(*EMPLOYEE_COLUMNS).write.parquet(new_work_path(spark, "staff_repaired"))
    return repaired
