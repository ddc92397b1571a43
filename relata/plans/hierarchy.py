"""The reporting forest: levels, name paths, indented charts, and the staff
no root reaches (cut off by a cycle or a missing manager)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import full_name, is_active
from relata.operators.hierarchy import descend, totals_below
from relata.plans.common import staff

# Separator between names on a path, and the longest path kept.
PATH_SEPARATOR = " → "
PATH_LIMIT = 500
INDENT = "  "


def _path(parent_path: str, name) -> object:
    return F.substring(F.concat(F.col(parent_path), F.lit(PATH_SEPARATOR), name), 1, PATH_LIMIT)


def org_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee reachable from a root (NULL manager), with level, path and chart line."""
    emps = staff(spark, base_dir).withColumn("name", full_name())
    roots = emps.where(F.col("manager_id").isNull()).select(
        "emp_id", F.lit(0).alias("lvl"), F.substring("name", 1, PATH_LIMIT).alias("path")
    )
    tree = descend(
        emps.select("emp_id", "manager_id", "name"), roots, "emp_id", "manager_id",
        lambda p: {"lvl": F.col(p + "lvl") + 1, "path": _path(p + "path", F.col("name"))},
    )
    info = emps.select("emp_id", "name", "job_title")
    return tree.join(info, "emp_id").select(
        "emp_id",
        F.concat(F.repeat(F.lit(INDENT), F.col("lvl")), F.col("name")).alias("org_chart"),
        "job_title",
        F.col("lvl").cast("int").alias("lvl"),
        "path",
    )


def org_hierarchy_active(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reporting tree of active staff; an inactive manager hides their subtree."""
    active = staff(spark, base_dir).where(is_active("status"))
    roots = active.where(F.col("manager_id").isNull()).select(
        "emp_id", F.lit(1).alias("depth"), F.substring("first_name", 1, PATH_LIMIT).alias("path")
    )
    tree = descend(
        active.select("emp_id", "manager_id", "first_name"), roots, "emp_id", "manager_id",
        lambda p: {"depth": F.col(p + "depth") + 1, "path": _path(p + "path", F.col("first_name"))},
    )
    info = active.select("emp_id", "first_name", "salary")
    return tree.join(info, "emp_id").select(
        "emp_id",
        F.concat(F.repeat(F.lit(INDENT), F.col("depth") - 1), F.col("first_name")).alias("org_chart"),
        F.col("depth").cast("int").alias("depth"),
        "salary",
        "path",
    )


def org_unreachable_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees no root reaches, and whether a missing manager or a cycle cuts them off.

    Among the unreached, those whose manager_id names nobody are walked down:
    they and everyone below them are cut off by the missing manager. Every
    other unreached employee's chain can only loop, so the reason is 'cycle'.
    """
    emps = staff(spark, base_dir).select("emp_id", "manager_id")
    roots = emps.where(F.col("manager_id").isNull()).select("emp_id", F.lit(0).alias("lvl"))
    reached = descend(emps, roots, "emp_id", "manager_id", lambda p: {"lvl": F.col(p + "lvl") + 1})
    unreached = emps.join(reached.select("emp_id"), "emp_id", "left_anti")
    ids = emps.select(F.col("emp_id").alias("manager_id"))
    cut_off = unreached.join(ids, "manager_id", "left_anti").select("emp_id", F.lit(0).alias("lvl"))
    below_missing = descend(unreached, cut_off, "emp_id", "manager_id",
                            lambda p: {"lvl": F.col(p + "lvl") + 1})
    flagged = unreached.join(below_missing.select("emp_id", F.lit(True).alias("_missing")), "emp_id", "left")
    return flagged.select(
        "emp_id",
        F.when(F.col("_missing"), F.lit("missing_manager")).otherwise(F.lit("cycle")).alias("reason"),
    )


def manager_team_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every manager's whole organisation: direct reports, all members, levels below, and payroll.

    In a reporting circle everyone belongs to the others' teams. A payroll without any
    known salary is NULL.
    """
    emps = staff(spark, base_dir).select("emp_id", "manager_id", "salary")
    direct = emps.where("emp_id != manager_id").groupBy(F.col("manager_id").alias("emp_id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    people = emps.select(
        "emp_id", "manager_id", F.coalesce("salary", F.lit(0)).alias("payroll"), F.col("salary").isNotNull().cast("int").alias("paid")
    )
    totals = totals_below(people, "emp_id", "manager_id", ["payroll", "paid"]).where("members > 0")
    return totals.join(direct, "emp_id").select(
        "emp_id",
        "direct_reports",
        F.col("members").alias("team_size"),
        "levels",
        F.when(F.col("paid") > 0, F.col("payroll")).cast("decimal(20,2)").alias("team_payroll"),
    )


MANAGER_TEAM_TOTALS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT emp_id, manager_id, salary FROM employees),
chain AS (
  SELECT e.emp_id AS member, m.emp_id AS boss, m.manager_id AS next, 1 AS steps, [e.emp_id, m.emp_id] AS met
  FROM e JOIN e m ON m.emp_id = e.manager_id WHERE m.emp_id <> e.emp_id
  UNION ALL
  SELECT c.member, m.emp_id, m.manager_id, c.steps + 1, list_append(c.met, m.emp_id)
  FROM chain c JOIN e m ON m.emp_id = c.next WHERE NOT list_contains(c.met, m.emp_id))
SELECT c.boss AS emp_id, count(*) FILTER (WHERE e.manager_id = c.boss) AS direct_reports, count(*) AS team_size,
       max(c.steps) AS levels, CAST(sum(e.salary) AS DECIMAL(20,2)) AS team_payroll
FROM chain c JOIN e ON e.emp_id = c.member GROUP BY c.boss
"""
