"""Readers shared by the plans: the tables with repeats collapsed as the
queries require, and the small fixed lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import is_active
from relata.sources.tables import assignments, changes, distinct_rows, orders, read_table, staff

__all__ = [
    "staff",
    "changes",
    "orders",
    "assignments",
    "departments",
    "grades",
    "countries",
    "projects",
    "contacts",
    "active_staff",
    "with_known_department",
]


def departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "departments")


def grades(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "salary_grades")


def countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "countries")


def projects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "projects")


def contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employee_contacts")


def active_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees whose status is 'active' ignoring case and trailing spaces.

    Rows with one emp_id are copies, so filtering before collapsing them gives
    the same rows and keeps inactive staff out of the shuffle.
    """
    return distinct_rows(read_table(spark, base_dir, "employees").where(is_active("status")), "employees")


def with_known_department(emps: DataFrame, depts: DataFrame, *cols: str) -> DataFrame:
    """Employees whose dept_id names a department, with the listed department columns.

    The department table is small and fixed, so Spark broadcasts it by size and
    the (much larger) staff side is never shuffled for this join.
    """
    return emps.join(depts.select("dept_id", *cols), "dept_id", "inner")


def dept_pay(emps: DataFrame) -> DataFrame:
    """Per dept_id: rows, non-NULL salary count and salary sum, pre-aggregated."""
    return emps.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("salary").alias("_n"),
        F.sum("salary").alias("_sum"),
    )
