"""Load all HR extracts together, so that no loaded row refers to a row that was refused.

Each extract is judged by its own rules first. A refusal then spreads along the
references: from managers to everyone who reports to them, and from employees and
projects to assignments and contact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.hierarchy import with_flag_above
from relata.plans.common import contacts, countries, departments, staff
from relata.plans.contacts import LOAD_CONTACTS_NORMALIZED_SQL, contact_rule_flags
from relata.plans.integrity import (
    LOAD_ASSIGNMENTS_VALIDATED_SQL,
    LOAD_EMPLOYEES_VALIDATED_SQL,
    LOAD_PROJECTS_VALIDATED_SQL,
    assignment_rule_flags,
    employee_rule_flags,
    project_rule_flags,
)
from relata.sources.tables import SCHEMAS
from relata.sources.workdir import cut, new_work_path

#: Table, column, and the table and key it refers to.
REFERENCES = [
    ("employees", "manager_id", "employees", "emp_id"),
    ("employees", "dept_id", "departments", "dept_id"),
    ("employees", "country_id", "countries", "country_id"),
    ("projects", "dept_id", "departments", "dept_id"),
    ("emp_projects", "emp_id", "employees", "emp_id"),
    ("emp_projects", "project_id", "projects", "project_id"),
    ("employee_contacts", "emp_id", "employees", "emp_id"),
]
#: The row key that the report gives for each table.
ROW_IDS = {"employees": "emp_id", "projects": "project_id", "emp_projects": "emp_id", "employee_contacts": "contact_id"}


def judge_extracts(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The distinct rows of the four extracts with ``broken_rules`` and ``cause``.

    ``cause`` is 'own_rule' for a row that breaks a rule, 'reference' for one that refers to
    a refused row, directly or through others, and NULL for a row to load. Employees who
    manage each other in a circle are loaded unless one of them, or a manager further up, is refused.
    """
    emps = cut(employee_rule_flags(spark, base_dir))
    projects = cut(project_rule_flags(spark, base_dir, distinct=True))
    # Rows that share an id are refused together, so any of their managers will do.
    people = emps.groupBy("emp_id").agg(F.first("manager_id").alias("manager_id"), F.bool_or(~F.col("accepted")).alias("refused"))
    no_employee = with_flag_above(people, "emp_id", "manager_id", "refused")
    no_project = projects.where("not accepted").select("project_id").distinct()

    sheets = contact_rule_flags(contacts(spark, base_dir).distinct(), staff(spark, base_dir))
    work = _refers_to(assignment_rule_flags(spark, base_dir), no_employee, "emp_id", "_no_employee")
    work = _refers_to(work, no_project, "project_id", "_no_project")
    return {
        "employees": _with_cause(_refers_to(emps, no_employee, "emp_id", "_above"), F.col("_above")),
        "projects": _with_cause(projects, F.lit(False)),
        "emp_projects": _with_cause(work, F.col("_no_employee") | F.col("_no_project")),
        "employee_contacts": _with_cause(_refers_to(sheets, no_employee, "emp_id", "_no_employee"), F.col("_no_employee")),
    }


def _refers_to(rows: DataFrame, refused: DataFrame, key: str, flag: str) -> DataFrame:
    marked = rows.join(refused.select(key, F.lit(True).alias(flag)), key, "left")
    return marked.withColumn(flag, F.coalesce(flag, F.lit(False)))


def _with_cause(rows: DataFrame, refers: Column) -> DataFrame:
    return rows.withColumn("cause", F.when(~F.col("accepted"), "own_rule").when(refers, "reference"))


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """One row (table_name, column_name, value) for each non-NULL reference without a row to refer to."""
    found = [
        tables[table]
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).cast("bigint").alias("value"))
        .where("value is not null")
        .join(tables[parent].select(F.col(key).cast("bigint").alias("value")), "value", "left_anti")
        .select("table_name", "column_name", "value")
        for table, column, parent, key in REFERENCES
    ]
    return reduce(DataFrame.unionByName, found)


def load_hr_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load employees, projects, assignments and contacts; returns one row for each refused key.

    Writes the loaded tables and, beside them, a quarantine with the rules that refused rows
    break. The load fails if a row that it wrote refers to a missing one.
    """
    root = new_work_path(spark, "hr_database")
    loaded = {"departments": departments(spark, base_dir), "countries": countries(spark, base_dir)}
    refused = []
    for table, judged in judge_extracts(spark, base_dir).items():
        columns = spark.createDataFrame([], SCHEMAS[table]).columns
        judged = cut(judged.select(*columns, "broken_rules", "cause"))
        judged.where("cause is null").select(*columns).write.parquet(f"{root}/{table}")
        judged.where("cause is not null").write.parquet(f"{root}/quarantine/{table}")
        loaded[table] = spark.read.schema(SCHEMAS[table]).parquet(f"{root}/{table}")
        project = F.col("project_id") if table == "emp_projects" else F.lit(None).cast("bigint")
        refused.append(
            judged.where("cause is not null")
            .groupBy(F.lit(table).alias("table_name"), F.col(ROW_IDS[table]).alias("row_id"), project.alias("project_id"))
            .agg(F.min("cause").alias("cause"))
        )
    if dangling := dangling_references(loaded).head(1):
        raise RuntimeError(f"the loaded tables under {root} hold a reference to a missing row: {dangling[0]}")
    return reduce(DataFrame.unionByName, refused)


LOAD_HR_DATABASE_SQL = f"""
WITH RECURSIVE e AS ({LOAD_EMPLOYEES_VALIDATED_SQL}), p AS ({LOAD_PROJECTS_VALIDATED_SQL}),
a AS ({LOAD_ASSIGNMENTS_VALIDATED_SQL}), c AS ({LOAD_CONTACTS_NORMALIZED_SQL}),
no_employee AS (SELECT emp_id FROM e WHERE NOT accepted
                UNION SELECT s.emp_id FROM employees s JOIN no_employee n ON s.manager_id = n.emp_id),
no_project AS (SELECT project_id FROM p WHERE NOT accepted)
SELECT DISTINCT 'employees' AS table_name, emp_id AS row_id, NULL::BIGINT AS project_id,
       CASE WHEN accepted THEN 'reference' ELSE 'own_rule' END AS cause
FROM e WHERE emp_id IN (FROM no_employee)
UNION ALL SELECT 'projects', project_id, NULL, 'own_rule' FROM p WHERE NOT accepted
UNION ALL SELECT 'emp_projects', emp_id, project_id, min(CASE WHEN accepted THEN 'reference' ELSE 'own_rule' END)
FROM a WHERE NOT accepted OR emp_id IN (FROM no_employee) OR project_id IN (FROM no_project) GROUP BY emp_id, project_id
UNION ALL SELECT 'employee_contacts', contact_id, NULL, CASE WHEN accepted THEN 'reference' ELSE 'own_rule' END
FROM c WHERE NOT accepted OR emp_id IN (FROM no_employee)
"""
