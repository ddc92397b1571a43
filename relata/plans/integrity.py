"""Integrity checks and validated loads of the HR, project and order extracts.

The declared rules of each table live here as data (widths, lists, keys,
foreign keys). ``*_rule_flags`` evaluates all of a table's rules in one scan
and adds ``broken_rules``; the loads, the violation report and the summary are
all views of that one result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.constraints import (
    duplicate_keys,
    flag_orphans,
    flag_shared,
    is_null,
    key_profile,
    key_text,
    not_in,
    outside,
    too_long,
    with_broken_rules,
)
from relata.functions import norm_text
from relata.plans.common import changes, countries, departments, orders, projects
from relata.sources.tables import read_table
from relata.sources.workdir import cut, new_work_path

# Allowed values, compared ignoring case and trailing spaces.
STAFF_STATUSES = ["active", "inactive", "pending"]
PROJECT_STATUSES = ["Active", "Completed", "On Hold"]
ORDER_STATUSES = ["pending", "shipped", "delivered", "cancelled"]
ROLES = ["lead", "senior", "member", "intern"]

# Declared text widths per table and column.
WIDTHS = {
    "employees": {"first_name": 50, "last_name": 50, "email": 100, "phone": 15, "job_title": 80, "status": 10},
    "departments": {"dept_name": 50, "location": 100},
    "countries": {"country_code": 2, "country_name": 100},
    "projects": {"project_name": 100, "status": 20},
    "emp_projects": {"role": 50},
    "employee_contacts": {"city": 50, "zip_code": 10, "state": 50},
    "customer_orders": {"status": 20, "region": 20},
    "salary_grades": {"grade": 1, "label": 20},
}

# Columns declared NOT NULL.
REQUIRED = {
    "employees": ["first_name", "last_name", "email", "salary"],
    "departments": ["dept_name"],
    "countries": ["country_code", "country_name"],
    "projects": ["project_name"],
    "emp_projects": ["emp_id", "project_id"],
    "employee_contacts": ["emp_id"],
    "customer_orders": ["customer_id", "status", "amount", "order_date"],
    "salary_grades": ["grade"],
}

# Primary keys.
PRIMARY_KEYS = {
    "employees": ["emp_id"],
    "projects": ["project_id"],
    "departments": ["dept_id"],
    "countries": ["country_id"],
    "salary_grades": ["grade"],
    "employee_contacts": ["contact_id"],
    "employee_changes": ["change_id"],
    "customer_orders": ["order_id"],
    "emp_projects": ["emp_id", "project_id"],
}

# Columns declared UNIQUE, each with the key that tells entities apart.
UNIQUE = [
    ("employees", "email", "emp_id"),
    ("projects", "project_name", "project_id"),
    ("departments", "dept_name", "dept_id"),
    ("countries", "country_code", "country_id"),
    ("countries", "country_name", "country_id"),
    ("employee_contacts", "emp_id", "contact_id"),
]

# The first column of each table, used as the row key in reports.
ROW_KEYS = {
    "employees": ["emp_id"], "departments": ["dept_id"], "countries": ["country_id"],
    "projects": ["project_id"], "emp_projects": ["emp_id", "project_id"],
    "employee_contacts": ["contact_id"], "customer_orders": ["order_id"], "salary_grades": ["grade"],
}


def employee_rule_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct staff rows with ``broken_rules`` over every staff rule."""
    emps = read_table(spark, base_dir, "employees").distinct()
    # Two distinct rows with one emp_id: counted over the distinct rows.
    dup = emps.groupBy("emp_id").agg(F.count(F.lit(1)).alias("_rows_per_id"))
    flagged = emps.join(dup, "emp_id")
    flagged = flag_shared(flagged, norm_text("email"), ["emp_id"], "_uq_email")
    flagged = flag_orphans(flagged, "dept_id", departments(spark, base_dir), "dept_id", "_fk_dept")
    flagged = flag_orphans(flagged, "country_id", countries(spark, base_dir), "country_id", "_fk_country")
    flagged = flag_orphans(flagged, "manager_id", emps, "emp_id", "_fk_manager")
    w = WIDTHS["employees"]
    rules = {
        "pk_emp_id": F.col("_rows_per_id") > 1,
        "nn_email": is_null("email"),
        "nn_salary": is_null("salary"),
        **{f"len_{c}": too_long(c, n) for c, n in w.items()},
        "ck_salary": F.col("salary") <= 0,
        "ck_age": outside("age", 18, 65),
        "ck_status": not_in("status", STAFF_STATUSES),
        "uq_email": F.col("_uq_email"),
        "fk_dept": F.col("_fk_dept"),
        "fk_country": F.col("_fk_country"),
        "fk_manager": F.col("_fk_manager"),
    }
    return with_broken_rules(flagged, rules)


def project_rule_flags(spark: SparkSession, base_dir: str, distinct: bool = False) -> DataFrame:
    """Project rows, as stored or each different one once, with ``broken_rules`` over every project rule."""
    proj = projects(spark, base_dir)
    proj = proj.distinct() if distinct else proj
    dup = proj.groupBy("project_id").agg(F.count(F.lit(1)).alias("_rows_per_id"))
    flagged = proj.join(dup, "project_id")
    flagged = flag_shared(flagged, norm_text("project_name"), ["project_id"], "_uq_name")
    flagged = flag_orphans(flagged, "dept_id", departments(spark, base_dir), "dept_id", "_fk_dept")
    rules = {
        "pk_project_id": F.col("_rows_per_id") > 1,
        "nn_project_name": is_null("project_name"),
        "len_project_name": too_long("project_name", 100),
        "len_status": too_long("status", 20),
        "ck_budget": F.col("budget") < 0,
        "ck_dates": F.col("end_date") <= F.col("start_date"),
        "ck_status": not_in("status", PROJECT_STATUSES),
        "uq_project_name": F.col("_uq_name"),
        "fk_dept": F.col("_fk_dept"),
    }
    return with_broken_rules(flagged, rules)


def assignment_rule_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct assignment rows with ``broken_rules`` over every assignment rule."""
    work = read_table(spark, base_dir, "emp_projects").distinct()
    pairs = work.groupBy("emp_id", "project_id").agg(F.count(F.lit(1)).alias("_rows_per_pair"))
    flagged = work.join(pairs, ["emp_id", "project_id"])
    flagged = flag_orphans(flagged, "emp_id", read_table(spark, base_dir, "employees"), "emp_id", "_fk_emp")
    flagged = flag_orphans(flagged, "project_id", projects(spark, base_dir), "project_id", "_fk_project")
    rules = {
        "pk_pair": F.col("_rows_per_pair") > 1,
        "ck_role": not_in("role", ROLES),
        "len_role": too_long("role", 50),
        "fk_emp": F.col("_fk_emp"),
        "fk_project": F.col("_fk_project"),
    }
    return with_broken_rules(flagged, rules)


def department_rule_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    depts = departments(spark, base_dir).distinct()
    dup = depts.groupBy("dept_id").agg(F.count(F.lit(1)).alias("_rows_per_id"))
    flagged = flag_shared(depts.join(dup, "dept_id"), norm_text("dept_name"), ["dept_id"], "_uq_name")
    return with_broken_rules(flagged, {
        "pk_dept_id": F.col("_rows_per_id") > 1,
        "uq_dept_name": F.col("_uq_name"),
        "len_dept_name": too_long("dept_name", 50),
        "ck_budget": F.col("budget") < 0,
    })


def country_rule_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    ctry = countries(spark, base_dir).distinct()
    dup = ctry.groupBy("country_id").agg(F.count(F.lit(1)).alias("_rows_per_id"))
    flagged = ctry.join(dup, "country_id")
    flagged = flag_shared(flagged, norm_text("country_code"), ["country_id"], "_uq_code")
    flagged = flag_shared(flagged, norm_text("country_name"), ["country_id"], "_uq_name")
    return with_broken_rules(flagged, {
        "pk_country_id": F.col("_rows_per_id") > 1,
        "uq_country_code": F.col("_uq_code"),
        "uq_country_name": F.col("_uq_name"),
        "len_country_code": too_long("country_code", 2),
    })


def _load(spark: SparkSession, flagged: DataFrame, columns: list[str], table: str, strict: bool) -> DataFrame:
    """Write accepted rows as the table and rejected rows, with rules, to a quarantine.

    In strict mode one failing row rejects the whole batch: nothing is written
    to the table, every row goes to the quarantine, and none counts as accepted.
    """
    flagged = cut(flagged)
    rejected = flagged.where(~F.col("accepted"))
    if strict and rejected.limit(1).count() > 0:
        flagged.select(*columns, "broken_rules").write.parquet(new_work_path(spark, f"{table}_quarantine"))
        return flagged.withColumn("accepted", F.lit(False))
    flagged.where("accepted").select(*columns).write.parquet(new_work_path(spark, table))
    rejected.select(*columns, "broken_rules").write.parquet(new_work_path(spark, f"{table}_quarantine"))
    return flagged


def load_employees_validated(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Load the staff extract, keep rows passing every rule, quarantine the rest."""
    cols = read_table(spark, base_dir, "employees").columns
    out = _load(spark, employee_rule_flags(spark, base_dir), cols, "employees", strict)
    return out.select("emp_id", "accepted", "broken_rules")


def load_projects_validated(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Load the project extract, keep projects passing every rule, quarantine the rest."""
    cols = read_table(spark, base_dir, "projects").columns
    out = _load(spark, project_rule_flags(spark, base_dir), cols, "projects", strict)
    return out.select("project_id", "accepted", "broken_rules")


def load_assignments_validated(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Load the assignments, checking the composite key, roles and both foreign keys."""
    cols = read_table(spark, base_dir, "emp_projects").columns
    out = _load(spark, assignment_rule_flags(spark, base_dir), cols, "emp_projects", strict)
    return out.select(*cols, "accepted", "broken_rules")


def load_orders_validated(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Load the order extract, keep orders passing every rule, quarantine the rest."""
    stored = orders(spark, base_dir)
    widths = WIDTHS["customer_orders"]
    flagged = with_broken_rules(stored, {
        **{f"nn_{c}": is_null(c) for c in ("status", "amount", "order_date")},
        **{f"len_{c}": too_long(c, width) for c, width in widths.items()},
        "ck_status": not_in("status", ORDER_STATUSES),
    })
    out = _load(spark, flagged, stored.columns, "customer_orders", strict)
    return out.select("order_id", "accepted", "broken_rules")


LOAD_ORDERS_VALIDATED_SQL = """
SELECT order_id, len(broken) = 0 AS accepted, broken AS broken_rules
FROM (SELECT DISTINCT order_id, list_filter([
        CASE WHEN lower(rtrim(status, ' ')) NOT IN ('pending', 'shipped', 'delivered', 'cancelled')
             THEN 'ck_status' END,
        CASE WHEN length(region) > 20 THEN 'len_region' END,
        CASE WHEN length(status) > 20 THEN 'len_status' END,
        CASE WHEN amount IS NULL THEN 'nn_amount' END,
        CASE WHEN order_date IS NULL THEN 'nn_order_date' END,
        CASE WHEN status IS NULL THEN 'nn_status' END], lambda x: x IS NOT NULL) AS broken
      FROM customer_orders)
"""


# Rules reported by the consistency check, per table.
REPORTED_RULES = {
    "employees": ["ck_salary", "ck_age", "ck_status", "fk_dept", "fk_country", "fk_manager"],
    "projects": ["ck_budget", "ck_dates", "ck_status", "fk_dept"],
    "emp_projects": ["ck_role", "fk_emp", "fk_project"],
    "departments": ["ck_budget"],
}


def _flag_sets(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        "employees": employee_rule_flags(spark, base_dir),
        "projects": project_rule_flags(spark, base_dir),
        "emp_projects": assignment_rule_flags(spark, base_dir),
        "departments": department_rule_flags(spark, base_dir),
        "countries": country_rule_flags(spark, base_dir),
    }


def constraint_violation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row breaking a check or foreign-key rule, with table and rule name."""
    parts = []
    flags = _flag_sets(spark, base_dir)
    for table, rules in REPORTED_RULES.items():
        f = flags[table]
        parts.append(
            f.select(
                F.lit(table).alias("table_name"),
                F.explode(F.filter("broken_rules", lambda r: r.isin(rules))).alias("rule_name"),
                key_text(ROW_KEYS[table]).alias("row_key"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# Rule names of each table, as evaluated by the ``*_rule_flags`` functions.
RULE_NAMES = {
    "employees": ["pk_emp_id", "nn_email", "nn_salary", "len_first_name", "len_last_name", "len_email",
                  "len_phone", "len_job_title", "len_status", "ck_salary", "ck_age", "ck_status",
                  "uq_email", "fk_dept", "fk_country", "fk_manager"],
    "projects": ["pk_project_id", "nn_project_name", "len_project_name", "len_status", "ck_budget",
                 "ck_dates", "ck_status", "uq_project_name", "fk_dept"],
    "emp_projects": ["pk_pair", "ck_role", "len_role", "fk_emp", "fk_project"],
    "departments": ["pk_dept_id", "uq_dept_name", "len_dept_name", "ck_budget"],
    "countries": ["pk_country_id", "uq_country_code", "uq_country_name", "len_country_code"],
}


def constraint_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table and rule: distinct rows checked, rows failing, and whether the rule holds."""
    parts = []
    for table, f in _flag_sets(spark, base_dir).items():
        names = RULE_NAMES[table]
        counts = f.agg(
            F.count(F.lit(1)).alias("rows_checked"),
            *[F.count_if(F.array_contains("broken_rules", n)).alias(n) for n in names],
        )
        stacked = counts.select(
            F.lit(table).alias("table_name"),
            "rows_checked",
            F.explode(F.array(*[F.struct(F.lit(n).alias("rule_name"), F.col(n).alias("rows_failing"))
                                for n in names])).alias("_r"),
        )
        parts.append(stacked.select("table_name", "_r.rule_name", "rows_checked", "_r.rows_failing"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("holds", F.col("rows_failing") == 0)


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key values stored on two or more rows or with a NULL part, in every table."""
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        dups = duplicate_keys(read_table(spark, base_dir, table), keys)
        parts.append(dups.select(F.lit(table).alias("table_name"), key_text(keys).alias("key_value"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of UNIQUE columns shared by two or more entities, ignoring case and trailing spaces.

    All NULLs form one group: one NULL is allowed, a second is a duplicate.
    """
    parts = []
    for table, column, key in UNIQUE:
        df = read_table(spark, base_dir, table)
        value = norm_text(F.col(column).cast("string"))
        groups = df.groupBy(value.alias("value")).agg(F.count_distinct(key).alias("key_count"))
        parts.append(
            groups.where(F.col("key_count") >= 2).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "key_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_phone_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL phones held by two or more employees; any number may have no phone."""
    emps = read_table(spark, base_dir, "employees").where(F.col("phone").isNotNull())
    return (
        emps.groupBy(F.rtrim("phone").alias("phone"))
        .agg(F.count_distinct("emp_id").alias("emp_count"))
        .where(F.col("emp_count") >= 2)
    )


def check_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored text values longer than their column's declared width."""
    parts = []
    for table, widths in WIDTHS.items():
        df = read_table(spark, base_dir, table)
        checks = F.array(*[
            F.when(too_long(c, n), F.struct(F.lit(c).alias("column_name"), F.char_length(c).cast("int").alias("length")))
            for c, n in widths.items()
        ])
        parts.append(
            df.select(
                key_text(ROW_KEYS[table]).alias("row_key"),
                F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("_c"),
            ).select(F.lit(table).alias("table_name"), "_c.column_name", "row_key", "_c.length")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of every required column, one row each, zero included."""
    parts = []
    for table, cols in REQUIRED.items():
        counts = read_table(spark, base_dir, table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                                    for c in cols])).alias("_c"),
            ).select("table_name", "_c.column_name", "_c.null_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Salary ceiling enforced on incoming changes only.
SALARY_CEILING = 200000


def change_rule_violations(feed: DataFrame, depts: DataFrame) -> DataFrame:
    """One row per INSERT/UPDATE feed row and staff rule it breaks (change_id, emp_id, rule_name)."""
    rows = feed.where(F.col("op").isin("INSERT", "UPDATE"))
    rows = flag_orphans(rows, "dept_id", depts, "dept_id", "_fk_dept")
    rules = {
        "nn_first_name": is_null("first_name"),
        "nn_last_name": is_null("last_name"),
        "nn_email": is_null("email"),
        "nn_salary": is_null("salary"),
        "ck_salary": F.col("salary") <= 0,
        "ck_salary_hi": F.col("salary") >= SALARY_CEILING,
        "ck_age": outside("age", 18, 65),
        "ck_status": not_in("status", STAFF_STATUSES),
        "fk_dept": F.col("_fk_dept"),
    }
    return with_broken_rules(rows, rules).select(
        "change_id", "emp_id", F.explode("broken_rules").alias("rule_name")
    )


def check_new_rows_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff rules, with a new salary ceiling, applied to incoming changes only."""
    incoming = changes(spark, base_dir, F.col("op").isin("INSERT", "UPDATE"))
    return change_rule_violations(incoming, departments(spark, base_dir))


# Column sets tested as candidate keys.
CANDIDATE_KEYS = [
    ("employees", ["emp_id"]), ("employees", ["email"]),
    ("emp_projects", ["emp_id", "project_id"]),
    ("customer_orders", ["order_id"]), ("customer_orders", ["customer_id", "order_date"]),
    ("employee_contacts", ["contact_id"]), ("employee_contacts", ["emp_id"]),
]


def candidate_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each candidate column set is complete and unique over the stored rows."""
    parts = []
    for table, cols in CANDIDATE_KEYS:
        prof = key_profile(read_table(spark, base_dir, table), cols)
        parts.append(prof.select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("columns"),
                                 "row_count", "distinct_count", "null_rows", "is_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_NOT_NULL_SQL = """
SELECT 'employees' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS null_rows FROM employees
UNION ALL SELECT 'employees', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM employees
UNION ALL SELECT 'employees', 'email', count(*) FILTER (WHERE email IS NULL) FROM employees
UNION ALL SELECT 'employees', 'salary', count(*) FILTER (WHERE salary IS NULL) FROM employees
UNION ALL SELECT 'departments', 'dept_name', count(*) FILTER (WHERE dept_name IS NULL) FROM departments
UNION ALL SELECT 'countries', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM countries
UNION ALL SELECT 'countries', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM countries
UNION ALL SELECT 'projects', 'project_name', count(*) FILTER (WHERE project_name IS NULL) FROM projects
UNION ALL SELECT 'emp_projects', 'emp_id', count(*) FILTER (WHERE emp_id IS NULL) FROM emp_projects
UNION ALL SELECT 'emp_projects', 'project_id', count(*) FILTER (WHERE project_id IS NULL) FROM emp_projects
UNION ALL SELECT 'employee_contacts', 'emp_id', count(*) FILTER (WHERE emp_id IS NULL) FROM employee_contacts
UNION ALL SELECT 'customer_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customer_orders
UNION ALL SELECT 'customer_orders', 'status', count(*) FILTER (WHERE status IS NULL) FROM customer_orders
UNION ALL SELECT 'customer_orders', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM customer_orders
UNION ALL SELECT 'customer_orders', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM customer_orders
UNION ALL SELECT 'salary_grades', 'grade', count(*) FILTER (WHERE grade IS NULL) FROM salary_grades
"""

CHECK_UNIQUE_PHONE_FILTERED_SQL = """
SELECT rtrim(phone, ' ') AS phone, count(DISTINCT emp_id) AS emp_count FROM employees
WHERE phone IS NOT NULL GROUP BY 1 HAVING count(DISTINCT emp_id) >= 2
"""

CHECK_PRIMARY_KEYS_SQL = """
SELECT 'employees' AS table_name, coalesce(CAST(emp_id AS VARCHAR), 'NULL') AS key_value, count(*) AS row_count
FROM employees GROUP BY emp_id HAVING count(*) > 1 OR emp_id IS NULL
UNION ALL SELECT 'projects', coalesce(CAST(project_id AS VARCHAR), 'NULL'), count(*) FROM projects
  GROUP BY project_id HAVING count(*) > 1 OR project_id IS NULL
UNION ALL SELECT 'departments', coalesce(CAST(dept_id AS VARCHAR), 'NULL'), count(*) FROM departments
  GROUP BY dept_id HAVING count(*) > 1 OR dept_id IS NULL
UNION ALL SELECT 'countries', coalesce(CAST(country_id AS VARCHAR), 'NULL'), count(*) FROM countries
  GROUP BY country_id HAVING count(*) > 1 OR country_id IS NULL
UNION ALL SELECT 'salary_grades', coalesce(grade, 'NULL'), count(*) FROM salary_grades
  GROUP BY grade HAVING count(*) > 1 OR grade IS NULL
UNION ALL SELECT 'employee_contacts', coalesce(CAST(contact_id AS VARCHAR), 'NULL'), count(*)
  FROM employee_contacts GROUP BY contact_id HAVING count(*) > 1 OR contact_id IS NULL
UNION ALL SELECT 'employee_changes', coalesce(CAST(change_id AS VARCHAR), 'NULL'), count(*)
  FROM employee_changes GROUP BY change_id HAVING count(*) > 1 OR change_id IS NULL
UNION ALL SELECT 'customer_orders', coalesce(CAST(order_id AS VARCHAR), 'NULL'), count(*)
  FROM customer_orders GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'emp_projects', coalesce(CAST(emp_id AS VARCHAR), 'NULL') || '|'
    || coalesce(CAST(project_id AS VARCHAR), 'NULL'), count(*)
  FROM emp_projects GROUP BY emp_id, project_id
  HAVING count(*) > 1 OR emp_id IS NULL OR project_id IS NULL
"""

CHECK_NEW_ROWS_ONLY_SQL = """
WITH c AS (SELECT DISTINCT * FROM employee_changes WHERE op IN ('INSERT', 'UPDATE')),
r AS (
  SELECT change_id, emp_id, 'nn_first_name' AS rule_name FROM c WHERE first_name IS NULL
  UNION ALL SELECT change_id, emp_id, 'nn_last_name' FROM c WHERE last_name IS NULL
  UNION ALL SELECT change_id, emp_id, 'nn_email' FROM c WHERE email IS NULL
  UNION ALL SELECT change_id, emp_id, 'nn_salary' FROM c WHERE salary IS NULL
  UNION ALL SELECT change_id, emp_id, 'ck_salary' FROM c WHERE salary <= 0
  UNION ALL SELECT change_id, emp_id, 'ck_salary_hi' FROM c WHERE salary >= 200000
  UNION ALL SELECT change_id, emp_id, 'ck_age' FROM c WHERE age < 18 OR age > 65
  UNION ALL SELECT change_id, emp_id, 'ck_status' FROM c
    WHERE lower(rtrim(status, ' ')) NOT IN ('active', 'inactive', 'pending')
  UNION ALL SELECT change_id, emp_id, 'fk_dept' FROM c
    WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments))
SELECT * FROM r
"""


CHECK_LENGTHS_SQL = """
SELECT DISTINCT 'employees' AS table_name, 'first_name' AS column_name, CAST(emp_id AS VARCHAR) AS row_key, CAST(length(first_name) AS INTEGER) AS length FROM employees WHERE length(first_name) > 50
UNION ALL SELECT DISTINCT 'employees' AS table_name, 'last_name' AS column_name, CAST(emp_id AS VARCHAR) AS row_key, CAST(length(last_name) AS INTEGER) AS length FROM employees WHERE length(last_name) > 50
UNION ALL SELECT DISTINCT 'employees' AS table_name, 'email' AS column_name, CAST(emp_id AS VARCHAR) AS row_key, CAST(length(email) AS INTEGER) AS length FROM employees WHERE length(email) > 100
UNION ALL SELECT DISTINCT 'employees' AS table_name, 'phone' AS column_name, CAST(emp_id AS VARCHAR) AS row_key, CAST(length(phone) AS INTEGER) AS length FROM employees WHERE length(phone) > 15
UNION ALL SELECT DISTINCT 'employees' AS table_name, 'job_title' AS column_name, CAST(emp_id AS VARCHAR) AS row_key, CAST(length(job_title) AS INTEGER) AS length FROM employees WHERE length(job_title) > 80
UNION ALL SELECT DISTINCT 'employees' AS table_name, 'status' AS column_name, CAST(emp_id AS VARCHAR) AS row_key, CAST(length(status) AS INTEGER) AS length FROM employees WHERE length(status) > 10
UNION ALL SELECT DISTINCT 'departments' AS table_name, 'dept_name' AS column_name, CAST(dept_id AS VARCHAR) AS row_key, CAST(length(dept_name) AS INTEGER) AS length FROM departments WHERE length(dept_name) > 50
UNION ALL SELECT DISTINCT 'departments' AS table_name, 'location' AS column_name, CAST(dept_id AS VARCHAR) AS row_key, CAST(length(location) AS INTEGER) AS length FROM departments WHERE length(location) > 100
UNION ALL SELECT DISTINCT 'countries' AS table_name, 'country_code' AS column_name, CAST(country_id AS VARCHAR) AS row_key, CAST(length(country_code) AS INTEGER) AS length FROM countries WHERE length(country_code) > 2
UNION ALL SELECT DISTINCT 'countries' AS table_name, 'country_name' AS column_name, CAST(country_id AS VARCHAR) AS row_key, CAST(length(country_name) AS INTEGER) AS length FROM countries WHERE length(country_name) > 100
UNION ALL SELECT DISTINCT 'projects' AS table_name, 'project_name' AS column_name, CAST(project_id AS VARCHAR) AS row_key, CAST(length(project_name) AS INTEGER) AS length FROM projects WHERE length(project_name) > 100
UNION ALL SELECT DISTINCT 'projects' AS table_name, 'status' AS column_name, CAST(project_id AS VARCHAR) AS row_key, CAST(length(status) AS INTEGER) AS length FROM projects WHERE length(status) > 20
UNION ALL SELECT DISTINCT 'emp_projects' AS table_name, 'role' AS column_name, CAST(emp_id AS VARCHAR) || '|' || CAST(project_id AS VARCHAR) AS row_key, CAST(length(role) AS INTEGER) AS length FROM emp_projects WHERE length(role) > 50
UNION ALL SELECT DISTINCT 'employee_contacts' AS table_name, 'city' AS column_name, CAST(contact_id AS VARCHAR) AS row_key, CAST(length(city) AS INTEGER) AS length FROM employee_contacts WHERE length(city) > 50
UNION ALL SELECT DISTINCT 'employee_contacts' AS table_name, 'zip_code' AS column_name, CAST(contact_id AS VARCHAR) AS row_key, CAST(length(zip_code) AS INTEGER) AS length FROM employee_contacts WHERE length(zip_code) > 10
UNION ALL SELECT DISTINCT 'employee_contacts' AS table_name, 'state' AS column_name, CAST(contact_id AS VARCHAR) AS row_key, CAST(length(state) AS INTEGER) AS length FROM employee_contacts WHERE length(state) > 50
UNION ALL SELECT DISTINCT 'customer_orders' AS table_name, 'status' AS column_name, CAST(order_id AS VARCHAR) AS row_key, CAST(length(status) AS INTEGER) AS length FROM customer_orders WHERE length(status) > 20
UNION ALL SELECT DISTINCT 'customer_orders' AS table_name, 'region' AS column_name, CAST(order_id AS VARCHAR) AS row_key, CAST(length(region) AS INTEGER) AS length FROM customer_orders WHERE length(region) > 20
UNION ALL SELECT DISTINCT 'salary_grades' AS table_name, 'grade' AS column_name, grade AS row_key, CAST(length(grade) AS INTEGER) AS length FROM salary_grades WHERE length(grade) > 1
UNION ALL SELECT DISTINCT 'salary_grades' AS table_name, 'label' AS column_name, grade AS row_key, CAST(length(label) AS INTEGER) AS length FROM salary_grades WHERE length(label) > 20
"""

CHECK_UNIQUE_VALUES_SQL = """
SELECT 'employees' AS table_name, 'email' AS column_name, lower(rtrim(email, ' ')) AS value,
       count(DISTINCT emp_id) AS key_count FROM employees GROUP BY 3 HAVING count(DISTINCT emp_id) >= 2
UNION ALL SELECT 'projects', 'project_name', lower(rtrim(project_name, ' ')), count(DISTINCT project_id)
  FROM projects GROUP BY 3 HAVING count(DISTINCT project_id) >= 2
UNION ALL SELECT 'departments', 'dept_name', lower(rtrim(dept_name, ' ')), count(DISTINCT dept_id)
  FROM departments GROUP BY 3 HAVING count(DISTINCT dept_id) >= 2
UNION ALL SELECT 'countries', 'country_code', lower(rtrim(country_code, ' ')), count(DISTINCT country_id)
  FROM countries GROUP BY 3 HAVING count(DISTINCT country_id) >= 2
UNION ALL SELECT 'countries', 'country_name', lower(rtrim(country_name, ' ')), count(DISTINCT country_id)
  FROM countries GROUP BY 3 HAVING count(DISTINCT country_id) >= 2
UNION ALL SELECT 'employee_contacts', 'emp_id', CAST(emp_id AS VARCHAR), count(DISTINCT contact_id)
  FROM employee_contacts GROUP BY 3 HAVING count(DISTINCT contact_id) >= 2
"""

CANDIDATE_KEY_PROFILE_SQL = """
SELECT 'employees' AS table_name, 'emp_id' AS columns, count(*) AS row_count,
       count(DISTINCT emp_id) AS distinct_count, count(*) FILTER (WHERE emp_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE emp_id IS NULL) = 0 AND count(DISTINCT emp_id) = count(*) AS is_key
FROM employees
UNION ALL SELECT 'employees', 'email', count(*), count(DISTINCT email), count(*) FILTER (WHERE email IS NULL),
       count(*) FILTER (WHERE email IS NULL) = 0 AND count(DISTINCT email) = count(*) FROM employees
UNION ALL SELECT 'emp_projects', 'emp_id,project_id', count(*),
       count(DISTINCT (emp_id, project_id)) FILTER (WHERE emp_id IS NOT NULL AND project_id IS NOT NULL),
       count(*) FILTER (WHERE emp_id IS NULL OR project_id IS NULL),
       count(*) FILTER (WHERE emp_id IS NULL OR project_id IS NULL) = 0
         AND count(DISTINCT (emp_id, project_id)) = count(*) FROM emp_projects
UNION ALL SELECT 'customer_orders', 'order_id', count(*), count(DISTINCT order_id),
       count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE order_id IS NULL) = 0 AND count(DISTINCT order_id) = count(*) FROM customer_orders
UNION ALL SELECT 'customer_orders', 'customer_id,order_date', count(*),
       count(DISTINCT (customer_id, order_date)) FILTER (WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
       count(*) FILTER (WHERE customer_id IS NULL OR order_date IS NULL),
       count(*) FILTER (WHERE customer_id IS NULL OR order_date IS NULL) = 0
         AND count(DISTINCT (customer_id, order_date))
             FILTER (WHERE customer_id IS NOT NULL AND order_date IS NOT NULL) = count(*)
  FROM customer_orders
UNION ALL SELECT 'employee_contacts', 'contact_id', count(*), count(DISTINCT contact_id),
       count(*) FILTER (WHERE contact_id IS NULL),
       count(*) FILTER (WHERE contact_id IS NULL) = 0 AND count(DISTINCT contact_id) = count(*) FROM employee_contacts
UNION ALL SELECT 'employee_contacts', 'emp_id', count(*), count(DISTINCT emp_id),
       count(*) FILTER (WHERE emp_id IS NULL),
       count(*) FILTER (WHERE emp_id IS NULL) = 0 AND count(DISTINCT emp_id) = count(*) FROM employee_contacts
"""

LOAD_EMPLOYEES_VALIDATED_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees),
ids AS (SELECT emp_id, count(*) AS n FROM e GROUP BY emp_id),
em AS (SELECT lower(rtrim(email, ' ')) AS v FROM e WHERE email IS NOT NULL
       GROUP BY 1 HAVING count(DISTINCT emp_id) > 1),
f AS (
  SELECT e.emp_id, list_filter([
    CASE WHEN length(e.email) > 100 THEN 'len_email' END,
    CASE WHEN length(e.first_name) > 50 THEN 'len_first_name' END,
    CASE WHEN length(e.job_title) > 80 THEN 'len_job_title' END,
    CASE WHEN length(e.last_name) > 50 THEN 'len_last_name' END,
    CASE WHEN length(e.phone) > 15 THEN 'len_phone' END,
    CASE WHEN length(e.status) > 10 THEN 'len_status' END,
    CASE WHEN e.age < 18 OR e.age > 65 THEN 'ck_age' END,
    CASE WHEN e.salary <= 0 THEN 'ck_salary' END,
    CASE WHEN lower(rtrim(e.status, ' ')) NOT IN ('active', 'inactive', 'pending') THEN 'ck_status' END,
    CASE WHEN e.country_id IS NOT NULL AND e.country_id NOT IN (SELECT country_id FROM countries)
         THEN 'fk_country' END,
    CASE WHEN e.dept_id IS NOT NULL AND e.dept_id NOT IN (SELECT dept_id FROM departments) THEN 'fk_dept' END,
    CASE WHEN e.manager_id IS NOT NULL AND e.manager_id NOT IN (SELECT emp_id FROM e) THEN 'fk_manager' END,
    CASE WHEN e.email IS NULL THEN 'nn_email' END,
    CASE WHEN e.salary IS NULL THEN 'nn_salary' END,
    CASE WHEN ids.n > 1 THEN 'pk_emp_id' END,
    CASE WHEN lower(rtrim(e.email, ' ')) IN (SELECT v FROM em) THEN 'uq_email' END
  ], lambda x: x IS NOT NULL) AS broken
  FROM e JOIN ids ON ids.emp_id = e.emp_id)
SELECT emp_id, len(broken) = 0 AS accepted, list_sort(broken) AS broken_rules FROM f
"""

LOAD_PROJECTS_VALIDATED_SQL = """
WITH ids AS (SELECT project_id, count(*) AS n FROM projects GROUP BY project_id),
nm AS (SELECT lower(rtrim(project_name, ' ')) AS v FROM projects WHERE project_name IS NOT NULL
       GROUP BY 1 HAVING count(DISTINCT project_id) > 1),
f AS (
  SELECT p.project_id, list_filter([
    CASE WHEN p.budget < 0 THEN 'ck_budget' END,
    CASE WHEN p.end_date <= p.start_date THEN 'ck_dates' END,
    CASE WHEN lower(rtrim(p.status, ' ')) NOT IN ('active', 'completed', 'on hold') THEN 'ck_status' END,
    CASE WHEN p.dept_id IS NOT NULL AND p.dept_id NOT IN (SELECT dept_id FROM departments) THEN 'fk_dept' END,
    CASE WHEN length(p.project_name) > 100 THEN 'len_project_name' END,
    CASE WHEN length(p.status) > 20 THEN 'len_status' END,
    CASE WHEN p.project_name IS NULL THEN 'nn_project_name' END,
    CASE WHEN ids.n > 1 THEN 'pk_project_id' END,
    CASE WHEN lower(rtrim(p.project_name, ' ')) IN (SELECT v FROM nm) THEN 'uq_project_name' END
  ], lambda x: x IS NOT NULL) AS broken
  FROM projects p JOIN ids ON ids.project_id = p.project_id)
SELECT project_id, len(broken) = 0 AS accepted, list_sort(broken) AS broken_rules FROM f
"""

LOAD_ASSIGNMENTS_VALIDATED_SQL = """
WITH ep AS (SELECT DISTINCT * FROM emp_projects),
pairs AS (SELECT emp_id, project_id, count(*) AS n FROM ep GROUP BY emp_id, project_id),
f AS (
  SELECT ep.*, list_filter([
    CASE WHEN lower(rtrim(ep.role, ' ')) NOT IN ('lead', 'senior', 'member', 'intern') THEN 'ck_role' END,
    CASE WHEN ep.emp_id NOT IN (SELECT emp_id FROM employees) THEN 'fk_emp' END,
    CASE WHEN ep.project_id NOT IN (SELECT project_id FROM projects) THEN 'fk_project' END,
    CASE WHEN length(ep.role) > 50 THEN 'len_role' END,
    CASE WHEN pairs.n > 1 THEN 'pk_pair' END
  ], lambda x: x IS NOT NULL) AS broken
  FROM ep JOIN pairs ON pairs.emp_id = ep.emp_id AND pairs.project_id = ep.project_id)
SELECT emp_id, project_id, role, hours, joined_at, len(broken) = 0 AS accepted,
       list_sort(broken) AS broken_rules FROM f
"""

CONSTRAINT_VIOLATION_REPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees), ep AS (SELECT DISTINCT * FROM emp_projects)
SELECT DISTINCT * FROM (
  SELECT 'employees' AS table_name, 'ck_salary' AS rule_name, CAST(emp_id AS VARCHAR) AS row_key
    FROM e WHERE salary <= 0
  UNION ALL SELECT 'employees', 'ck_age', CAST(emp_id AS VARCHAR) FROM e WHERE age < 18 OR age > 65
  UNION ALL SELECT 'employees', 'ck_status', CAST(emp_id AS VARCHAR) FROM e
    WHERE lower(rtrim(status, ' ')) NOT IN ('active', 'inactive', 'pending')
  UNION ALL SELECT 'employees', 'fk_dept', CAST(emp_id AS VARCHAR) FROM e
    WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments)
  UNION ALL SELECT 'employees', 'fk_country', CAST(emp_id AS VARCHAR) FROM e
    WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM countries)
  UNION ALL SELECT 'employees', 'fk_manager', CAST(emp_id AS VARCHAR) FROM e
    WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT emp_id FROM e)
  UNION ALL SELECT 'projects', 'ck_budget', CAST(project_id AS VARCHAR) FROM projects WHERE budget < 0
  UNION ALL SELECT 'projects', 'ck_dates', CAST(project_id AS VARCHAR) FROM projects WHERE end_date <= start_date
  UNION ALL SELECT 'projects', 'ck_status', CAST(project_id AS VARCHAR) FROM projects
    WHERE lower(rtrim(status, ' ')) NOT IN ('active', 'completed', 'on hold')
  UNION ALL SELECT 'projects', 'fk_dept', CAST(project_id AS VARCHAR) FROM projects
    WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments)
  UNION ALL SELECT 'emp_projects', 'ck_role', CAST(emp_id AS VARCHAR) || '|' || CAST(project_id AS VARCHAR)
    FROM ep WHERE lower(rtrim(role, ' ')) NOT IN ('lead', 'senior', 'member', 'intern')
  UNION ALL SELECT 'emp_projects', 'fk_emp', CAST(emp_id AS VARCHAR) || '|' || CAST(project_id AS VARCHAR)
    FROM ep WHERE emp_id NOT IN (SELECT emp_id FROM employees)
  UNION ALL SELECT 'emp_projects', 'fk_project', CAST(emp_id AS VARCHAR) || '|' || CAST(project_id AS VARCHAR)
    FROM ep WHERE project_id NOT IN (SELECT project_id FROM projects)
  UNION ALL SELECT 'departments', 'ck_budget', CAST(dept_id AS VARCHAR) FROM departments WHERE budget < 0)
"""
