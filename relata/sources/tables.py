"""Declared schemas of the HR, project and order extracts, and their readers.

Every table is read with its declared schema, so no schema inference job runs
and a file with drifted types fails loudly instead of changing the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

# Declared column types of each extract, in stored column order.
SCHEMAS: dict[str, str] = {
    "departments": "dept_id int, dept_name string, location string, budget decimal(15,2)",
    "countries": "country_id int, country_code string, country_name string",
    "salary_grades": (
        "grade string, min_salary decimal(10,2), max_salary decimal(10,2), label string"
    ),
    "employees": (
        "emp_id bigint, first_name string, last_name string, email string, phone string, "
        "job_title string, salary decimal(10,2), age int, status string, dept_id int, "
        "country_id int, manager_id bigint, hire_date date, created_at timestamp_ntz"
    ),
    "employee_contacts": (
        "contact_id bigint, emp_id bigint, city string, zip_code string, state string, "
        "birth_date date, phones string"
    ),
    "projects": (
        "project_id bigint, project_name string, budget decimal(15,2), start_date date, "
        "end_date date, status string, dept_id int"
    ),
    "emp_projects": "emp_id bigint, project_id bigint, role string, hours int, joined_at date",
    "employee_changes": (
        "change_id bigint, batch_id bigint, op string, emp_id bigint, first_name string, "
        "last_name string, email string, salary decimal(10,2), status string, dept_id int, "
        "manager_id bigint, age int, changed_at timestamp_ntz, changed_by string"
    ),
    "customer_orders": (
        "order_id bigint, customer_id bigint, status string, amount decimal(10,2), "
        "order_date date, region string"
    ),
}

# Tables whose rows are copies of each other whenever their key is equal.
# Collapsing repeats on the key alone is then the same as a full-row DISTINCT,
# but shuffles one column and leaves the data hash-partitioned on the key.
COPY_KEYS: dict[str, list[str]] = {
    "employees": ["emp_id"],
    "employee_changes": ["change_id"],
    "customer_orders": ["order_id"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract under its declared schema, rows as stored."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def deal_by(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in as many tasks as the session has shuffle partitions.

    For a grouping that merges few rows: before a shuffle it would hold nearly every row
    of a file split in memory, and a compressed split can be many millions of rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_rows(df: DataFrame, name: str | None = None) -> DataFrame:
    """Collapse identical repeated rows (on the copy key when one is promised)."""
    key = COPY_KEYS.get(name or "")
    return deal_by(df, *key).dropDuplicates(key) if key else df.distinct()


def staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The employees snapshot, one row per emp_id."""
    return distinct_rows(read_table(spark, base_dir, "employees"), "employees")


def changes(spark: SparkSession, base_dir: str, only: Column | None = None) -> DataFrame:
    """The employee change feed, one row per change_id; ``only`` filters in the scan, before copies are dropped."""
    rows = read_table(spark, base_dir, "employee_changes")
    return distinct_rows(rows if only is None else rows.where(only), "employee_changes")


def orders(spark: SparkSession, base_dir: str, only: Column | None = None) -> DataFrame:
    """Customer orders, one row per order_id; ``only`` filters in the scan, before copies are dropped."""
    rows = read_table(spark, base_dir, "customer_orders")
    return distinct_rows(rows if only is None else rows.where(only), "customer_orders")


def assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct staff-to-project assignment rows."""
    return deal_by(read_table(spark, base_dir, "emp_projects"), "emp_id", "project_id").distinct()


def write_typed(df: DataFrame, name: str, path: str, mode: str = "errorifexists") -> None:
    """Store ``df`` under table ``name``'s declared schema at ``path``.

    Columns are cast to the declared types in declared order (a value that does
    not fit fails the write). ``mode`` 'errorifexists' refuses an existing
    table, 'ignore' leaves it as it is, 'append' adds the rows.
    """
    spark = df.sparkSession
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    typed = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode(mode).parquet(path)
