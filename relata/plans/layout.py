"""Layout jobs on the order, staff and assignment tables, and table statistics.

Each job writes a copy in the layout that serves one query shape, then runs
that query against the copy only, so the scan shows the pruning the layout
buys (pushed filters, pruned folders, bucketed joins without a shuffle).
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.functions import exact_avg, is_active
from relata.operators import layout, statistics
from relata.operators.changes import delete_where
from relata.plans.common import assignments, departments, staff
from relata.sources.tables import SCHEMAS, read_table, table_path
from relata.sources.workdir import new_work_path

# Rows per file the compaction jobs aim at.
TARGET_ROWS = 100_000
# Assignments that one bucket of the bucketed tables holds, about.
ROWS_PER_BUCKET = 1_000_000


def orders_layout_clustered(
    spark: SparkSession, base_dir: str, month: str = "2024-03-01", next_month: str = "2024-04-01"
) -> DataFrame:
    """Store orders sorted by date, then read one month back; other files are skipped."""
    stored = read_table(spark, base_dir, "customer_orders")
    path = new_work_path(spark, "orders_by_date")
    layout.write_clustered(stored, path, ["order_date"])
    copy = spark.read.schema(stored.schema).parquet(path)
    return copy.where(
        (F.col("order_date") >= F.lit(month).cast("date")) & (F.col("order_date") < F.lit(next_month).cast("date"))
    )


ORDERS_LAYOUT_CLUSTERED_SQL = """
SELECT * FROM customer_orders
WHERE order_date >= DATE '2024-03-01' AND order_date < DATE '2024-04-01'
"""


def orders_layout_partitioned(
    spark: SparkSession, base_dir: str, region: str = "North", status: str = "pending"
) -> DataFrame:
    """Store orders in region/status folders sorted by date; read one folder back."""
    stored = read_table(spark, base_dir, "customer_orders")
    path = new_work_path(spark, "orders_by_region_status")
    layout.write_partitioned(stored, path, ["region", "status"], ["order_date"])
    copy = spark.read.option("basePath", path).parquet(path)
    folder = (F.col("region_folder") == region) & (F.col("status_folder") == status)
    return copy.where(folder).select(*stored.columns)


ORDERS_LAYOUT_PARTITIONED_SQL = """
SELECT * FROM customer_orders WHERE region = 'North' AND status = 'pending'
"""


def assignments_bucketed_by_employee(
    spark: SparkSession, base_dir: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Bucket staff and assignments by emp_id alike; report active staff with project counts.

    Both tables are stored with the same bucket count and sort, so the join and
    the per-employee count read them without an exchange. The count follows the
    number of assignments, so a bucket stays one task's work at any size.
    """
    rows = read_table(spark, base_dir, "emp_projects").count()  # from the file footers
    buckets = max(8, math.ceil(rows / rows_per_bucket))
    run = uuid.uuid4().hex[:8]
    emps, work = f"staff_bucketed_{run}", f"assignments_bucketed_{run}"
    layout.write_bucketed(staff(spark, base_dir), emps, new_work_path(spark, emps), "emp_id", buckets)
    layout.write_bucketed(assignments(spark, base_dir), work, new_work_path(spark, work), "emp_id", buckets)
    counts = spark.table(work).groupBy("emp_id").agg(F.count("project_id").alias("_cnt"))
    active = spark.table(emps).where(is_active("status")).join(counts, "emp_id", "left")
    named = active.join(departments(spark, base_dir).select("dept_id", "dept_name"), "dept_id")
    return named.select("emp_id", "first_name", "dept_name",
                        F.coalesce("_cnt", F.lit(0)).cast("long").alias("proj_cnt"))


ASSIGNMENTS_BUCKETED_BY_EMPLOYEE_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees WHERE lower(rtrim(status)) = 'active'),
ep AS (SELECT DISTINCT * FROM emp_projects)
SELECT e.emp_id, e.first_name, d.dept_name, count(ep.project_id) AS proj_cnt
FROM e JOIN departments d ON e.dept_id = d.dept_id LEFT JOIN ep ON ep.emp_id = e.emp_id
GROUP BY e.emp_id, e.first_name, d.dept_name
"""


def employee_covering_copy(spark: SparkSession, base_dir: str, dept_id: int = 1) -> DataFrame:
    """A narrow staff copy sorted by (dept_id, status) that answers the lookup alone.

    The id ends the sort key, so a large department spreads over several files.
    """
    cols = ["dept_id", "status", "emp_id", "first_name", "last_name", "salary"]
    path = new_work_path(spark, "staff_dept_status")
    layout.write_clustered(staff(spark, base_dir).select(*cols), path, ["dept_id", "status", "emp_id"])
    copy = spark.read.parquet(path)
    return copy.where((F.col("dept_id") == dept_id) & is_active("status")).select(
        "emp_id", "first_name", "last_name", "salary"
    )


EMPLOYEE_COVERING_COPY_SQL = """
SELECT DISTINCT emp_id, first_name, last_name, salary FROM employees
WHERE dept_id = 1 AND lower(rtrim(status)) = 'active'
"""


def refresh_filtered_copy(orders: DataFrame, status: str, path: str) -> None:
    """(Re)build the sorted copy of the orders with ``status`` at a new ``path``."""
    pending = orders.where(F.col("status") == status)
    layout.write_clustered(pending, path, ["customer_id", "order_date"])


def pending_orders_filtered_copy(
    spark: SparkSession, base_dir: str, customer_id: int = 7, status: str = "pending"
) -> DataFrame:
    """Keep a sorted copy of the pending orders and read one customer's rows from it.

    When orders change, ``refresh_filtered_copy`` writes the next version of the
    copy to a new folder; readers switch to it once it is complete.
    """
    stored = read_table(spark, base_dir, "customer_orders")
    path = new_work_path(spark, "pending_orders")
    refresh_filtered_copy(stored, status, path)
    return spark.read.schema(stored.schema).parquet(path).where(F.col("customer_id") == customer_id)


PENDING_ORDERS_FILTERED_COPY_SQL = """
SELECT * FROM customer_orders WHERE status = 'pending' AND customer_id = 7
"""


def orders_by_region_columnar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a column-only copy of orders and total them by region from it."""
    path = new_work_path(spark, "orders_columnar")
    read_table(spark, base_dir, "customer_orders").select("region", "status", "amount", "order_date").write.parquet(path)
    copy = spark.read.parquet(path)
    return copy.groupBy("region").agg(
        F.count(F.lit(1)).alias("order_cnt"),
        F.sum("amount").alias("total_amount"),
        exact_avg(F.sum("amount"), F.count("amount")).alias("avg_amount"),
    )


ORDERS_BY_REGION_COLUMNAR_SQL = """
SELECT region, count(*) AS order_cnt, sum(amount) AS total_amount,
       CAST(round(avg(amount), 2) AS DECIMAL(14,2)) AS avg_amount
FROM customer_orders GROUP BY region
"""


def orders_compaction(
    spark: SparkSession, base_dir: str, target_rows: int = TARGET_ROWS, small_files: int = 64
) -> DataFrame:
    """Compact the order table after deletes, both ways, and return the rebuilt rows.

    The table left by deleting every third order is written as many small
    files; ``reorganize`` merges only the small files, ``rebuild`` rewrites all
    rows sorted by order_id. Both go to new folders.
    """
    stored = read_table(spark, base_dir, "customer_orders")
    kept, _removed = delete_where(stored, F.abs(F.col("order_id")) % 3 == 0)
    fragmented = new_work_path(spark, "orders_fragmented")
    kept.repartition(small_files).write.parquet(fragmented)
    layout.reorganize(spark, fragmented, new_work_path(spark, "orders_reorganized"), target_rows)
    rebuilt = new_work_path(spark, "orders_rebuilt")
    layout.rebuild(spark, fragmented, rebuilt, "order_id", target_rows)
    return spark.read.schema(stored.schema).parquet(rebuilt)


ORDERS_COMPACTION_SQL = """
SELECT * FROM customer_orders WHERE abs(order_id) % 3 <> 0
"""

# Tables whose file layout the health report measures.
HEALTH_TABLES = ["customer_orders", "employees", "emp_projects", "employee_changes"]


def layout_health_report(
    spark: SparkSession, base_dir: str, target_rows: int = TARGET_ROWS
) -> DataFrame:
    """Per stored table: files, rows, files under the target, fragmentation and advice."""
    parts = [layout.fragmentation(spark, t, table_path(base_dir, t), target_rows) for t in HEALTH_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Tables covered by the statistics jobs.
STAT_TABLES = ["departments", "countries", "salary_grades", "employees", "employee_contacts", "projects",
               "emp_projects", "employee_changes", "customer_orders"]


def _stack(table: str, counts: DataFrame, cols: list[str], fields: list[str]) -> DataFrame:
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{f}").alias(f) for f in fields]) for c in cols
    ])
    return counts.select(F.lit(table).alias("table_name"), "row_count", F.explode(items).alias("_c")).select(
        "table_name", "_c.column_name", "row_count", *[f"_c.{f}" for f in fields]
    )


def table_statistics(spark: SparkSession, base_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Rows and, per column, NULLs, exact distinct values, minimum and maximum as text.

    NULL counts, minimum and maximum come from one aggregate per table, each in
    the column's own order (numbers, dates and times by value, strings by code
    point). Distinct counts unpivot the rows into (column, value text) pairs,
    drop repeats with a partial aggregate per task, and count the pairs left
    per column, so every column's distinct values are counted in one shuffle.
    """
    parts = []
    for t in tables or STAT_TABLES:
        df = read_table(spark, base_dir, t)
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for f in df.schema.fields:
            c = f.name
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"{c}__null_count"),
                _as_text_expr(F.min(c), f.dataType).alias(f"{c}__min_value"),
                _as_text_expr(F.max(c), f.dataType).alias(f"{c}__max_value"),
            ]
        wide = _stack(t, df.agg(*aggs), df.columns, ["null_count", "min_value", "max_value"])
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in df.columns
        ])).alias("_p")).select("_p.*").where(F.col("v").isNotNull())
        distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
        stats = wide.join(distinct, "column_name", "left").select(
            "table_name", "column_name", "row_count", "null_count",
            F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
            "min_value", "max_value",
        )
        parts.append(stats)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_text_expr(c, dtype: T.DataType):
    if isinstance(dtype, T.TimestampNTZType | T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


# Tables covered by the approximate statistics.
APPROX_TABLES = ["employees", "emp_projects", "employee_changes", "customer_orders"]


def table_statistics_approx(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Exact row and NULL counts with approximate distinct counts, merged from sketches kept per data file.

    With the same ``store`` later calls read only files that were added since.
    """
    store = store or new_work_path(spark, "table_statistics")
    parts = [
        statistics.merged_statistics(
            statistics.refresh_statistics(spark, table_path(base_dir, t), SCHEMAS[t], f"{store}/{t}")
        ).select(F.lit(t).alias("table_name"), "*")
        for t in APPROX_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
