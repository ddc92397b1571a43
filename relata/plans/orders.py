"""Order queries: calendar aggregates, a parameterised table function and
set-based deletes and retyping that write new table versions.

``customer_orders`` is the largest table. Every aggregate here is partial per
task before its shuffle, and date filters are written as plain ranges so they
reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.operators.changes import delete_where
from relata.plans.common import orders
from relata.sources.tables import read_table
from relata.sources.workdir import cut, new_work_path


def monthly_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and amount per calendar month and region."""
    return (
        orders(spark, base_dir, F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"), "region")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    )


MONTHLY_ORDER_TOTALS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, region, count(*) AS orders,
       sum(amount) AS amount
FROM (SELECT DISTINCT * FROM customer_orders) WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def calendar(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per date from ``first`` to ``last``, both included, in column ``day``."""
    days = (dt.date.fromisoformat(last) - dt.date.fromisoformat(first)).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(first).cast("date"), F.col("id").cast("int")).alias("day")
    )


def daily_order_counts(
    spark: SparkSession, base_dir: str, first: str = "2024-01-01", last: str = "2024-12-31"
) -> DataFrame:
    """Order count and amount for every calendar day, 0 on days without orders."""
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    per_day = (
        orders(spark, base_dir, (F.col("order_date") >= lo) & (F.col("order_date") <= hi))
        .groupBy(F.col("order_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("_amount"))
    )
    return calendar(spark, first, last).join(per_day, "day", "left").select(
        "day",
        F.coalesce("_orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("_amount", F.lit(0).cast("decimal(20,2)")).alias("amount"),
    )


DAILY_ORDER_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
c AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2024-12-31',
                                                     INTERVAL 1 DAY) t(d))
SELECT c.day, count(o.order_id) AS orders, coalesce(sum(o.amount), 0) AS amount
FROM c LEFT JOIN o ON o.order_date = c.day GROUP BY c.day
"""

ORDERS_FOR_CUSTOMER_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION orders_for_customer(
    cust BIGINT, date_from DATE, date_to DATE)
RETURNS TABLE (order_id BIGINT, customer_id BIGINT, status STRING, amount DECIMAL(10,2),
               order_date DATE, region STRING)
RETURN SELECT order_id, customer_id, status, amount, order_date, region
       FROM {view}
       WHERE customer_id = orders_for_customer.cust
         AND order_date >= orders_for_customer.date_from
         AND order_date <= orders_for_customer.date_to
"""


def register_orders_for_customer(spark: SparkSession, base_dir: str, view: str = "customer_orders") -> None:
    """Register the SQL table function ``orders_for_customer(cust, date_from, date_to)``.

    It reads the orders view as stored, so the customer and date predicates are
    pushed into the Parquet scan wherever the function is used in FROM.
    """
    read_table(spark, base_dir, "customer_orders").createOrReplaceTempView(view)
    spark.sql(ORDERS_FOR_CUSTOMER_FUNCTION.format(view=view))


def orders_for_customer(
    spark: SparkSession,
    base_dir: str,
    customer_id: int = 7,
    date_from: str = "2024-06-01",
    date_to: str = "2024-06-30",
) -> DataFrame:
    """One customer's orders in a closed date range, through the table function."""
    register_orders_for_customer(spark, base_dir)
    return spark.sql(
        "SELECT * FROM orders_for_customer(:cust, CAST(:lo AS DATE), CAST(:hi AS DATE))",
        args={"cust": customer_id, "lo": date_from, "hi": date_to},
    )


ORDERS_FOR_CUSTOMER_SQL = """
SELECT * FROM customer_orders
WHERE customer_id = 7 AND order_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""


def delete_every_third_order(
    spark: SparkSession, base_dir: str, removed_folder: str | None = None
) -> DataFrame:
    """Orders left after deleting those whose id is a multiple of three.

    The remaining rows are written to a new table location (the source is never
    overwritten). The removed rows are appended to ``removed_folder``, by default a
    new work folder.
    """
    stored = read_table(spark, base_dir, "customer_orders")
    kept, removed = delete_where(stored, F.abs(F.col("order_id")) % 3 == 0)
    removed.write.mode("append").parquet(removed_folder or new_work_path(spark, "orders_removed"))
    path = new_work_path(spark, "orders_after_delete")
    kept.write.parquet(path)
    return spark.read.schema(stored.schema).parquet(path)


DELETE_EVERY_THIRD_ORDER_SQL = """
SELECT * FROM customer_orders WHERE abs(order_id) % 3 <> 0
"""


def amount_retype_misfits(
    spark: SparkSession, base_dir: str, target: str = "decimal(8,2)"
) -> DataFrame:
    """Rows whose amount does not fit ``target``, after writing the retyped table.

    ``try_cast`` gives NULL for a value out of range, so misfits are the rows
    with a non-NULL amount whose cast is NULL; the retyped table keeps every
    row, with those amounts NULL.
    """
    stored = read_table(spark, base_dir, "customer_orders")
    cast_amount = F.col("amount").try_cast(target)
    retyped = stored.withColumn("amount", cast_amount)
    retyped.write.parquet(new_work_path(spark, "orders_retyped"))
    misfit = F.col("amount").isNotNull() & cast_amount.isNull()
    return stored.where(misfit).select("order_id", "amount")


AMOUNT_RETYPE_MISFITS_SQL = """
SELECT order_id, amount FROM customer_orders WHERE abs(amount) > 999999.99
"""


def customer_order_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: orders, revenue and its share, first and last order, longest pause between orders.

    Orders are summed per customer and day first, so the window that finds the
    pauses sorts days, not orders, however busy a customer is. The customers are
    written once, as their sums also give the whole revenue.
    """
    days = orders(spark, base_dir).groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("_amount")
    )
    before = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    customers = cut(
        days.withColumn("_gap", F.date_diff("order_date", before))
        .groupBy("customer_id")
        .agg(
            F.sum("_orders").alias("order_count"),
            F.sum("_amount").cast("decimal(20,2)").alias("total_amount"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.max("_gap").alias("longest_gap_days"),
        )
    )
    revenue = customers.agg(F.sum("total_amount").cast("double").alias("_revenue"))  # one row
    share = F.when(F.col("_revenue") != 0, F.col("total_amount").cast("double") / F.col("_revenue"))
    return customers.crossJoin(revenue).select(
        "customer_id", "order_count", "total_amount", share.alias("revenue_share"),
        "first_order", "last_order", "longest_gap_days",
    )


CUSTOMER_ORDER_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
g AS (SELECT customer_id, max(order_date - earlier) AS gap
      FROM (SELECT customer_id, order_date,
                   lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS earlier
            FROM (SELECT DISTINCT customer_id, order_date FROM o WHERE order_date IS NOT NULL))
      GROUP BY customer_id)
SELECT o.customer_id, count(*), sum(o.amount),
       CAST(sum(o.amount) AS DOUBLE) / nullif((SELECT CAST(sum(amount) AS DOUBLE) FROM o), 0),
       min(o.order_date), max(o.order_date), any_value(g.gap)
FROM o LEFT JOIN g ON g.customer_id IS NOT DISTINCT FROM o.customer_id GROUP BY o.customer_id
"""


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months, and what they spend.

    Orders are summed per customer and month first; everything after works on those sums.
    """
    dated = orders(spark, base_dir, F.col("order_date").isNotNull())
    monthly = dated.groupBy("customer_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("_amount")
    )
    firsts = monthly.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        monthly.join(firsts.withColumnRenamed("customer_id", "_customer"), F.col("customer_id").eqNullSafe(F.col("_customer")))
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_orders").alias("order_count"), F.sum("_amount").alias("_amount"))
    )
    return activity.join(sizes, "cohort_month").select(
        "cohort_month",
        "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "order_count",
        F.col("_amount").cast("decimal(20,2)").alias("total_amount"),
    )


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE order_date IS NOT NULL),
f AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM o GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS size FROM f GROUP BY cohort)
SELECT cohort::DATE AS cohort_month, month::DATE AS order_month, date_diff('month', cohort, month)::INTEGER AS months_since,
       s.size AS cohort_size, active AS active_customers, active / s.size::DOUBLE AS retention, order_count, total_amount
FROM (SELECT f.cohort, date_trunc('month', o.order_date) AS month, count(DISTINCT coalesce(o.customer_id, -1)) AS active,
             count(*) AS order_count, sum(o.amount)::DECIMAL(20,2) AS total_amount
      FROM o JOIN f ON o.customer_id IS NOT DISTINCT FROM f.customer_id GROUP BY 1, 2) JOIN s USING (cohort)
"""
