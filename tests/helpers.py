"""Shared helpers: DuckDB views over a table folder and order-insensitive comparison."""

import glob
import os
from decimal import Decimal

import duckdb


def duck(base_dir):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def as_bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def write_table(spark, base_dir, name, rows, schema):
    """Write made-up rows as ``base_dir/name.parquet`` under the table's schema."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(base_dir, f"{name}.parquet"))


def grouped_before_shuffle(df):
    """Whether rows are grouped in the tasks that read them, where a group stays in memory for nearly every row."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Aggregate" in plan.rpartition("Exchange hashpartitioning")[2]
