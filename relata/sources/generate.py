"""Repeatable generated rows.

Every field is a hash of the row number and the seed, so the same call gives
the same rows on any cluster, after any task retry and in any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Values the generated orders draw from.
ORDER_STATUSES = ["pending", "shipped", "delivered", "cancelled"]
ORDER_REGIONS = ["North", "South", "East", "West"]


def _draw(seed: int, field: str) -> F.Column:
    """A repeatable non-negative 32-bit number per row and field."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), F.col("id").cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def generate_orders(spark: SparkSession, n: int, seed: int = 0, first_day: str = "2024-01-01") -> DataFrame:
    """``n`` orders: customer 1-10, one of four statuses, amount 100.00-1000.00,
    one of 365 days from ``first_day``, one of four regions; order_id 1..n."""

    def pick(values: list[str], field: str) -> F.Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, field) % len(values) + 1).cast("int"))

    return spark.range(1, n + 1).select(
        F.col("id").alias("order_id"),
        (_draw(seed, "customer") % 10 + 1).alias("customer_id"),
        pick(ORDER_STATUSES, "status").alias("status"),
        ((_draw(seed, "amount") % 90001 + 10000) / 100).cast("decimal(10,2)").alias("amount"),
        F.date_add(F.lit(first_day).cast("date"), (_draw(seed, "day") % 365).cast("int")).alias("order_date"),
        pick(ORDER_REGIONS, "region").alias("region"),
    )
