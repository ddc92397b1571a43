"""Surrogate keys: dense numbering in a given order, at any scale.

A global ``row_number`` puts every row in one task, and
``monotonically_increasing_id`` leaves gaps. ``dense_number`` range-partitions
the rows on the full (unique) order, numbers rows inside each partition, counts
each partition, and adds the running count of the partitions before it. The
result is 0..n-1 in order, independent of how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.sources.workdir import cut


def dense_number(
    df: DataFrame,
    order: Sequence[str | Column],
    out_col: str,
    start: int = 1,
    step: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = start + k * step for the k-th row (from 0) in ``order``.

    ``order`` must be unique per row (end it with a key). The range-partitioned
    rows are checkpointed once with their partition number and position, so
    the counts and the numbering read the same materialised rows even when a
    plan would not reuse the shuffle or an executor is lost.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        # monotonically_increasing_id is (partition << 33) + position in partition.
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    ranged = cut(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a bounded table, numbered in one small task.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    value = F.lit(start) + (F.col("_offset") + F.col("_pos")) * F.lit(step)
    return numbered.withColumn(out_col, value.cast("long")).drop("_pid", "_pos", "_offset")
