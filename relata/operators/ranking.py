"""Ordered selections: top-k and pages.

Orders are always completed with a unique tie-break so that results do not
depend on partitioning. A global top-k or page is planned as a bounded take-ordered: every partition
keeps its best ``offset + n`` rows and only those reach the final task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page(
    df: DataFrame, order: list[Column], skip: int, take: int, position_col: str = "position"
) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + take`` of ``df`` in ``order``, with their position."""
    head = df.orderBy(*order).limit(skip + take)
    w = Window.orderBy(*order)
    # The window sees at most skip + take rows, so one task is enough.
    numbered = head.withColumn(position_col, F.row_number().over(w).cast("int"))
    return numbered.where(F.col(position_col) > skip)
