"""Aggregation helpers: best row per group and labelled subtotal levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_nulls_last_key(value: Column | str, tie: Column | str) -> Column:
    """A sort key whose maximum is the first row of ``value DESC NULLS LAST, tie ASC``.

    Used with ``max_by``, so the best row per group is found by a hash
    aggregate with map-side partial results instead of a sort of each group.
    """
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(tie) if isinstance(tie, str) else tie
    return F.struct(v.isNotNull().alias("has"), v.alias("v"), (-t).alias("tie"))


def best_per_group(
    df: DataFrame, group_cols: list[str], key: Column, cols: list[str]
) -> DataFrame:
    """One row per group: the ``cols`` of the row with the largest ``key``."""
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), key).alias("_best")
    return df.groupBy(*group_cols).agg(picked).select(*group_cols, "_best.*")
