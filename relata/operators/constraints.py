"""Data rules compiled to columns: every rule of a table is checked in one scan.

A rule is a name and a "fails" expression. Row-local rules (NOT NULL, length,
CHECK, list membership) are plain column expressions; a CHECK passes on NULL,
so a violation is the condition being false, never "not true". Rules that
look at other rows are first turned into per-row flags:

* ``flag_orphans``: a non-NULL foreign key without a parent row. The parent
  keys are reduced to their distinct values before the join.
* ``flag_shared``: a value held by two or more distinct keys (UNIQUE, and the
  primary-key check over distinct rows). The per-value key count is a
  two-phase distinct aggregate, so a value shared by many rows is counted with
  partial results per task before it is joined back.

``broken_rules`` then lists the names of the failing rules per row, sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.functions import norm_text


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null(c: str | Column) -> Column:
    return col(c).isNull()


def too_long(c: str | Column, width: int) -> Column:
    """Longer than ``width`` Unicode characters, spaces included."""
    return F.char_length(col(c)) > width


def not_in(c: str | Column, allowed: Sequence[str], ignore_case: bool = True) -> Column:
    """Outside ``allowed``; with ``ignore_case`` case and trailing spaces are ignored."""
    if ignore_case:
        return ~norm_text(col(c)).isin([a.lower() for a in allowed])
    return ~col(c).isin(list(allowed))


def outside(c: str | Column, lo, hi) -> Column:
    return (col(c) < lo) | (col(c) > hi)


def flag_orphans(df: DataFrame, fk: str, parents: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add ``flag``: ``fk`` is not NULL and no parent row has that key."""
    keys = parents.select(F.col(parent_key).alias(f"_{flag}_key")).where(F.col(f"_{flag}_key").isNotNull()).distinct()
    keys = keys.withColumn(f"_{flag}_hit", F.lit(True))
    joined = df.join(keys, df[fk] == keys[f"_{flag}_key"], "left")
    return joined.withColumn(flag, F.col(fk).isNotNull() & F.col(f"_{flag}_hit").isNull()).drop(
        f"_{flag}_key", f"_{flag}_hit"
    )


def flag_shared(df: DataFrame, value: Column, keys: Sequence[str], flag: str) -> DataFrame:
    """Add ``flag``: the row's (non-NULL) ``value`` is held by two or more distinct keys."""
    v = f"_{flag}_value"
    with_value = df.withColumn(v, value)
    key = F.struct(*[F.col(k) for k in keys]) if len(keys) > 1 else F.col(keys[0])
    shared = (
        with_value.where(F.col(v).isNotNull())
        .groupBy(v)
        .agg(F.count_distinct(key).alias(f"_{flag}_keys"))
        .where(F.col(f"_{flag}_keys") > 1)
        .select(v, F.lit(True).alias(f"_{flag}_hit"))
    )
    joined = with_value.join(shared, v, "left")
    return joined.withColumn(flag, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False))).drop(v, f"_{flag}_hit")


def with_broken_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``broken_rules`` (sorted names of failing rules) and ``accepted``.

    A rule whose expression is NULL passes.
    """
    names = sorted(rules)
    failing = F.array(*[F.when(F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in names])
    broken = F.filter(failing, lambda x: x.isNotNull())
    return df.withColumn("broken_rules", broken).withColumn("accepted", F.size("broken_rules") == 0)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values stored on two or more rows, or with a NULL part, with their row counts."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counts.where((F.col("row_count") > 1) | any_null)


def key_text(keys: Sequence[str], null_text: str = "NULL") -> Column:
    """The key as text: parts joined by '|', a NULL part written ``null_text``."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit(null_text)) for k in keys])


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct complete key values, rows with a NULL part, and whether it is a key."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    complete = F.when(~any_null, F.struct(*[F.col(k) for k in keys]))
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(complete).alias("distinct_count"),
        F.count_if(any_null).alias("null_rows"),
    ).withColumn("is_key", (F.col("null_rows") == 0) & (F.col("distinct_count") == F.col("row_count")))
