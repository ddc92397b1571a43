"""Surrogate keys for new rows: identity columns with a stored high-water
mark, explicit ids, and one sequence shared by several tables.

Numbers are dense and follow a given order whatever the partitioning
(``dense_number``). The mark is stored beside the table, because the highest
id present is not enough: after a delete it would hand out an id again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.keys import dense_number
from relata.sources import storage
from relata.sources.workdir import cut


class IdentityMark:
    """The stored high-water mark of one table's identity column (seed and step included)."""

    def __init__(self, spark: SparkSession, folder: str, seed: int = 1, step: int = 1):
        self.spark, self.folder, self.seed, self.step = spark, folder.rstrip("/"), seed, step

    def current(self, table: DataFrame | None = None, key: str | None = None) -> int:
        """The stored mark; without one, the highest key of ``table`` (seed - step when empty)."""
        names = [n for n in storage.list_names(self.spark, self.folder) if n.endswith(".json")]
        if names:
            return int(storage.read_json(self.spark, f"{self.folder}/{names[-1]}")["mark"])
        if table is None:
            return self.seed - self.step
        top = table.agg(F.max(key).alias("m")).first().m
        return self.seed - self.step if top is None else int(top)

    def store(self, mark: int) -> None:
        n = len(storage.list_names(self.spark, self.folder))
        storage.write_json(self.spark, f"{self.folder}/{n:08d}.json",
                           {"mark": mark, "seed": self.seed, "step": self.step})


def assign_identity(
    rows: DataFrame, order: Sequence[str], mark: IdentityMark, out_col: str, start_after: int
) -> tuple[DataFrame, int]:
    """Number ``rows`` in ``order`` from ``start_after + step``; store and return the new mark.

    The numbered rows are checkpointed so the ids handed out are the ids stored.
    """
    numbered = cut(dense_number(rows, list(order), out_col, start=start_after + mark.step, step=mark.step))
    top = numbered.agg(F.max(out_col).alias("m")).first().m
    new_mark = start_after if top is None else int(top)
    mark.store(new_mark)
    return numbered, new_mark


def assign_new_hire_ids(
    spark: SparkSession, new_rows: DataFrame, staff: DataFrame, mark_folder: str,
    order: Sequence[str] = ("changed_at", "change_id"),
) -> DataFrame:
    """Dense emp_ids for rows arriving without one, continuing after the stored mark."""
    mark = IdentityMark(spark, mark_folder)
    numbered, _ = assign_identity(new_rows, order, mark, "new_emp_id", mark.current(staff, "emp_id"))
    return numbered


def insert_with_explicit_ids(
    spark: SparkSession,
    staff: DataFrame,
    explicit: DataFrame,
    generated: DataFrame,
    mark_folder: str,
    order: Sequence[str] = ("changed_at", "change_id"),
) -> DataFrame:
    """Insert rows that bring their own emp_id, then number the others above the highest id.

    An explicit id that already exists refuses the insert. Generated ids
    continue from the larger of the stored mark and the highest explicit id.
    Returns (source, emp_id): 'explicit' or the generated row's change_id.
    """
    clash = explicit.join(staff.select("emp_id"), "emp_id", "left_semi").limit(1).count()
    if clash:
        raise ValueError("explicit emp_id already exists")
    mark = IdentityMark(spark, mark_folder)
    top_explicit = explicit.agg(F.max("emp_id").alias("m")).first().m
    start = max(mark.current(staff, "emp_id"), top_explicit if top_explicit is not None else -(2**62))
    numbered, _ = assign_identity(generated, order, mark, "emp_id", start)
    return explicit.select(F.lit("explicit").alias("source"), "emp_id").unionByName(
        numbered.select(F.col("change_id").cast("string").alias("source"), "emp_id")
    )


class SharedSequence:
    """One counter feeding several tables; each batch reserves a block of values."""

    def __init__(self, spark: SparkSession, folder: str, start: int = 1, step: int = 1):
        self.spark, self.folder, self.start, self.step = spark, folder.rstrip("/"), start, step

    def next_value(self) -> int:
        names = [n for n in storage.list_names(self.spark, self.folder) if n.endswith(".json")]
        if not names:
            return self.start
        return int(storage.read_json(self.spark, f"{self.folder}/{names[-1]}")["next_value"])

    def number(self, rows: DataFrame, order: Sequence[str], out_col: str) -> DataFrame:
        """Number ``rows`` from the sequence's next value and store the value after them."""
        first = self.next_value()
        numbered = cut(dense_number(rows, list(order), out_col, start=first, step=self.step))
        used = numbered.count()
        n = len(storage.list_names(self.spark, self.folder))
        storage.write_json(self.spark, f"{self.folder}/{n:08d}.json",
                           {"next_value": first + used * self.step})
        return numbered
