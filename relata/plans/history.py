"""The staff table over time: dated periods per employee, and the department summary after every arrival batch.

Both read the snapshot and the change feed once. Periods answer what held at a
moment, in the order in which things happened; summary versions answer what was
known after a batch, when late changes had not arrived yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions import is_active
from relata.operators.changes import DELETE, INSERT, UPDATE
from relata.operators.layout import write_clustered
from relata.plans.common import changes, staff
from relata.plans.staff_feed import EVENT_TIME_ORDER, fold_staff_feed, summary_view
from relata.sources.workdir import cut, new_work_path

#: What a period keeps constant.
TRACKED = ["salary", "status", "dept_id", "manager_id"]


def staff_periods(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """One row for each longest period in which an employee's tracked columns stay the same.

    ``valid_from`` is NULL when the period holds since before the first change and
    ``valid_to`` when it still holds after the last. Of several changes at one
    instant only the state after the last is seen, and absence ends a period.
    """
    folded = fold_staff_feed(snapshot, feed, EVENT_TIME_ORDER)
    states = folded.where("_applied").select(
        "emp_id",
        "changed_at",
        "change_id",
        F.when(F.col("op") != DELETE, F.struct(*[F.col("_feed_new").getField(c) for c in TRACKED])).alias("_state"),
    )
    # The fold leaves the rows partitioned by employee and in this order (the snapshot's row has no time).
    in_order = Window.partitionBy("emp_id").orderBy("changed_at", "change_id")
    following = F.lead(F.struct("changed_at")).over(in_order)
    last_of_instant = states.withColumn("_next", following).where(
        F.col("_next").isNull() | ~F.col("_next.changed_at").eqNullSafe(F.col("changed_at"))
    )
    turns = last_of_instant.withColumn("_before", F.lag("_state").over(in_order)).where(
        ~F.col("_state").eqNullSafe(F.col("_before"))
    )
    periods = turns.withColumn("valid_to", F.lead("changed_at").over(in_order)).where(F.col("_state").isNotNull())
    return periods.select("emp_id", F.col("changed_at").alias("valid_from"), "valid_to", "_state.*")


def staff_as_of(periods: DataFrame, moment: dt.datetime) -> DataFrame:
    """The staff at ``moment``: one row per employee present then, with the tracked columns.

    Changes at the moment itself count. Of a table written by ``staff_history`` only
    files with periods that end later are read.
    """
    at = F.lit(moment).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > at)
    return periods.where(begun & lasting).select("emp_id", *TRACKED)


def staff_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every employee's pay, status, department and manager as dated periods; returns that table.

    The files are sorted by the end of the periods, those that still hold apart.
    """
    path = new_work_path(spark, "staff_history")
    write_clustered(cut(staff_periods(staff(spark, base_dir), changes(spark, base_dir))), path, ["valid_to", "emp_id"])
    return spark.read.parquet(path)


def states_by_batch(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Each employee's state after every batch that brought changes for them, as emp_id, batch_id, state.

    ``state`` (dept_id, salary, status) follows from the feed up to that batch, applied in
    event order; it is NULL when the employee is absent. Rows with a NULL batch hold
    the snapshot. A late change can alter the outcome of earlier ones, so nothing is
    carried from batch to batch but three positions: after the latest DELETE, the first
    INSERT brings the employee back, and the latest UPDATE behind that has the last word.
    """
    at, image = F.struct("changed_at", "change_id"), F.struct("dept_id", "salary", "status")
    op = F.col("op")
    so_far = Window.partitionBy("emp_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    batches = (
        feed.groupBy("emp_id", "batch_id")
        .agg(
            F.max(F.when(op == DELETE, at)).alias("_deleted"),
            F.max(F.when(op == UPDATE, F.struct(at.alias("at"), image.alias("image")))).alias("_updated"),
        )
        .withColumns({c: F.max(c).over(so_far) for c in ("_deleted", "_updated")})
    )
    # The snapshot's rows count as inserted before everything else.
    start = snapshot.select(
        "emp_id", F.lit(None).cast("bigint").alias("_arrived"), image.alias("image"),
        F.struct(F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("bigint").alias("change_id")).alias("at"),
    )
    inserts = feed.where(op == INSERT).select("emp_id", F.col("batch_id").alias("_arrived"), image.alias("image"), at.alias("at"))
    inserts = inserts.unionByName(start).withColumnRenamed("emp_id", "_emp_id")
    hired = (
        batches.join(
            inserts,
            (F.col("emp_id") == F.col("_emp_id"))
            & (F.col("_arrived").isNull() | (F.col("_arrived") <= F.col("batch_id")))
            & (F.col("_deleted").isNull() | (F.col("at") > F.col("_deleted"))),
            "left",
        )
        .groupBy("emp_id", "batch_id")
        .agg(F.min(F.when(F.col("_emp_id").isNotNull(), F.struct("at", "image"))).alias("_hired"), F.max("_updated").alias("_updated"))
    )
    state = F.when(F.col("_updated.at") > F.col("_hired.at"), F.col("_updated.image")).otherwise(F.col("_hired.image"))
    return hired.select("emp_id", "batch_id", F.when(F.col("_hired").isNotNull(), state).alias("state")).unionByName(
        start.select("emp_id", F.col("_arrived").alias("batch_id"), F.col("image").alias("state"))
    )


def summary_versions(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """The department summary after every batch of the feed: batch_id and the columns of ``summary_view``.

    Employees whose state differs from the batch before are taken out of their old
    department's sums and added to the new one's; running totals of these
    differences give every version. A batch that changes nothing repeats the last.
    """
    by_batch = Window.partitionBy("emp_id").orderBy("batch_id")
    moved = (
        states_by_batch(snapshot, feed)
        .withColumn("_before", F.lag("state").over(by_batch))
        .where(~F.col("state").eqNullSafe(F.col("_before")))
        .select(
            "batch_id",
            F.explode(
                F.array(
                    F.struct(F.lit(1).alias("sign"), "state"),
                    F.struct(F.lit(-1).alias("sign"), F.col("_before").alias("state")),
                )
            ).alias("_part"),
        )
        .where("_part.state is not null")
        .select("batch_id", "_part.sign", "_part.state.*")
    )
    sign = F.col("sign")
    differences = moved.groupBy("dept_id", "batch_id").agg(
        F.sum(sign).alias("headcount"),
        F.sum(sign * F.coalesce("salary", F.lit(0))).cast("decimal(20,2)").alias("_sal_sum"),
        F.sum(F.when(F.col("salary").isNotNull(), sign).otherwise(0)).alias("_sal_n"),
        F.sum(F.when(is_active("status"), sign).otherwise(0)).alias("active_cnt"),
    )
    in_order = Window.partitionBy("dept_id").orderBy("batch_id")
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = differences.select(
        "dept_id",
        *[F.sum(c).over(running).alias(c) for c in ("headcount", "_sal_sum", "_sal_n", "active_cnt")],
        F.col("batch_id").alias("_from"),
        F.lead("batch_id").over(in_order).alias("_to"),
    )
    # A total holds until the department's next difference; one row lists all batches.
    known = feed.agg(F.array_sort(F.collect_set("batch_id")).alias("_batches"))
    holds = F.filter(
        "_batches",
        lambda b: (F.col("_from").isNull() | (b >= F.col("_from"))) & (F.col("_to").isNull() | (b < F.col("_to"))),
    )
    versions = totals.where("headcount > 0").crossJoin(F.broadcast(known)).withColumn("batch_id", F.explode(holds))
    return summary_view(versions, "batch_id")


def department_headcount_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount per department after each arrival batch; every batch's whole summary is stored in a folder of its own."""
    versions = summary_versions(staff(spark, base_dir), changes(spark, base_dir))
    path = new_work_path(spark, "dept_summary_versions")
    versions.repartition("batch_id").write.partitionBy("batch_id").parquet(path)
    return spark.read.schema(versions.schema).parquet(path).select("batch_id", "dept_id", "headcount")


def staff_movements(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Per month and department: opening headcount, hires, transfers, leavers and closing headcount.

    Months run from the first to the last change of the feed. Changes that were rejected
    count nowhere; a NULL department is one of its own. A department has a row when it
    has staff at the month's start or any movement in it.
    """
    op, old, new = F.col("op"), F.col("_feed_before.dept_id"), F.col("_feed_new.dept_id")
    folded = fold_staff_feed(snapshot, feed, EVENT_TIME_ORDER).where("_applied")
    moved = (op == UPDATE) & ~old.eqNullSafe(new)

    def part(kind: str, dept_id):
        return F.struct(F.lit(kind).alias("kind"), dept_id.alias("dept_id"))

    # The snapshot's rows have no time: they are the staff before the first month.
    movements = folded.select(
        F.trunc("changed_at", "month").alias("month"),
        F.explode(
            F.when(moved, F.array(part("transfers_out", old), part("transfers_in", new)))
            .when(op == DELETE, F.array(part("leavers", old)))
            .when(op == INSERT, F.array(part("hires", new)))
            .when(op != UPDATE, F.array(part("start", new)))
        ).alias("_m"),
    )
    kinds = ["hires", "transfers_in", "leavers", "transfers_out"]
    counts = movements.groupBy("_m.dept_id", "month").agg(*[F.count_if(F.col("_m.kind") == k).alias(k) for k in ["start", *kinds]])
    counts = cut(counts)  # one row per department and month, read twice below

    months = feed.agg(F.min("changed_at").alias("first"), F.max("changed_at").alias("last"))
    months = months.select(F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    calendar = counts.select("dept_id").distinct().crossJoin(F.broadcast(months))
    nothing = [F.lit(0).cast("bigint").alias(k) for k in ["start", *kinds]]
    every_month = counts.unionByName(calendar.select("dept_id", "month", *nothing)).groupBy("dept_id", "month").agg(
        *[F.sum(k).alias(k) for k in ["start", *kinds]]
    )
    so_far = Window.partitionBy("dept_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("hires") + F.col("transfers_in") - F.col("leavers") - F.col("transfers_out")
    closing = F.sum(F.col("start") + change).over(so_far)
    return (
        every_month.withColumn("closing", closing)
        .where("month is not null")
        .withColumn("opening", F.col("closing") - change)
        .where("opening + hires + transfers_in + leavers + transfers_out > 0")
        .select("month", "dept_id", "opening", *kinds, "closing")
    )


def staff_movement_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly turnover of every department, from the snapshot and the change feed."""
    return staff_movements(staff(spark, base_dir), changes(spark, base_dir))
