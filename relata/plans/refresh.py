"""The nightly refresh: screen the change feed, apply what is valid, and account for every change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.changes import SNAPSHOT, rejected_events
from relata.plans.common import changes, departments, staff
from relata.plans.integrity import change_rule_violations
from relata.plans.staff_feed import (
    EVENT_TIME_ORDER,
    audit_events,
    fold_staff_feed,
    number_audit,
    staff_after,
    summary_of,
    summary_view,
)
from relata.sources.table_set import TableSet
from relata.sources.workdir import cut, new_work_path


def refresh_staff(tables: TableSet, snapshot: DataFrame, feed: DataFrame, depts: DataFrame) -> DataFrame:
    """Apply the valid changes of ``feed`` to ``snapshot``; returns one row per change with its outcome.

    A change that breaks a rule for new rows is quarantined, and the others apply as if it had
    never come. One action on ``tables`` replaces employees and department_summary and adds to
    employee_audit, change_quarantine and rejected_changes. ``feed`` has each change_id once.
    """
    broken = cut(
        change_rule_violations(feed, depts).groupBy("change_id").agg(F.array_sort(F.collect_set("rule_name")).alias("broken_rules"))
    )
    folded = cut(fold_staff_feed(snapshot, feed.join(broken, "change_id", "left_anti"), EVENT_TIME_ORDER))
    changed = folded.where(F.col("op") != SNAPSHOT)
    quarantined = feed.join(broken, "change_id")

    staff_rows, last = cut(staff_after(folded, EVENT_TIME_ORDER)), tables.counter("audit_id")
    audit = number_audit(audit_events(changed), EVENT_TIME_ORDER, start=last + 1)
    tables.commit(
        replaced={"employees": staff_rows, "department_summary": summary_view(summary_of(staff_rows))},
        added={
            "employee_audit": audit,
            "change_quarantine": quarantined,
            "rejected_changes": rejected_events(changed).select("change_id", "emp_id", "op", "changed_at", "changed_by", "reason"),
        },
        counters={"audit_id": last + audit.count()},
    )
    outcome = F.when(F.col("_applied"), "applied").otherwise("rejected")
    nothing = F.array().cast("array<string>")
    return changed.select("change_id", "emp_id", "op", outcome.alias("outcome"), nothing.alias("broken_rules")).unionByName(
        quarantined.select("change_id", "emp_id", "op", F.lit("quarantined").alias("outcome"), "broken_rules")
    )


def nightly_staff_refresh(spark: SparkSession, base_dir: str, tables: TableSet | None = None) -> DataFrame:
    """Refresh the staff data from the change feed in one run; without ``tables`` new ones begin."""
    tables = tables or TableSet(spark, new_work_path(spark, "staff_refresh"))
    return refresh_staff(tables, staff(spark, base_dir), changes(spark, base_dir), departments(spark, base_dir))
