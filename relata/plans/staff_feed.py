"""Applying the employee change feed to the staff table.

``fold_staff_feed`` binds the generic ``fold_changes`` to the employees
schema. ``StaffFeedJob`` applies the feed incrementally, commit by commit, to a
versioned store:

* every commit writes new folders (accepted feed rows, the new images of the
  employees it touched, rejected rows, department summary) and then one commit
  marker; a version is visible only through its marker, so a stop between the
  writes leaves no trace;
* the staff table is stored merge-on-read: a base plus one delta per commit
  holding only the touched employees' new images and deletion markers. The
  current table is the latest image per employee; every few commits the
  deltas are folded into a new base. A commit therefore writes in proportion
  to its batch, never the whole table;
* a batch already committed is skipped, and a feed row whose change_id is in
  the accepted log is dropped, so applying a batch again changes nothing;
* ``run`` resumes after the last committed batch.

Two orders are supported. In arrival order (streams) new rows always come
after the rows already applied, so a commit folds the new rows onto the
current rows of the employees they touch. In event-time order (changed_at,
then change_id) a late row may belong before rows already applied: every
stored image keeps the position of the employee's last change, employees whose
new rows all come later continue from their current image, and only those with
a late row are re-folded from the base snapshot over their whole history.
Either way only the touched employees are recomputed.

The department summary is maintained from each commit's old and new row
images (signed deltas) without rescanning the staff table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType
from pyspark.sql import functions as F

from relata.functions import is_active
from relata.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    estimated_bytes,
    final_state,
    fold_changes,
    hottest_key_rows,
    rejected_events,
)
from relata.operators.keys import dense_number
from relata.sources import storage
from relata.sources.tables import SCHEMAS
from relata.sources.workdir import cut, work_dir

EMPLOYEE_COLUMNS = [c.split()[0] for c in SCHEMAS["employees"].split(", ")]
FEED_COLUMNS = ["first_name", "last_name", "email", "salary", "status", "dept_id", "manager_id", "age"]
EVENT_TIME_ORDER = ["changed_at", "change_id"]
ARRIVAL_ORDER = ["batch_id", "changed_at", "change_id"]

def insert_defaults() -> dict:
    """What an inserted employee gets for the columns the feed does not carry."""
    return {
        "phone": F.lit(None).cast("string"),
        "job_title": F.lit(None).cast("string"),
        "country_id": F.lit(None).cast("int"),
        "hire_date": F.to_date(F.col("changed_at")),
        "created_at": F.col("changed_at"),
    }

# Position of an employee's last change in event-time order, kept with its image.
POSITION_TYPE = "struct<changed_at:timestamp_ntz,change_id:bigint>"

AUDIT_COLUMNS = [
    "audit_id", "change_id", "action", "emp_id", "old_salary", "new_salary", "old_status",
    "new_status", "changed_at", "changed_by",
]


# Above this many changes for one employee, the fold splits each employee's
# feed into chunks (days, or arrival batches) so no task holds a whole hot key.
HOT_KEY_ROWS = 2_000_000
# A lower bound on the stored bytes of one feed row (key, op, times, ids).
MIN_ROW_BYTES = 8


def fold_staff_feed(
    snapshot: DataFrame, feed: DataFrame, order: Sequence[str], hot_key_rows: int | None = None
) -> DataFrame:
    """Annotate snapshot and feed rows with the effect of the feed (see ``fold_changes``).

    One aggregate measures the busiest employee first; only a feed where one
    employee has more than ``hot_key_rows`` changes pays for the chunked fold.
    """
    limit = HOT_KEY_ROWS if hot_key_rows is None else hot_key_rows
    chunk = None
    # A feed whose estimated size is below the limit times a minimal row size
    # cannot hold that many rows for one employee; it is not measured.
    small = estimated_bytes(feed) < limit * MIN_ROW_BYTES
    if not small and hottest_key_rows(feed, "emp_id") > limit:
        chunk = F.col("batch_id") if order[0] == "batch_id" else F.datediff(
            F.to_date(F.col("changed_at")), F.lit("1970-01-01")
        )
    return fold_changes(snapshot, feed, "emp_id", FEED_COLUMNS, insert_defaults(), order, chunk)


def staff_after(folded: DataFrame, order: Sequence[str]) -> DataFrame:
    return final_state(folded, "emp_id", order, EMPLOYEE_COLUMNS)


def audit_events(folded: DataFrame) -> DataFrame:
    """The audit rows of applied feed rows, before numbering.

    INSERT and DELETE always log; an UPDATE logs only when salary differs or
    status differs ignoring case and trailing spaces, a comparison with NULL
    not being a difference.
    """
    op = F.col("op")
    old_sal, new_sal = F.col("_feed_before.salary"), F.col("_feed_new.salary")
    old_st, new_st = F.col("_feed_before.status"), F.col("_feed_new.status")
    changed = (old_sal != new_sal) | (F.lower(F.rtrim(old_st)) != F.lower(F.rtrim(new_st)))
    logged = F.col("_applied") & (
        (op == INSERT) | (op == DELETE) | ((op == UPDATE) & F.coalesce(changed, F.lit(False)))
    )
    return folded.where(logged).select(
        "change_id",
        op.alias("action"),
        "emp_id",
        F.when(op != INSERT, old_sal).alias("old_salary"),
        F.when(op != DELETE, new_sal).alias("new_salary"),
        F.when(op != INSERT, old_st).alias("old_status"),
        F.when(op != DELETE, new_st).alias("new_status"),
        "changed_at",
        "changed_by",
        *[c for c in ("batch_id",) if c in folded.columns],
    )


def number_audit(events: DataFrame, order: Sequence[str], start: int = 1) -> DataFrame:
    numbered = dense_number(events, list(order), "audit_id", start=start)
    return numbered.select(*AUDIT_COLUMNS)


def summary_of(staff_rows: DataFrame, sign: int = 1) -> DataFrame:
    """Per dept_id: headcount, salary sum, non-NULL salary count and active count.

    With ``sign=-1`` the rows are subtracted, which is how a removed old image
    enters a maintained summary.
    """
    s = F.lit(sign)
    return staff_rows.groupBy("dept_id").agg(
        (F.count(F.lit(1)) * s).alias("headcount"),
        (F.coalesce(F.sum("salary"), F.lit(0).cast("decimal(20,2)")) * s).cast("decimal(20,2)").alias("_sal_sum"),
        (F.count("salary") * s).alias("_sal_n"),
        (F.count_if(is_active("status")) * s).alias("active_cnt"),
    )


def merge_summary(*parts: DataFrame) -> DataFrame:
    """Add summaries and signed deltas; groups whose headcount reaches 0 disappear."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    merged = union.groupBy("dept_id").agg(
        F.sum("headcount").alias("headcount"),
        F.sum("_sal_sum").cast("decimal(20,2)").alias("_sal_sum"),
        F.sum("_sal_n").alias("_sal_n"),
        F.sum("active_cnt").alias("active_cnt"),
    )
    return merged.where(F.col("headcount") > 0)


def summary_view(summary: DataFrame, *keys: str) -> DataFrame:
    """The published summary, after any further ``keys``: the salary total is NULL when no salary is known."""
    return summary.select(
        *keys,
        "dept_id",
        F.col("headcount").cast("long").alias("headcount"),
        F.when(F.col("_sal_n") > 0, F.col("_sal_sum")).cast("decimal(20,2)").alias("total_sal"),
        F.col("active_cnt").cast("long").alias("active_cnt"),
    )


class StaffFeedJob:
    """Versioned, resumable application of the change feed (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str, order: Sequence[str] = EVENT_TIME_ORDER,
                 keep_audit: bool = False, screen=None, keep_rejects: bool = True,
                 keep_summary: bool = True, compact_every: int = 8):
        self.spark = spark
        work_dir(spark)  # folded feeds are checkpointed to the shared folder
        self.root = root.rstrip("/")
        self.order = list(order)
        self.arrival = self.order[0] == "batch_id"
        self.keep_audit = keep_audit
        # The rejected rows and the department summary are kept per version
        # unless a job has no use for them; the choice holds for the store's life.
        self.keep_rejects = keep_rejects
        self.keep_summary = keep_summary
        # Deltas are folded into a new base after this many commits.
        self.compact_every = compact_every
        # screen(rows) -> (violations, clean rows): failing rows go to a
        # quarantine table and only clean rows are applied. The accepted log
        # keeps screened rows for de-duplication, so a screen needs arrival
        # order, where the log is never re-read as history.
        if screen is not None and not self.arrival:
            raise ValueError("a screen needs arrival order")
        self.screen = screen

    # -- store layout -------------------------------------------------------
    def _path(self, kind: str, version: int) -> str:
        return f"{self.root}/{kind}/v{version:08d}-{uuid.uuid4().hex[:8]}"

    def _marker(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def state(self) -> dict | None:
        """The latest committed state, or None before initialisation."""
        names = [n for n in storage.list_names(self.spark, f"{self.root}/_commits") if n.endswith(".json")]
        if not names:
            return None
        return storage.read_json(self.spark, f"{self.root}/_commits/{names[-1]}")

    def _read(self, path: str | None, schema) -> DataFrame:
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    # -- lifecycle ----------------------------------------------------------
    def initialise(self, snapshot: DataFrame) -> dict:
        """Store the base snapshot and its summary as version 0 (once)."""
        current = self.state()
        if current is not None:
            return current
        base = self._path("staff", 0)
        snapshot.select(*EMPLOYEE_COLUMNS, F.lit(None).cast(POSITION_TYPE).alias("_last")).write.parquet(base)
        summary = None
        if self.keep_summary:
            summary = self._path("summary", 0)
            summary_of(self.spark.read.parquet(base)).write.parquet(summary)
        state = {
            "version": 0, "last_batch": None, "epoch": None, "base": base, "staff": base, "deltas": [],
            "summary": summary, "rejects": None, "logs": [], "audit": [], "audit_count": 0,
            "quarantine": [],
        }
        storage.write_json(self.spark, self._marker(0), state)
        return state

    def run(self, feed: DataFrame, batches_per_commit: int = 100) -> dict:
        """Apply every feed batch after the last committed one, in groups."""
        state = self.state()
        assert state is not None, "initialise the job first"
        pending = feed.select("batch_id").distinct()
        if state["last_batch"] is not None:
            pending = pending.where(F.col("batch_id") > state["last_batch"])
        # The batch numbers only (one small row per batch) drive the loop.
        batch_ids = [r.batch_id for r in pending.orderBy("batch_id").collect()]
        for i in range(0, len(batch_ids), batches_per_commit):
            group = batch_ids[i:i + batches_per_commit]
            rows = feed.where(F.col("batch_id").between(group[0], group[-1]))
            state = self.commit(rows, last_batch=group[-1])
        return state

    def commit(self, rows: DataFrame, last_batch: int | None = None, epoch: int | None = None) -> dict:
        """Apply one group of feed rows and commit a new version.

        ``epoch`` identifies a streaming micro-batch: one already committed is
        skipped, which makes a replay after a restart a no-op.
        """
        spark = self.spark
        state = self.state()
        assert state is not None, "initialise the job first"
        if epoch is not None and state.get("epoch") is not None and epoch <= state["epoch"]:
            return state
        version = state["version"] + 1
        staff_schema = spark.read.parquet(state["base"]).schema
        feed_schema = rows.schema

        # An empty log is an empty relation of the batch itself, so Catalyst
        # knows its size (a DataFrame built from an empty list has no statistics).
        log = self._read_many(state["logs"], feed_schema) if state["logs"] else rows.where(F.lit(False))
        new_rows = rows.dropDuplicates(["change_id"]).join(log.select("change_id"), "change_id", "left_anti")
        log_path = self._path("log", version)
        new_rows.write.parquet(log_path)
        new_rows = spark.read.schema(feed_schema).parquet(log_path)
        quarantine_paths = list(state.get("quarantine", []))
        if self.screen is not None:
            violations, new_rows = self.screen(new_rows)
            quarantine_path = self._path("quarantine", version)
            violations.write.parquet(quarantine_path)
            quarantine_paths.append(quarantine_path)
        touched = new_rows.select("emp_id").distinct()

        # The touched employees' current images are read several times below;
        # materialise them once.
        current = cut(self._latest(state, staff_schema, touched))
        refolded = touched
        if self.arrival:
            folded = fold_staff_feed(current, new_rows, self.order)
        else:
            # Employees whose new rows all come after their last applied change
            # continue from their current image; only those with a late row are
            # re-folded from the base over their whole history.
            first_new = new_rows.groupBy("emp_id").agg(
                F.min(F.struct("changed_at", "change_id")).alias("_first")
            )
            in_order = current.select("emp_id", "_last").join(first_new, "emp_id").where(
                F.col("_last").isNull() | (F.col("_first") > F.col("_last"))
            ).select("emp_id")
            refolded = touched.join(in_order, "emp_id", "left_anti")
            onward = fold_staff_feed(
                current.join(in_order, "emp_id", "left_semi"),
                new_rows.join(in_order, "emp_id", "left_semi"),
                self.order,
            )
            base = self._read(state["base"], staff_schema).join(refolded, "emp_id", "left_semi")
            history = log.unionByName(new_rows).join(refolded, "emp_id", "left_semi")
            folded = onward.unionByName(fold_staff_feed(base, history, self.order))
        folded = cut(folded)
        positions = folded.where(F.col("op") != "SNAPSHOT").groupBy("emp_id").agg(
            F.max(F.struct("changed_at", "change_id")).cast(POSITION_TYPE).alias("_last")
        )
        after = staff_after(folded, self.order)

        # The delta: new images of the touched employees, and a marker for each
        # touched employee that no longer exists.
        gone = touched.join(after.select("emp_id"), "emp_id", "left_anti").join(positions, "emp_id", "left").select(
            "emp_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in staff_schema.fields
                        if f.name not in ("emp_id", "_last")],
            "_last",
            F.lit(False).alias("_present"),
        )
        delta_path = self._path("delta", version)
        after.join(positions, "emp_id", "left").withColumn("_present", F.lit(True)).unionByName(gone).write.parquet(
            delta_path
        )
        deltas = state.get("deltas", []) + [[delta_path, version]]
        staff_path = state["staff"]
        if len(deltas) >= self.compact_every:
            staff_path = self._path("staff", version)
            self._latest({**state, "deltas": deltas}, staff_schema).write.parquet(staff_path)
            deltas = []

        rejects_path = state["rejects"]
        if self.keep_rejects:
            rejects = rejected_events(folded).select("*", "_feed_new.*").select(
                *feed_schema.fieldNames(), "reason", F.lit(version).alias("version")
            )
            previous_rejects = self._read_rejects(state["rejects"], rejects.schema)
            if not self.arrival:
                previous_rejects = previous_rejects.join(refolded, "emp_id", "left_anti")
            rejects_path = self._path("rejects", version)
            previous_rejects.unionByName(rejects).write.parquet(rejects_path)

        summary_path = state["summary"]
        if self.keep_summary:
            old_images = current
            summary = merge_summary(
                spark.read.parquet(state["summary"]),
                summary_of(old_images, -1),
                summary_of(after, 1),
            )
            summary_path = self._path("summary", version)
            summary.write.parquet(summary_path)

        audit_paths = list(state["audit"])
        audit_count = state["audit_count"]
        if self.keep_audit:
            events = audit_events(folded.where(F.col("op") != "SNAPSHOT"))
            audit_path = self._path("audit", version)
            number_audit(events, self.order, start=audit_count + 1).write.parquet(audit_path)
            audit_count += spark.read.parquet(audit_path).count()
            audit_paths.append(audit_path)

        new_state = dict(state)
        new_state.update(
            version=version, staff=staff_path, deltas=deltas, summary=summary_path, rejects=rejects_path,
            logs=state["logs"] + [log_path], audit=audit_paths, audit_count=audit_count,
            quarantine=quarantine_paths,
            last_batch=last_batch if last_batch is not None else state["last_batch"],
            epoch=epoch if epoch is not None else state.get("epoch"),
        )
        storage.write_json(spark, self._marker(version), new_state)
        return new_state

    def _latest(self, state: dict, schema, keys: DataFrame | None = None) -> DataFrame:
        """The staff rows of a version: the latest image per employee over base and deltas.

        With ``keys`` only those employees are read back (a semi join applied
        to every part before the latest image is picked).
        """
        base = self.spark.read.schema(schema).parquet(state["staff"])
        parts = base.withColumns({"_present": F.lit(True), "_version": F.lit(-1)})
        delta_schema = StructType(schema.fields + [StructField("_present", BooleanType())])
        for path, version in state.get("deltas", []):
            delta = self.spark.read.schema(delta_schema).parquet(path)
            parts = parts.unionByName(delta.withColumn("_version", F.lit(version)))
        if keys is not None:
            parts = parts.join(keys, "emp_id", "left_semi")
        if not state.get("deltas"):
            return parts.select(*schema.fieldNames())
        rest = [c for c in schema.fieldNames() if c != "emp_id"]
        latest = parts.groupBy("emp_id").agg(
            F.max_by(F.struct(*rest, "_present"), F.col("_version")).alias("_img")
        )
        return latest.where("_img._present").select("emp_id", *[F.col(f"_img.{c}") for c in rest]).select(
            *schema.fieldNames()
        )

    def _read_many(self, paths: list[str], schema) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _read_rejects(self, path: str | None, schema) -> DataFrame:
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    # -- results ------------------------------------------------------------
    def staff(self) -> DataFrame:
        state = self.state()
        schema = self.spark.read.parquet(state["base"]).schema
        return self._latest(state, schema).select(*EMPLOYEE_COLUMNS)

    def summary(self) -> DataFrame:
        return summary_view(self.spark.read.parquet(self.state()["summary"]))

    def rejects(self) -> DataFrame:
        path = self.state()["rejects"]
        return self.spark.read.parquet(path) if path else None

    def quarantine(self) -> DataFrame | None:
        paths = self.state().get("quarantine", [])
        return self.spark.read.parquet(*paths) if paths else None

    def audit(self) -> DataFrame:
        paths = self.state()["audit"]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)
