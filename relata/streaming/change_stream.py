"""Structured Streaming jobs over the employee change feed.

The feed is read as a file stream (new Parquet files are new arrivals) and
every micro-batch is handed to ``StaffFeedJob.commit`` in arrival order
(batch_id, then changed_at, then change_id). The commit is idempotent on the
micro-batch id: a batch replayed after a restart finds its commit marker and
writes nothing, and a row delivered again in a later batch is dropped against
the accepted log. Progress is checkpointed by the stream itself; per-employee
state is the current staff table version, updated only for the employees a
batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relata.plans.common import departments, staff
from relata.plans.integrity import change_rule_violations
from relata.plans.staff_feed import ARRIVAL_ORDER, StaffFeedJob
from relata.sources import storage
from relata.sources.tables import SCHEMAS, table_path
from relata.sources.workdir import new_work_path


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The change feed files under ``path`` as a stream, with the declared schema.

    ``path`` is a folder that receives new files, or a single file; a file is
    watched through a glob that matches only that name.
    """
    if storage.is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS["employee_changes"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_staff_stream(
    spark: SparkSession,
    snapshot: DataFrame,
    feed: DataFrame,
    root: str,
    keep_audit: bool = False,
    screen=None,
    keep_summary: bool = False,
) -> StaffFeedJob:
    """Apply every available feed file to the staff store at ``root``, then stop.

    Calling it again with the same ``root`` resumes from the stream checkpoint.
    """
    job = StaffFeedJob(spark, f"{root}/store", ARRIVAL_ORDER, keep_audit=keep_audit, screen=screen,
                       keep_rejects=False, keep_summary=keep_summary)
    job.initialise(snapshot)

    def apply_batch(batch: DataFrame, epoch: int) -> None:
        job.commit(batch, epoch=epoch)

    query = (
        feed.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return job


def quarantine_screen(depts: DataFrame):
    """Split feed rows into rule violations and the rows that break no rule."""

    def screen(rows: DataFrame):
        violations = change_rule_violations(rows, depts)
        failing = violations.select("change_id").distinct()
        return violations, rows.join(failing, "change_id", "left_anti")

    return screen


def _stream(spark: SparkSession, sf_dir: str, **kwargs) -> StaffFeedJob:
    feed = feed_stream(spark, table_path(sf_dir, "employee_changes"))
    return run_staff_stream(spark, staff(spark, sf_dir), feed, new_work_path(spark, "staff_stream"), **kwargs)


def stream_apply_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The staff table kept current by merging each arriving change batch."""
    return _stream(spark, sf_dir).staff()


def stream_audit_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit rows appended as change batches arrive, numbered in arrival order."""
    return _stream(spark, sf_dir, keep_audit=True).audit()


def stream_change_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule violations of arriving changes, routed to a quarantine table."""
    job = _stream(spark, sf_dir, screen=quarantine_screen(departments(spark, sf_dir)))
    out = job.quarantine()
    if out is None:
        return spark.createDataFrame([], "change_id bigint, emp_id bigint, rule_name string")
    return out.select("change_id", "emp_id", "rule_name")
