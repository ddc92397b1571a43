"""The change-feed stream: files arriving over several runs, a restart and a replayed batch."""

import os

from feed_replay import replay
from helpers import as_bag, write_table
from relata.plans.staff_feed import EMPLOYEE_COLUMNS, summary_of, summary_view
from relata.sources.tables import SCHEMAS
from relata.streaming import dept_summary
from relata.streaming.change_stream import feed_stream, run_staff_stream, stream_apply_changes
from test_change_feed import FEED, SNAPSHOT, chg, emp, ts
from test_history import summary


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMAS["employee_changes"]).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_survives_restart_and_replay(spark, tmp_base):
    landing = os.path.join(tmp_base, "landing")
    root = os.path.join(tmp_base, "stream")
    snap = spark.createDataFrame(SNAPSHOT, SCHEMAS["employees"])
    _land(spark, landing, [r for r in FEED if r["batch_id"] <= 2], "part1")
    job = run_staff_stream(spark, snap, feed_stream(spark, landing + "/*", 1), root, keep_audit=True)
    first_version = job.state()["version"]
    # More batches arrive; the feed also re-delivers change 18 in a later file.
    _land(spark, landing, [r for r in FEED if r["batch_id"] >= 3], "part2")
    _land(spark, landing, [r for r in FEED if r["change_id"] == 18], "part3")
    job = run_staff_stream(spark, snap, feed_stream(spark, landing + "/*", 1), root, keep_audit=True)
    assert job.state()["version"] > first_version
    state, audit, _, _ = replay(SNAPSHOT, FEED, order=("batch_id", "changed_at", "change_id"))
    got = {r["emp_id"]: r.asDict() for r in job.staff().select(*EMPLOYEE_COLUMNS).collect()}
    assert got == state
    trail = job.audit().orderBy("audit_id").collect()
    assert [r.change_id for r in trail] == [a[0] for a in audit]
    assert [r.audit_id for r in trail] == list(range(1, len(audit) + 1))
    # Replaying a committed micro-batch writes nothing.
    version = job.state()["version"]
    job.commit(spark.createDataFrame(FEED, SCHEMAS["employee_changes"]), epoch=0)
    assert job.state()["version"] == version


def test_stream_over_a_table_file_equals_batch_arrival_fold(spark, tmp_base):
    write_table(spark, tmp_base, "employee_changes", FEED, SCHEMAS["employee_changes"])
    snap = spark.createDataFrame(SNAPSHOT, SCHEMAS["employees"])
    feed = feed_stream(spark, os.path.join(tmp_base, "employee_changes.parquet"))
    job = run_staff_stream(spark, snap, feed, os.path.join(tmp_base, "s2"))
    state = replay(SNAPSHOT, FEED, order=("batch_id", "changed_at", "change_id"))[0]
    assert {r["emp_id"]: r.asDict() for r in job.staff().collect()} == state


def test_quarantine_stream_equals_batch_rule_check(spark, tmp_base):
    from decimal import Decimal

    from relata.plans.integrity import change_rule_violations
    from relata.streaming.change_stream import quarantine_screen

    landing = os.path.join(tmp_base, "landing_q")
    depts = spark.createDataFrame([(1, "Ops", None, Decimal("1.00"))], SCHEMAS["departments"])
    snap = spark.createDataFrame(SNAPSHOT, SCHEMAS["employees"])
    _land(spark, landing, [r for r in FEED if r["batch_id"] <= 2], "part1")
    _land(spark, landing, [r for r in FEED if r["batch_id"] >= 2], "part2")  # batch 2 delivered twice
    job = run_staff_stream(spark, snap, feed_stream(spark, landing + "/*", 1), os.path.join(tmp_base, "q"),
                           screen=quarantine_screen(depts))
    got = sorted(tuple(r) for r in job.quarantine().select("change_id", "emp_id", "rule_name").collect())
    feed = spark.createDataFrame(FEED, SCHEMAS["employee_changes"]).dropDuplicates(["change_id"])
    want = sorted(tuple(r) for r in change_rule_violations(feed, depts).collect())
    assert got == want and got


def test_summary_stream_goes_on_after_a_restart(spark, tmp_base):
    landing, root = os.path.join(tmp_base, "landing"), os.path.join(tmp_base, "summary")
    snap = spark.createDataFrame(SNAPSHOT, SCHEMAS["employees"])
    _land(spark, landing, [r for r in FEED if r["batch_id"] <= 2], "part1")
    dept_summary.run_summary_stream(spark, snap, feed_stream(spark, landing + "/*", 1), root)
    _land(spark, landing, [r for r in FEED if r["batch_id"] >= 3], "part2")
    _land(spark, landing, [r for r in FEED if r["batch_id"] == 2], "part3")  # delivered again
    tables = dept_summary.run_summary_stream(spark, snap, feed_stream(spark, landing + "/*", 1), root)
    state = replay(SNAPSHOT, FEED, order=("batch_id", "changed_at", "change_id"))[0]
    want = {d: (n, total, active) for d, (n, total, active) in summary(state.values()).items()}
    stored = dept_summary.stored_summary(tables)
    assert {r.dept_id: (r.headcount, r.total_sal, r.active_cnt) for r in stored.collect()} == want
    # A batch that was counted before leaves the summary as it is.
    images = spark.createDataFrame([(1, 1, None, "active")], "sign int, dept_id int, salary decimal(10,2), status string")
    dept_summary.add_to_summary(tables, images, epoch=0)
    assert as_bag(dept_summary.stored_summary(tables).collect()) == as_bag(stored.collect())


def test_summary_stream_equals_the_applied_staff_table(spark, odd_dir):
    got = dept_summary.stream_dept_summary(spark, odd_dir).collect()
    want = summary_view(summary_of(stream_apply_changes(spark, odd_dir))).collect()
    assert as_bag(got) == as_bag(want)


def test_summary_stream_keeps_state_by_block_not_by_employee(spark, tmp_base, monkeypatch):
    monkeypatch.setattr(dept_summary, "BLOCKS", 4)
    landing, root = os.path.join(tmp_base, "landing"), os.path.join(tmp_base, "summary")
    snapshot = [emp(i, "100.00", dept_id=i % 3) for i in range(60)]
    first = [chg(i, 1, "UPDATE", i, ts(1), "150.00", dept_id=7) for i in range(0, 60, 2)]
    leavers = [chg(100 + i, 2, "DELETE", i, ts(2)) for i in range(0, 60, 3)]
    _land(spark, landing, first, "part1")
    snap = spark.createDataFrame(snapshot, SCHEMAS["employees"])
    dept_summary.run_summary_stream(spark, snap, feed_stream(spark, landing + "/*", 1), root)
    _land(spark, landing, leavers, "part2")
    tables = dept_summary.run_summary_stream(spark, snap, feed_stream(spark, landing + "/*", 1), root)
    state = replay(snapshot, first + leavers, order=("batch_id", "changed_at", "change_id"))[0]
    want = {d: (n, total, active) for d, (n, total, active) in summary(state.values()).items()}
    assert {r.dept_id: (r.headcount, r.total_sal, r.active_cnt) for r in dept_summary.stored_summary(tables).collect()} == want
    # Every key of the store costs time, however little it holds.
    kept = spark.read.format("statestore").option("stateVarName", "block").load(f"{root}/_checkpoint")
    assert kept.count() == 4
    assert kept.selectExpr("sum(size(value.images))").first()[0] == len(state)
