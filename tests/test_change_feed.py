"""The change feed: one-pass fold, the versioned job, audit, archive and the maintained summary."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from feed_replay import replay
from helpers import write_table
from relata.plans import changes
from relata.plans.staff_feed import (
    ARRIVAL_ORDER,
    EMPLOYEE_COLUMNS,
    EVENT_TIME_ORDER,
    StaffFeedJob,
    audit_events,
    fold_staff_feed,
    number_audit,
    staff_after,
)
from relata.sources.tables import SCHEMAS


def ts(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def emp(emp_id, salary, status="active", dept_id=1):
    # Made-up staff rows for the test.
    return {"emp_id": emp_id, "first_name": f"F{emp_id}", "last_name": f"L{emp_id}", "email": f"e{emp_id}@x",
            "phone": "0700", "job_title": "Clerk", "salary": None if salary is None else Decimal(salary),
            "age": 30, "status": status, "dept_id": dept_id, "country_id": 1, "manager_id": None,
            "hire_date": dt.date(2020, 1, 1), "created_at": dt.datetime(2020, 1, 1)}


def chg(change_id, batch, op, emp_id, at, salary=None, status="active", dept_id=1):
    # Made-up feed rows for the test.
    return {"change_id": change_id, "batch_id": batch, "op": op, "emp_id": emp_id, "first_name": f"N{change_id}",
            "last_name": "L", "email": None, "salary": None if salary is None else Decimal(salary),
            "status": status, "dept_id": dept_id, "manager_id": None, "age": 40, "changed_at": at,
            "changed_by": "tester"}


SNAPSHOT = [emp(1, "100.00"), emp(2, "200.00", "Active "), emp(3, None, None, None), emp(4, "400.00", dept_id=2)]
FEED = [
    chg(10, 1, "UPDATE", 1, ts(6), "150.00"),
    chg(11, 1, "INSERT", 1, ts(6, 1), "1.00"),              # insert of an existing id: rejected
    chg(12, 1, "DELETE", 9, ts(6, 2)),                      # delete of a missing id: rejected
    chg(13, 2, "DELETE", 2, ts(7)),
    chg(14, 2, "INSERT", 2, ts(8), "210.00", "pending"),    # re-insert after the delete
    chg(15, 2, "UPDATE", 2, ts(8), "210.00", "PENDING"),    # same instant: change_id decides; no audit
    chg(16, 3, "UPDATE", 3, ts(9), None, "inactive", None), # NULL salary and department stay NULL
    chg(17, 3, "UPDATE", 5, ts(9), "1.00"),                 # update of a missing id: rejected
    chg(18, 3, "INSERT", 5, ts(10), "500.00", dept_id=3),
    chg(18, 3, "INSERT", 5, ts(10), "500.00", dept_id=3),   # delivered twice
    chg(19, 4, "UPDATE", 4, ts(7, 5), "450.00"),            # arrives late (batch 4, earlier time)
    chg(20, 4, "DELETE", 4, ts(11)),
]


@pytest.fixture()
def tables(spark, tmp_base):
    write_table(spark, tmp_base, "employees", SNAPSHOT, SCHEMAS["employees"])
    write_table(spark, tmp_base, "employee_changes", FEED, SCHEMAS["employee_changes"])
    return tmp_base


def _rows(df):
    return {r["emp_id"]: r.asDict() for r in df.collect()}


def test_fold_matches_replay(spark, tables):
    state, audit, rejected, archive = replay(SNAPSHOT, FEED)
    got = _rows(changes.final_staff(spark, tables))
    assert got == state
    trail = changes.employee_audit_trail(spark, tables).orderBy("audit_id").collect()
    assert [r.audit_id for r in trail] == list(range(1, len(audit) + 1))
    assert [(r.change_id, r.action, r.emp_id, r.old_salary, r.new_salary, r.old_status, r.new_status)
            for r in trail] == audit
    arch = changes.archive_deleted_employees(spark, tables).collect()
    assert sorted((r.change_id, r.emp_id) for r in arch) == sorted(archive)
    assert {r.change_id: r.salary for r in arch}[20] == Decimal("450.00")


def test_arrival_order_differs_only_by_late_rows(spark, tables):
    feed = spark.read.parquet(os.path.join(tables, "employee_changes.parquet")).dropDuplicates(["change_id"])
    snap = spark.read.parquet(os.path.join(tables, "employees.parquet"))
    folded = fold_staff_feed(snap, feed, ARRIVAL_ORDER)
    state, _, _, _ = replay(SNAPSHOT, FEED, order=("batch_id", "changed_at", "change_id"))
    assert _rows(staff_after(folded, ARRIVAL_ORDER)) == state


@pytest.mark.parametrize("per_commit", [1, 2, 10])
def test_job_commit_groups_give_the_one_pass_result(spark, tables, tmp_base, per_commit):
    job = StaffFeedJob(spark, os.path.join(tmp_base, f"store{per_commit}"), EVENT_TIME_ORDER)
    job.initialise(spark.read.parquet(os.path.join(tables, "employees.parquet")))
    job.run(spark.read.parquet(os.path.join(tables, "employee_changes.parquet")), per_commit)
    state, _, rejected, _ = replay(SNAPSHOT, FEED)
    assert _rows(job.staff()) == state
    assert sorted(r.change_id for r in job.rejects().collect()) == sorted(rejected)


def test_job_resumes_and_ignores_replays(spark, tables, tmp_base):
    root = os.path.join(tmp_base, "store")
    feed = spark.read.parquet(os.path.join(tables, "employee_changes.parquet"))
    first = StaffFeedJob(spark, root)
    first.initialise(spark.read.parquet(os.path.join(tables, "employees.parquet")))
    first.run(feed.where("batch_id <= 2"), 1)
    version = first.state()["version"]
    # A new job object on the same store resumes after the last committed batch.
    second = StaffFeedJob(spark, root)
    second.run(feed, 1)
    assert second.state()["version"] == version + 2
    # Applying an already applied batch again changes nothing.
    before = _rows(second.staff())
    second.commit(feed.where("batch_id = 1"))
    assert _rows(second.staff()) == before
    assert before == replay(SNAPSHOT, FEED)[0]


def test_maintained_summary_equals_recomputation(spark, tables, tmp_base):
    job = StaffFeedJob(spark, os.path.join(tmp_base, "store"))
    job.initialise(spark.read.parquet(os.path.join(tables, "employees.parquet")))
    job.run(spark.read.parquet(os.path.join(tables, "employee_changes.parquet")), 1)
    got = {r.dept_id: (r.headcount, r.total_sal, r.active_cnt) for r in job.summary().collect()}
    state = replay(SNAPSHOT, FEED)[0].values()
    want = {}
    for r in state:
        h, s, a = want.get(r["dept_id"], (0, None, 0))
        if r["salary"] is not None:
            s = (s or 0) + r["salary"]
        active = r["status"] is not None and r["status"].rstrip(" ").lower() == "active"
        want[r["dept_id"]] = (h + 1, s, a + int(active))
    assert got == want
    # Department 2 lost its only employee and has no row; the NULL group keeps a NULL total.
    assert 2 not in got and got[None][1] is None


def test_audit_numbering_does_not_depend_on_partitioning(spark, tables):
    feed = spark.read.parquet(os.path.join(tables, "employee_changes.parquet")).dropDuplicates(["change_id"])
    snap = spark.read.parquet(os.path.join(tables, "employees.parquet"))
    events = audit_events(fold_staff_feed(snap, feed, EVENT_TIME_ORDER).where("op != 'SNAPSHOT'"))
    a = [tuple(r) for r in number_audit(events.repartition(1), EVENT_TIME_ORDER).orderBy("audit_id").collect()]
    b = [tuple(r) for r in number_audit(events.repartition(7), EVENT_TIME_ORDER).orderBy("audit_id").collect()]
    assert a == b


def test_changed_employees_null_safe(spark, tables):
    got = {r.emp_id: (r.salary_changed, r.status_changed, r.dept_changed)
           for r in changes.changed_employees_null_safe(spark, tables).collect()}
    # Employee 3: NULL -> NULL is no change; status NULL -> 'inactive' is one.
    assert got[3] == (False, True, False)
    assert got[1] == (True, False, False)
    assert 4 not in got  # deleted at the end


def test_columns_of_the_final_table(spark, tables):
    assert changes.final_staff(spark, tables).columns == EMPLOYEE_COLUMNS


@pytest.mark.parametrize("order", [EVENT_TIME_ORDER, ARRIVAL_ORDER])
def test_chunked_fold_equals_single_window_fold(spark, tables, order):
    feed = spark.read.parquet(os.path.join(tables, "employee_changes.parquet")).dropDuplicates(["change_id"])
    snap = spark.read.parquet(os.path.join(tables, "employees.parquet"))
    cols = ["emp_id", "op", "change_id", "_applied", "_present_before", "_feed_before", "_rest_before"]
    plain = fold_staff_feed(snap, feed, order).select(*cols)
    chunked = fold_staff_feed(snap, feed, order, hot_key_rows=0).select(*cols)
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, chunked.collect()), key=repr)
    assert staff_after(fold_staff_feed(snap, feed, order, hot_key_rows=0), order).count() == len(
        replay(SNAPSHOT, FEED, order=tuple(order))[0])


def test_deltas_fold_into_a_new_base(spark, tables, tmp_base):
    job = StaffFeedJob(spark, os.path.join(tmp_base, "compacting"), EVENT_TIME_ORDER, compact_every=2)
    job.initialise(spark.read.parquet(os.path.join(tables, "employees.parquet")))
    job.run(spark.read.parquet(os.path.join(tables, "employee_changes.parquet")), 1)
    state = job.state()
    assert state["staff"] != state["base"] and len(state["deltas"]) < 2
    assert _rows(job.staff()) == replay(SNAPSHOT, FEED)[0]


def test_log_rows_are_not_pointed_at_a_missing_employee(spark, small_dir):
    with pytest.raises(ValueError, match="default id -5"):
        changes.change_log_set_default(spark, small_dir, default_id=-5)
    assert {r.new_emp_id for r in changes.change_log_set_default(spark, small_dir).collect()} == {0}
