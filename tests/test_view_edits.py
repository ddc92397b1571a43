"""View edits on stored staff and audit tables: made-up edits, run several times on the same tables."""

import datetime as dt
from decimal import Decimal

import pytest

from relata.functions.stamps import run_stamp
from relata.plans import changes, view_edits
from relata.sources.table_set import TableSet
from relata.sources.tables import SCHEMAS
from test_change_feed import emp

VIEW = "emp_id bigint, first_name string, last_name string, status string, dept_id int, changed_at timestamp_ntz"
AT = dt.datetime(2025, 3, 1, 9, 30)


@pytest.fixture()
def tables(spark, tmp_base):
    rows = [emp(1, "10.00"), emp(2, "20.00", "Active "), emp(3, None, None)]
    return view_edits.staff_tables(spark, tmp_base, spark.createDataFrame(rows, SCHEMAS["employees"]))


def view_rows(spark, *ids):
    return spark.createDataFrame([(k, f"N{k}", "L", "pending", None, AT) for k in ids], VIEW)


def ids(frame):
    return sorted(r.emp_id for r in frame.collect())


def test_edits_reach_both_tables_and_ids_go_on(spark, tables):
    gone = spark.createDataFrame([(2,), (2,), (99,)], "emp_id bigint")
    audit, removed = view_edits.edit_public_view(tables, view_rows(spark, 7, 8), gone, at=AT, user="tester")
    assert [(r.emp_id, r.salary) for r in removed.collect()] == [(2, Decimal("20.00"))]
    assert ids(view_edits.stored_staff(tables)) == [1, 3, 7, 8]
    new = view_edits.stored_staff(tables).where("emp_id = 7").first()
    assert (new.hire_date, new.created_at, new.salary, new.email) == (AT.date(), AT, None, None)
    got = {(r.action, r.emp_id, r.old_salary, r.new_salary, r.old_status, r.new_status) for r in audit.collect()}
    assert got == {("INSERT", 7, None, None, None, "pending"), ("INSERT", 8, None, None, None, "pending"),
                   ("DELETE", 2, Decimal("20.00"), None, "Active ", None)}

    view_edits.edit_public_view(tables, view_rows(spark, 9))  # only appends
    edits = spark.createDataFrame([(1, "A", "B", Decimal("11.00"), "active", "x"), (3, "A", "B", Decimal("5.00"), "off", "x")],
                                  "emp_id bigint, first_name string, last_name string, salary decimal(10,2), status string, dept_name string")
    assert {r.emp_id: r.audit_logged for r in view_edits.edit_employee_view(tables, edits).collect()} == {1: True, 3: False}
    view_edits.edit_public_view(tables, deleted=view_rows(spark, 9, 1))
    assert ids(view_edits.stored_staff(tables)) == [3, 7, 8]

    log = view_edits.stored_audit(tables).orderBy("audit_id").collect()
    assert [r.audit_id for r in log] == list(range(1, 8))
    assert [r.action for r in log[3:]] == ["INSERT", "UPDATE", "DELETE", "DELETE"]
    assert {(r.changed_at, r.changed_by) for r in log[:3]} == {(AT, "tester")}
    assert all(r.changed_by and r.changed_at > AT for r in log[3:]) and log[5].changed_at == log[6].changed_at


def test_a_stopped_edit_changes_nothing(spark, tables, monkeypatch):
    def stop(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr("relata.sources.table_set.storage.write_json", stop)
        with pytest.raises(OSError):
            view_edits.edit_public_view(tables, view_rows(spark, 7), view_rows(spark, 1))
    assert ids(view_edits.stored_staff(tables)) == [1, 2, 3] and view_edits.stored_audit(tables).isEmpty()
    audit, _ = view_edits.edit_public_view(tables, view_rows(spark, 7))
    assert [r.audit_id for r in audit.collect()] == [1]


def test_of_two_actions_from_one_state_the_second_fails(spark, tables, monkeypatch):
    other = TableSet(spark, tables.root)
    before = other._state()
    view_edits.edit_public_view(tables, view_rows(spark, 7))
    monkeypatch.setattr(other, "_state", lambda: before)
    with pytest.raises(Exception, match="exists"):
        other.commit(added={"employees": view_edits.stored_staff(tables)})


def test_audit_trail_and_archive_go_on_in_existing_tables(spark, odd_dir, tmp_base):
    tables = TableSet(spark, tmp_base)
    for run in (1, 2):
        audit = changes.employee_audit_trail(spark, odd_dir, tables)
        archive = changes.archive_deleted_employees(spark, odd_dir, tables)
        stored = view_edits.stored_audit(tables)
        assert stored.count() == run * audit.count()
        assert stored.agg({"audit_id": "max"}).first()[0] == stored.select("audit_id").distinct().count() == stored.count()
        assert tables.read("employee_archive", archive.schema).count() == run * archive.count() > 0


def test_stamp_is_fixed_and_never_null(spark):
    stamped = spark.range(3).withColumns(run_stamp(spark))
    first, again = stamped.collect(), stamped.collect()
    assert first == again and len({r.changed_at for r in first}) == 1 and first[0].changed_by
