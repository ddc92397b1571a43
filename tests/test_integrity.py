"""Rules find the planted violations and nothing else."""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import write_table
from relata.plans import integrity
from relata.sources.tables import SCHEMAS


def person(emp_id, **kw):
    # Made-up staff rows for the test, some deliberately broken.
    row = {"emp_id": emp_id, "first_name": "Ann", "last_name": "Lee", "email": f"a{emp_id}@x", "phone": None,
           "job_title": "T", "salary": Decimal("100.00"), "age": 30, "status": "active", "dept_id": 1,
           "country_id": 1, "manager_id": None, "hire_date": dt.date(2020, 1, 1),
           "created_at": dt.datetime(2020, 1, 1)}
    row.update(kw)
    return row


@pytest.fixture()
def base(spark, tmp_base):
    emps = [person(1), person(2, email="A1@X "), person(3, salary=Decimal("0.00"), age=16),
            person(4, status=" active", dept_id=99, manager_id=42), person(5, email=None, salary=None),
            person(6, first_name="x" * 51), person(1)]
    write_table(spark, tmp_base, "employees", emps, SCHEMAS["employees"])
    write_table(spark, tmp_base, "departments", [(1, "Ops", None, Decimal("5.00"))], SCHEMAS["departments"])
    write_table(spark, tmp_base, "countries", [(1, "GB", "Britain")], SCHEMAS["countries"])
    return tmp_base


def test_staff_rules(spark, base):
    got = {r.emp_id: r.broken_rules for r in integrity.load_employees_validated(spark, base).collect()}
    assert got == {
        1: ["uq_email"], 2: ["uq_email"], 3: ["ck_age", "ck_salary"],
        4: ["ck_status", "fk_dept", "fk_manager"], 5: ["nn_email", "nn_salary"], 6: ["len_first_name"],
    }


def test_strict_mode_rejects_the_batch(spark, base):
    out = integrity.load_employees_validated(spark, base, strict=True)
    assert out.where("accepted").count() == 0


def test_strict_mode_accepts_no_sound_row_either(spark, small_dir):
    assert integrity.load_employees_validated(spark, small_dir).where("accepted").count() > 0
    assert integrity.load_employees_validated(spark, small_dir, strict=True).where("accepted").count() == 0


def test_changes_checked_on_new_rows_only(spark, tmp_base, base):
    feed = [{"change_id": 1, "batch_id": 1, "op": "UPDATE", "emp_id": 1, "first_name": None, "last_name": "L",
             "email": "e", "salary": Decimal("250000.00"), "status": "ACTIVE", "dept_id": 1, "manager_id": None,
             "age": 30, "changed_at": dt.datetime(2025, 1, 6), "changed_by": None},
            {"change_id": 2, "batch_id": 1, "op": "DELETE", "emp_id": 3, "first_name": None, "last_name": None,
             "email": None, "salary": None, "status": None, "dept_id": None, "manager_id": None, "age": None,
             "changed_at": dt.datetime(2025, 1, 6), "changed_by": None}]
    write_table(spark, tmp_base, "employee_changes", feed, SCHEMAS["employee_changes"])
    got = sorted((r.change_id, r.rule_name) for r in integrity.check_new_rows_only(spark, base).collect())
    assert got == [(1, "ck_salary_hi"), (1, "nn_first_name")]


def test_primary_key_check_counts_stored_repeats_and_null_parts(spark):
    from relata.operators.constraints import duplicate_keys, key_text

    # Made-up key rows: a repeat, a NULL part and clean keys.
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 3), (2, 2)], "a bigint, b bigint")
    got = {r.k: r.row_count for r in duplicate_keys(df, ["a", "b"]).select(key_text(["a", "b"]).alias("k"),
                                                                             "row_count").collect()}
    assert got == {"1|1": 2, "NULL|3": 1}
