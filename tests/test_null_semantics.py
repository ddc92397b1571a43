"""NULL rules that differ between engines, on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import write_table
from relata.plans import rollups, staff
from relata.plans.common import departments
from relata.sources.tables import SCHEMAS


def person(emp_id, status, dept_id, manager_id=None, salary="100.00"):
    # Made-up staff rows for the test.
    return {"emp_id": emp_id, "first_name": f"F{emp_id}", "last_name": f"L{emp_id}", "email": None, "phone": None,
            "job_title": "T", "salary": None if salary is None else Decimal(salary), "age": 30, "status": status,
            "dept_id": dept_id, "country_id": 1, "manager_id": manager_id, "hire_date": dt.date(2020, 1, 1),
            "created_at": dt.datetime(2020, 1, 1)}


DEPTS = [(1, "Ops", None, Decimal("10.00")), (2, "Lab", None, None), (3, "Empty", None, None)]


def _base(spark, tmp_base, emps):
    write_table(spark, tmp_base, "employees", emps, SCHEMAS["employees"])
    write_table(spark, tmp_base, "departments", DEPTS, SCHEMAS["departments"])
    return tmp_base


@pytest.mark.parametrize("with_null,expected", [(False, {2, 3}), (True, set())])
def test_not_in_is_emptied_by_a_null_in_the_list(spark, tmp_base, with_null, expected):
    emps = [person(1, "active", 1), person(2, "inactive", 2)]
    if with_null:
        emps.append(person(3, "ACTIVE ", None))
    base = _base(spark, tmp_base, emps)
    assert {r.dept_id for r in staff.departments_not_in_staff_list(spark, base).collect()} == expected
    # NOT EXISTS is NULL-safe either way.
    assert {r.dept_id for r in staff.departments_without_active_staff(spark, base).collect()} == {2, 3}


def test_rollup_keeps_a_real_null_apart_from_subtotals(spark, tmp_base):
    base = _base(spark, tmp_base, [person(1, None, 1), person(2, "active", 1), person(3, "active", 1, salary=None)])
    rows = {(r.dept, r.status, r.level): (r.headcount, r.avg_salary)
            for r in rollups.department_status_rollup(spark, base).collect()}
    assert rows[("Ops", None, 0)] == (1, Decimal("100.00"))
    assert rows[("Ops", "active", 0)] == (2, Decimal("100.00"))
    assert rows[("Ops", "ALL STATUSES", 1)] == (3, Decimal("100.00"))
    assert rows[("GRAND TOTAL", "ALL STATUSES", 2)][0] == 3


def test_pivot_cells_without_rows_are_zero(spark, tmp_base):
    base = _base(spark, tmp_base, [person(1, "active", 1), person(2, "retired", 2)])
    rows = {r.dept_id: (r.active, r.inactive, r.pending) for r in rollups.department_status_pivot(spark, base).collect()}
    assert rows == {1: (1, 0, 0), 2: (0, 0, 0)}


def test_manager_label_for_missing_and_null_managers(spark, tmp_base):
    base = _base(spark, tmp_base, [person(1, "active", 1), person(2, "active", 1, 1), person(3, "active", 1, 42),
                                   person(4, "active", 1, 4)])
    got = {r.emp_id: r.reports_to for r in staff.manager_report(spark, base).collect()}
    assert got == {1: "No Manager", 2: "F1 L1", 3: "No Manager", 4: "F4 L4"}


def test_headcount_left_join_keeps_empty_departments(spark, tmp_base):
    base = _base(spark, tmp_base, [person(1, "inactive", 1), person(2, "active", 2, salary=None)])
    got = {r.dept_id: (r.headcount, r.avg_salary) for r in staff.department_headcount_active(spark, base).collect()}
    assert got == {1: (0, None), 2: (1, None), 3: (0, None)}


def test_department_report_by_id_equals_the_one_by_name(spark, odd_dir):
    depts = departments(spark, odd_dir).where("lower(rtrim(dept_name)) = 'engineering'").collect()
    by_id = [r for d in depts for r in staff.department_report_by_id(spark, odd_dir, d.dept_id).collect()]
    assert by_id and sorted(by_id, key=str) == sorted(staff.department_report(spark, odd_dir).collect(), key=str)
