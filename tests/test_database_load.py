"""Refusals spread along references on made-up extracts with chains, a sound circle and a broken one."""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import write_table
from relata.plans import database_load
from relata.sources.tables import SCHEMAS
from test_hierarchy import person


def staff_row(emp_id, manager_id, salary="10.00"):
    return person(emp_id, manager_id) | {"email": f"e{emp_id}@x", "salary": Decimal(salary)}


@pytest.fixture()
def base(spark, tmp_base):
    # 1 and 2 manage each other and are sound; 3 and 4 do and 4 has no pay; 5 to 24 form a chain below 4.
    staff = [staff_row(1, 2), staff_row(2, 1), staff_row(3, 4), staff_row(4, 3, "0.00"), staff_row(30, 1), staff_row(31, 99)]
    staff += [staff_row(k, k - 1) for k in range(5, 25)] + [staff_row(1, 2)]
    day = dt.date(2024, 1, 1)
    projects = [(1, "A", None, day, None, "Active", 1), (2, "B", Decimal(-1), day, None, "Active", 1), (2, "B", Decimal(-1), day, None, "Active", 1),
                (3, "C", None, day, None, "Active", 1), (3, "C", None, day, None, "Active", 1)]
    work = [(1, 1, "lead", 5, day), (1, 1, "lead", 5, day), (1, 2, "lead", 5, day), (24, 1, "lead", 5, day), (24, 3, "boss", 5, day), (30, 3, None, None, None)]
    sheets = [(1, 1, "X", "1", "S", day, None), (2, 24, "X", "1", "S", day, None), (3, 77, "X", "1", "S", day, None)]
    for name, rows in {"employees": staff, "projects": projects, "emp_projects": work, "employee_contacts": sheets,
                       "departments": [(1, "D", None, None)], "countries": [(1, "US", "U")]}.items():
        write_table(spark, tmp_base, name, rows, SCHEMAS[name])
    return tmp_base


def test_refusals_spread_and_sound_circles_stay(spark, base):
    got = {tuple(r) for r in database_load.load_hr_database(spark, base).collect()}
    want = {("employees", 4, None, "own_rule"), ("employees", 31, None, "own_rule")}
    want |= {("employees", k, None, "reference") for k in [3, *range(5, 25)]}
    want |= {("projects", 2, None, "own_rule"), ("emp_projects", 1, 2, "reference"), ("emp_projects", 24, 1, "reference"),
             ("emp_projects", 24, 3, "own_rule"), ("employee_contacts", 2, None, "reference"), ("employee_contacts", 3, None, "own_rule")}
    assert got == want


def test_loaded_tables_have_no_dangling_reference(spark, odd_dir):
    kept = {t: rows.where("cause is null") for t, rows in database_load.judge_extracts(spark, odd_dir).items()}
    tables = {"departments": database_load.departments(spark, odd_dir), "countries": database_load.countries(spark, odd_dir), **kept}
    assert kept["employees"].count() and database_load.dangling_references(tables).isEmpty()
    # Without the assignments' employees the check has something to find.
    assert not database_load.dangling_references(tables | {"employees": kept["employees"].limit(5)}).isEmpty()
