"""Expected rows worked out by hand, on small made-up tables."""

import datetime as dt
from decimal import Decimal

from helpers import grouped_before_shuffle, write_table
from relata.plans import integrity, orders, projects
from relata.sources.tables import SCHEMAS

D = dt.date


def order(order_id, customer_id, day, amount, status="pending", region="North"):
    # Made-up orders for the test.
    return {"order_id": order_id, "customer_id": customer_id, "order_date": day, "status": status,
            "amount": None if amount is None else Decimal(amount), "region": region}


def test_customer_profile(spark, tmp_base):
    rows = [order(1, 1, D(2024, 1, 1), "10.00"), order(2, 1, D(2024, 1, 1), None), order(3, 1, D(2024, 1, 31), "20.00"),
            order(4, 1, None, "0.00"), order(5, 2, None, None), order(6, 3, D(2024, 5, 5), "90.00")]
    write_table(spark, tmp_base, "customer_orders", rows + rows[:1], SCHEMAS["customer_orders"])
    got = {r[0]: tuple(r)[1:] for r in orders.customer_order_profile(spark, tmp_base).collect()}
    assert got == {
        1: (4, Decimal("30.00"), 0.25, D(2024, 1, 1), D(2024, 1, 31), 30),
        2: (1, None, None, None, None, None),
        3: (1, Decimal("90.00"), 0.75, D(2024, 5, 5), D(2024, 5, 5), None),
    }


def test_order_rules(spark, tmp_base):
    rows = [order(1, 1, D(2024, 1, 1), "1.00", "Shipped "), order(2, 1, None, None, None),
            order(3, 1, D(2024, 1, 1), "1.00", "x" * 21, "y" * 21)]
    write_table(spark, tmp_base, "customer_orders", rows, SCHEMAS["customer_orders"])
    got = {r.order_id: (r.accepted, r.broken_rules) for r in integrity.load_orders_validated(spark, tmp_base).collect()}
    assert got == {1: (True, []), 2: (False, ["nn_amount", "nn_order_date", "nn_status"]),
                   3: (False, ["ck_status", "len_region", "len_status"])}


def test_removed_orders_are_kept_in_their_folder(spark, tmp_base):
    write_table(spark, tmp_base, "customer_orders", [order(i, 1, None, "1.00") for i in range(1, 8)],
                SCHEMAS["customer_orders"])
    removed = f"{tmp_base}/removed"
    left = orders.delete_every_third_order(spark, tmp_base, removed)
    assert sorted(r.order_id for r in left.collect()) == [1, 2, 4, 5, 7]
    assert sorted(r.order_id for r in spark.read.parquet(removed).collect()) == [3, 6]


def test_workload_by_month(spark, tmp_base):
    def project(project_id, start, end):
        return {"project_id": project_id, "project_name": "P", "start_date": start, "end_date": end}

    def work(project_id, joined):
        return {"emp_id": 1, "project_id": project_id, "role": None, "hours": 1, "joined_at": joined}

    write_table(spark, tmp_base, "projects", [project(1, D(2024, 1, 30), D(2024, 2, 2)), project(2, None, None),
                                              project(3, D(2024, 3, 1), D(2024, 2, 1))], SCHEMAS["projects"])
    rows = [work(1, None), work(1, D(2024, 2, 1)), work(2, D(2024, 12, 31)), work(2, None), work(3, None), work(9, None)]
    write_table(spark, tmp_base, "emp_projects", rows, SCHEMAS["emp_projects"])
    got = sorted(tuple(r) for r in projects.staff_project_calendar(spark, tmp_base).collect())
    assert got == [(1, D(2024, 1, 1), 1, 2, 1), (1, D(2024, 2, 1), 1, 2, 1),
                   (1, D(2024, 12, 1), 1, 1, 1), (1, D(2025, 1, 1), 1, 5, 1)]


def test_months_multiply_after_employees_are_dealt_out(spark, tmp_base):
    write_table(spark, tmp_base, "projects", [{"project_id": 1, "project_name": "P", "start_date": D(2020, 1, 1)}], SCHEMAS["projects"])
    write_table(spark, tmp_base, "emp_projects", [{"emp_id": 1, "project_id": 1}], SCHEMAS["emp_projects"])
    calendar = projects.staff_project_calendar(spark, tmp_base)
    assert not grouped_before_shuffle(calendar)
    assert calendar.count() == 61
