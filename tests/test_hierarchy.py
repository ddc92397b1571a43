"""Hierarchy walks on a made-up forest with a cycle, a self-manager and a missing manager."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from helpers import write_table
from relata.operators import hierarchy as hierarchy_walks
from relata.plans import hierarchy
from relata.sources.tables import SCHEMAS
from relata.sources.workdir import cut


def person(emp_id, manager_id, status="active"):
    # Made-up staff rows for the test.
    return {"emp_id": emp_id, "first_name": f"F{emp_id}", "last_name": f"L{emp_id}", "email": None, "phone": None,
            "job_title": "T", "salary": Decimal("1.00"), "age": 30, "status": status, "dept_id": 1,
            "country_id": 1, "manager_id": manager_id, "hire_date": dt.date(2020, 1, 1),
            "created_at": dt.datetime(2020, 1, 1)}


ROWS = [person(1, None), person(2, 1), person(3, 2, "inactive"), person(4, 3), person(5, 1),
        person(6, 7), person(7, 6), person(8, 8), person(9, 99), person(10, 9), person(11, 6)]


@pytest.fixture()
def base(spark, tmp_base):
    write_table(spark, tmp_base, "employees", ROWS + [ROWS[1]], SCHEMAS["employees"])
    return tmp_base


def test_levels_and_paths(spark, base):
    got = {r.emp_id: (r.lvl, r.path, r.org_chart) for r in hierarchy.org_hierarchy(spark, base).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[4] == (3, "F1 L1 → F2 L2 → F3 L3 → F4 L4", "      F4 L4")


def test_inactive_manager_hides_subtree(spark, base):
    got = {r.emp_id: r.depth for r in hierarchy.org_hierarchy_active(spark, base).collect()}
    assert got == {1: 1, 2: 2, 5: 2}


def test_unreachable_reasons(spark, base):
    got = {r.emp_id: r.reason for r in hierarchy.org_unreachable_staff(spark, base).collect()}
    assert got == {6: "cycle", 7: "cycle", 8: "cycle", 11: "cycle", 9: "missing_manager", 10: "missing_manager"}


def teams_by_walking(parents, pay):
    """Each node's members with their distance, by following every way up."""
    found = {}
    for start in parents:
        at, steps, met = parents[start], 1, {start}
        while at in parents and at not in met:
            found.setdefault(at, []).append((start, steps))
            met.add(at)
            at, steps = parents[at], steps + 1
    return {k: (len(v), max(s for _, s in v), sum(pay[m] for m, _ in v)) for k, v in found.items()}


@pytest.mark.parametrize("seed", range(4))
def test_totals_below_equal_walking_every_way_up(spark, seed):
    draw = random.Random(seed)
    nodes = range(1, 121)
    # Made-up forests with deep chains, circles of up to a dozen nodes, loops and unknown parents.
    parents = {k: draw.choice([None, 999, k, draw.randint(1, 120), *([k - 1] * 12)]) if k > 1 else None for k in nodes}
    if seed:
        parents[1] = draw.choice([12, 5, 1])
        parents.update({k: k - 1 for k in range(2, 13)})
    pay = {k: draw.randint(0, 50) for k in nodes}
    table = spark.createDataFrame([(k, parents[k], pay[k]) for k in nodes], "id long, parent long, pay int").repartition(4)
    rows = hierarchy_walks.totals_below(table, "id", "parent", ["pay"]).collect()
    assert len(rows) == len(nodes)
    assert {r.id: (r.members, r.levels, int(r.pay)) for r in rows if r.members} == teams_by_walking(parents, pay)


def test_passes_follow_the_logarithm_of_the_depth(spark, monkeypatch):
    written = []
    monkeypatch.setattr(hierarchy_walks, "cut", lambda df: written.append(1) or cut(df))
    chain = spark.range(1, 301).selectExpr("id", "nullif(id - 1, 0) AS parent", "1 AS pay")
    top = hierarchy_walks.totals_below(chain, "id", "parent", ["pay"]).where("id = 1").first()
    assert (top.members, top.levels) == (299, 299) and len(written) <= 11
    nobody = hierarchy_walks.totals_below(chain.limit(0), "id", "parent", ["pay"])
    assert nobody.count() == 0
