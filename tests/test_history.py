"""Staff periods and summary versions against a one-by-one replay of the feed."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from feed_replay import replay
from helpers import as_bag
from relata.plans import changes, history
from relata.plans.common import changes as change_feed
from relata.plans.common import staff
from relata.sources.tables import SCHEMAS
from test_change_feed import chg, emp

KINDS = ["INSERT", "UPDATE", "UPDATE", "DELETE"]


def made_up_feed(seed, rows=160, people=12):
    """Random changes made up for the test: many at one instant, a fifth of them late, some repeating a state."""
    draw = random.Random(seed)
    feed = []
    for k in range(rows):
        batch = 1 + k // 8
        day = max(1, batch - draw.choice([0, 0, 0, 0, draw.randint(1, 9)]))
        feed.append(chg(1000 + k, batch * 2, draw.choice(KINDS), draw.randint(1, people), dt.datetime(2025, 1, day, draw.randint(0, 2)),
                        draw.choice([None, "10.00", "20.00"]), draw.choice([None, "active", "Active ", "off"]), draw.choice([None, 1, 2])))
    return [emp(k, "15.00", dept_id=k % 3 or None) for k in range(1, people, 2)], feed + feed[:5]


def tracked(row):
    return tuple(row[c] for c in history.TRACKED)


@pytest.mark.parametrize("seed", [1, 2])
def test_staff_as_of_any_moment_equals_a_replay_up_to_it(spark, seed):
    snapshot, feed = made_up_feed(seed)
    periods = history.staff_periods(
        spark.createDataFrame(snapshot, SCHEMAS["employees"]),
        spark.createDataFrame(feed, SCHEMAS["employee_changes"]).dropDuplicates(["change_id"]),
    ).cache()
    rows = periods.collect()
    moments = sorted({r["changed_at"] for r in feed})
    for moment in [dt.datetime(2024, 1, 1), *moments, moments[3] + dt.timedelta(minutes=1)]:
        state, *_ = replay(snapshot, [r for r in feed if r["changed_at"] <= moment])
        want = {k: tracked(r) for k, r in state.items()}
        held = [r for r in rows if (r.valid_from is None or r.valid_from <= moment) and (r.valid_to is None or r.valid_to > moment)]
        assert len(held) == len(want) and {r.emp_id: tracked(r) for r in held} == want
    got = history.staff_as_of(periods, moments[7]).collect()
    assert {r.emp_id: tracked(r) for r in got} == {k: tracked(r) for k, r in replay(snapshot, [r for r in feed if r["changed_at"] <= moments[7]])[0].items()}
    # Periods are as long as possible: neighbours differ or leave a gap.
    for a in rows:
        assert not any(a.emp_id == b.emp_id and a.valid_to is not None and a.valid_to == b.valid_from and tracked(a) == tracked(b) for b in rows)


def test_history_ends_with_the_current_staff(spark, odd_dir):
    table = history.staff_history(spark, odd_dir)
    current = table.where("valid_to is null").select("emp_id", *history.TRACKED)
    final = changes.final_staff(spark, odd_dir).select("emp_id", *history.TRACKED)
    assert as_bag(current.collect()) == as_bag(final.collect())
    start = history.staff_as_of(table, dt.datetime(2025, 1, 1))
    first = staff(spark, odd_dir).select("emp_id", *history.TRACKED)
    assert as_bag(start.collect()) == as_bag(first.collect())


def summary(rows):
    found = {}
    for r in rows:
        count, total, active = found.get(r["dept_id"], (0, None, 0))
        total = total if r["salary"] is None else (total or Decimal(0)) + r["salary"]
        found[r["dept_id"]] = count + 1, total, active + ((r["status"] or "").rstrip(" ").lower() == "active")
    return found


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_every_version_equals_a_replay_of_the_batches_so_far(spark, seed):
    snapshot, feed = made_up_feed(seed)
    got = {}
    versions = history.summary_versions(
        spark.createDataFrame(snapshot, SCHEMAS["employees"]),
        spark.createDataFrame(feed, SCHEMAS["employee_changes"]).dropDuplicates(["change_id"]),
    )
    for r in versions.collect():
        got.setdefault(r.batch_id, {})[r.dept_id] = r.headcount, r.total_sal, r.active_cnt
    for batch in {r["batch_id"] for r in feed}:
        state, *_ = replay(snapshot, [r for r in feed if r["batch_id"] <= batch])
        assert got.pop(batch, {}) == summary(state.values()), batch
    assert not got


def test_last_version_equals_the_maintained_summary(spark, odd_dir):
    versions = history.summary_versions(staff(spark, odd_dir), change_feed(spark, odd_dir)).cache()
    last = versions.agg({"batch_id": "max"}).first()[0]
    got = versions.where(versions.batch_id == last).drop("batch_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, changes.dept_summary_maintained(spark, odd_dir).collect()), key=str)
    counts = history.department_headcount_history(spark, odd_dir)
    assert counts.schema.simpleString() == "struct<batch_id:bigint,dept_id:int,headcount:bigint>"
    assert as_bag(counts.collect()) == as_bag(versions.select("batch_id", "dept_id", "headcount").collect())


def movements_one_by_one(snapshot, feed):
    """Counts per month and department from applying the feed change by change."""
    depts, counts = {r["emp_id"]: r["dept_id"] for r in snapshot}, {}
    rows = sorted({r["change_id"]: r for r in feed}.values(), key=lambda r: (r["changed_at"], r["change_id"]))
    last = rows[-1]["changed_at"].date().replace(day=1)
    month = rows[0]["changed_at"].date().replace(day=1)
    while month <= last:
        opening = Counter(depts.values())
        found = {kind: Counter() for kind in ("hires", "transfers_in", "leavers", "transfers_out")}
        for r in rows:
            if r["changed_at"].date().replace(day=1) != month:
                continue
            k, there = r["emp_id"], r["emp_id"] in depts
            if r["op"] == "INSERT" and not there:
                found["hires"][r["dept_id"]] += 1
                depts[k] = r["dept_id"]
            elif r["op"] == "DELETE" and there:
                found["leavers"][depts.pop(k)] += 1
            elif r["op"] == "UPDATE" and there and depts[k] != r["dept_id"]:
                found["transfers_out"][depts[k]] += 1
                found["transfers_in"][r["dept_id"]] += 1
                depts[k] = r["dept_id"]
        closing = Counter(depts.values())
        for d in set(opening).union(*found.values()):
            counts[month, d] = (opening[d], *(c[d] for c in found.values()), closing[d])
        month = (month + dt.timedelta(days=32)).replace(day=1)
    return counts


@pytest.mark.parametrize("seed", [8, 9])
def test_movements_equal_counting_change_by_change(spark, seed):
    snapshot, feed = made_up_feed(seed)
    # Spread over months, some of them without any change.
    feed = [r | {"changed_at": r["changed_at"] + dt.timedelta(days=45 * (r["changed_at"].day % 5))} for r in feed]
    table = history.staff_movements(
        spark.createDataFrame(snapshot, SCHEMAS["employees"]),
        spark.createDataFrame(feed, SCHEMAS["employee_changes"]).dropDuplicates(["change_id"]),
    )
    assert {(r.month, r.dept_id): tuple(r)[2:] for r in table.collect()} == movements_one_by_one(snapshot, feed)


def test_last_closings_equal_the_final_headcount(spark, odd_dir):
    rows = history.staff_movement_report(spark, odd_dir).collect()
    last = max(r.month for r in rows)
    final = Counter(r.dept_id for r in changes.final_staff(spark, odd_dir).select("dept_id").collect())
    assert {r.dept_id: r.closing for r in rows if r.month == last and r.closing} == dict(final)
