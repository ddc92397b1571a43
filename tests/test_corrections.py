"""Undoing one user's changes against a replay without them, and copies with random ids."""

import random
import re

import pytest

from feed_replay import replay
from helpers import write_table
from relata.plans import changes, corrections
from relata.plans.common import assignments, staff
from relata.sources.tables import SCHEMAS
from test_history import made_up_feed


@pytest.mark.parametrize("seed", [6, 7])
def test_undoing_a_user_equals_a_replay_without_their_changes(spark, tmp_base, seed):
    snapshot, feed = made_up_feed(seed)
    feed = [r | {"changed_by": ["payroll_batch", "Payroll_Batch ", " payroll_batch", None, "x"][r["change_id"] % 5]} for r in feed]
    write_table(spark, tmp_base, "employees", snapshot, SCHEMAS["employees"])
    write_table(spark, tmp_base, "employee_changes", feed, SCHEMAS["employee_changes"])
    present = replay(snapshot, feed)[0]
    corrected = replay(snapshot, [r for r in feed if (r["changed_by"] or "").rstrip(" ").lower() != "payroll_batch"])[0]
    got = corrections.undo_user_changes(spark, tmp_base).collect()
    assert {r.emp_id for r in got} == {k for k in present.keys() | corrected.keys() if present.get(k) != corrected.get(k)}
    for r in got:
        values = r.asDict()
        action = values.pop("action")
        assert action == ("INSERT" if r.emp_id not in present else "DELETE" if r.emp_id not in corrected else "UPDATE")
        assert values == corrected.get(r.emp_id, dict.fromkeys(values) | {"emp_id": r.emp_id})


def test_random_ids_agree_between_the_copies(spark, odd_dir, monkeypatch, tmp_base):
    monkeypatch.setattr(corrections, "new_work_path", lambda *_: f"{tmp_base}/out")
    people = corrections.anonymised_staff_copy(spark, odd_dir)
    rows, again = people.collect(), people.collect()
    assert sorted(rows, key=str) == sorted(again, key=str) and len(rows) == staff(spark, odd_dir).count()
    ids = {r.emp_id: r.public_id for r in spark.read.parquet(f"{tmp_base}/out/ids").collect()}
    assert len(set(ids.values())) == len(ids)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", v) for v in ids.values())
    managers = {r.emp_id: r.manager_id for r in staff(spark, odd_dir).collect()}
    assert all(r.public_id == ids[r.emp_id] and r.manager_public_id == ids.get(managers[r.emp_id]) for r in rows)
    copies = [spark.read.parquet(f"{tmp_base}/out/copies/{t}") for t in ("staff", "assignments")]
    assert not {"emp_id", "manager_id"} & {c for t in copies for c in t.columns}
    work = assignments(spark, odd_dir)
    assert copies[0].join(copies[1], "public_id").count() == staff(spark, odd_dir).join(work, "emp_id").count()


@pytest.mark.parametrize("seed", range(3))
def test_repaired_managers_equal_walking_up(spark, seed):
    draw = random.Random(seed)
    # Made-up reporting lines: half of the people are gone; some lines end nowhere or run in circles.
    parents = {k: draw.choice([None, k, 999, draw.randint(1, 60), *[max(1, k - draw.randint(1, 3))] * 8]) for k in range(1, 61)}
    present = {k for k in parents if draw.random() < 0.5}
    want = {}
    for k in present:
        if parents[k] is None or parents[k] in present:
            continue
        chain, at = [], parents[k]
        while at in parents and at not in chain and at != k:
            chain.append(at)
            at = parents[at]
        want[k] = parents[k], None if at == k else next((c for c in chain if c in present), None)
    rows = [spark.createDataFrame([(k, p) for k, p in parents.items() if (k in present) == here], "emp_id long, manager_id long") for here in (True, False)]
    got = corrections.repaired_managers(*rows).collect()
    assert {r.emp_id: (r.old_manager_id, r.new_manager_id) for r in got} == want and any(new for _, new in want.values())


def test_repaired_staff_report_to_staff(spark, odd_dir):
    rows = corrections.repair_reporting_lines(spark, odd_dir).collect()
    present = {r.emp_id for r in changes.final_staff(spark, odd_dir).select("emp_id").collect()}
    assert rows and all(r.emp_id in present and r.old_manager_id not in present for r in rows)
    assert {r.new_manager_id for r in rows} - {None} <= present
