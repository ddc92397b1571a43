"""The nightly refresh against a replay without the changes that break a rule."""

from decimal import Decimal

from feed_replay import replay
from helpers import as_bag
from relata.plans import refresh, view_edits
from relata.plans.integrity import change_rule_violations
from relata.sources.table_set import TableSet
from relata.sources.tables import SCHEMAS
from test_history import made_up_feed, summary


def test_every_change_is_accounted_for_and_the_tables_agree(spark, tmp_base):
    snapshot, feed = made_up_feed(10)
    feed = [r | {"email": "e@x", "status": "active" if r["status"] == "off" else r["status"]} for r in feed]
    changes = spark.createDataFrame(feed, SCHEMAS["employee_changes"]).dropDuplicates(["change_id"])
    depts = spark.createDataFrame([(1, "Ops", None, Decimal("1.00"))], SCHEMAS["departments"])  # department 2 is unknown
    tables = TableSet(spark, tmp_base)
    rows = refresh.refresh_staff(tables, spark.createDataFrame(snapshot, SCHEMAS["employees"]), changes, depts).collect()

    broken = {}
    for r in change_rule_violations(changes, depts).collect():
        broken.setdefault(r.change_id, []).append(r.rule_name)
    state, audit, rejected, _ = replay(snapshot, [r for r in feed if r["change_id"] not in broken])
    got = {r.change_id: (r.outcome, r.broken_rules) for r in rows}
    assert len(rows) == len(got) == len({r["change_id"] for r in feed})
    for k, found in got.items():
        want = ("quarantined", sorted(broken[k])) if k in broken else ("rejected" if k in rejected else "applied", [])
        assert found == want
    assert {o for o, _ in got.values()} == {"quarantined", "rejected", "applied"}

    assert {r.emp_id: r.asDict() for r in view_edits.stored_staff(tables).collect()} == state
    assert [r.change_id for r in view_edits.stored_audit(tables).orderBy("audit_id").collect()] == [a[0] for a in audit]
    stored = tables.read("department_summary", "dept_id int, headcount bigint, total_sal decimal(20,2), active_cnt bigint")
    assert as_bag(stored.collect()) == as_bag([(d, *values) for d, values in summary(state.values()).items()])
    assert {r.change_id for r in tables.read("change_quarantine", "change_id bigint").collect()} == set(broken)
    assert {r.change_id for r in tables.read("rejected_changes", "change_id bigint, reason string").collect()} == set(rejected)
