"""Property: on random feeds the Spark fold equals a one-by-one Python replay."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feed_replay import replay
from relata.plans.staff_feed import (
    EVENT_TIME_ORDER,
    audit_events,
    fold_staff_feed,
    number_audit,
    staff_after,
)
from relata.sources.tables import SCHEMAS
from test_change_feed import chg, emp

ops = st.sampled_from(["INSERT", "UPDATE", "DELETE"])
feed_rows = st.lists(
    st.tuples(ops, st.integers(1, 4), st.integers(0, 5), st.sampled_from([None, "10.00", "20.00"]),
              st.sampled_from([None, "active", "Active ", "inactive"]), st.integers(1, 3)),
    min_size=1, max_size=14,
)
snapshots = st.sets(st.integers(1, 4), max_size=4)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snapshots, feed_rows, st.booleans())
def test_fold_equals_replay(spark, present, rows, chunked):
    snapshot = [emp(k, "15.00") for k in sorted(present)]
    feed = []
    for i, (op, k, hour, salary, status, batch) in enumerate(rows):
        # Made-up feed rows; equal hours make ties that change_id must break.
        feed.append(chg(100 + i, batch, op, k, dt.datetime(2025, 2, 1, hour), salary, status))
    if feed:
        feed.append(dict(feed[0]))  # one row delivered twice
    snap_df = spark.createDataFrame(snapshot, SCHEMAS["employees"])
    feed_df = spark.createDataFrame(feed, SCHEMAS["employee_changes"]).dropDuplicates(["change_id"])
    folded = fold_staff_feed(snap_df, feed_df, EVENT_TIME_ORDER, hot_key_rows=0 if chunked else None)
    state, audit, _, _ = replay(snapshot, feed)
    got = {r["emp_id"]: r.asDict() for r in staff_after(folded, EVENT_TIME_ORDER).collect()}
    assert got == state
    trail = number_audit(audit_events(folded.where("op != 'SNAPSHOT'")), EVENT_TIME_ORDER)
    rows_got = [(r.change_id, r.action, r.emp_id, r.old_salary, r.new_salary, r.old_status, r.new_status)
                for r in trail.orderBy("audit_id").collect()]
    assert rows_got == audit
    assert all(isinstance(a[3], (Decimal, type(None))) for a in rows_got)
