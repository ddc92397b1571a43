"""Join hints change the physical join and never the rows."""

import pytest

from relata.plans import projects


@pytest.mark.parametrize("strategy,operator", [
    ("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin"),
])
def test_hint_changes_plan_not_rows(spark, small_dir, strategy, operator):
    plain = sorted(tuple(r) for r in projects.assignment_details(spark, small_dir).collect())
    hinted = projects.assignment_details(spark, small_dir, strategy)
    assert sorted(tuple(r) for r in hinted.collect()) == plain
    assert operator in hinted._jdf.queryExecution().executedPlan().toString()
