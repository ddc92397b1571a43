"""Every query with DuckDB SQL beside it returns the same rows as DuckDB runs that SQL."""

import inspect

import pytest

from helpers import as_bag, duck
from relata.plans import changes, contacts, database_load, hierarchy, integrity, layout, orders, projects, rollups, staff

MODULES = [staff, rollups, projects, orders, contacts, integrity, changes, layout, hierarchy, database_load]


def _pairs():
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                fn = getattr(module, name[: -len("_SQL")].lower(), None)
                if fn is not None and inspect.isfunction(fn):
                    yield pytest.param(fn, value, id=fn.__name__)


PAIRS = list(_pairs())


def test_duckdb_sql_exists_for_most_queries():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_duckdb_sql_small(spark, small_dir, fn, sql):
    got = fn(spark, small_dir).collect()
    want = duck(small_dir).execute(sql).fetchall()
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_duckdb_sql_odd_rows(spark, odd_dir, fn, sql):
    got = fn(spark, odd_dir).collect()
    want = duck(odd_dir).execute(sql).fetchall()
    assert as_bag(got) == as_bag(want)
