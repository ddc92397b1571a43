"""Generated orders, typed writes and change sets between snapshots."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import grouped_before_shuffle
from relata.operators.changes import change_set
from relata.sources.generate import ORDER_REGIONS, ORDER_STATUSES, generate_orders
from relata.sources.tables import assignments, changes, orders, read_table, staff, write_typed


def test_generated_orders_are_repeatable_and_in_range(spark):
    a = generate_orders(spark, 2000, seed=5)
    b = generate_orders(spark, 2000, seed=5).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stats = a.agg(F.min("customer_id"), F.max("customer_id"), F.min("amount"), F.max("amount"),
                  F.count_distinct("order_date"), F.count_distinct("order_id")).first()
    assert (stats[0], stats[1]) == (1, 10)
    assert 100 <= float(stats[2]) and float(stats[3]) <= 1000
    assert stats[4] <= 365 and stats[5] == 2000
    assert {r.status for r in a.select("status").distinct().collect()} == set(ORDER_STATUSES)
    assert {r.region for r in a.select("region").distinct().collect()} == set(ORDER_REGIONS)
    assert sorted(map(tuple, generate_orders(spark, 50, seed=6).collect())) != sorted(
        map(tuple, generate_orders(spark, 50, seed=5).collect()))


def test_typed_write_modes(spark, tmp_base):
    path = os.path.join(tmp_base, "customer_orders.parquet")
    orders = generate_orders(spark, 10)
    write_typed(orders, "customer_orders", path)
    write_typed(orders, "customer_orders", path, mode="ignore")
    assert read_table(spark, tmp_base, "customer_orders").count() == 10
    write_typed(orders, "customer_orders", path, mode="append")
    assert read_table(spark, tmp_base, "customer_orders").count() == 20
    with pytest.raises(Exception):
        write_typed(orders, "customer_orders", path)


@pytest.mark.parametrize("read", [staff, changes, orders, assignments])
def test_copies_are_dropped_after_rows_are_dealt_out(spark, small_dir, read):
    assert not grouped_before_shuffle(read(spark, small_dir))


def test_change_set_between_snapshots(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (4, "d")], "k int, v string")
    inserted, deleted = change_set(old, new, "k")
    assert sorted(map(tuple, inserted.collect())) == [(2, "B"), (4, "d")]
    assert sorted(map(tuple, deleted.collect())) == [(2, "b")]
