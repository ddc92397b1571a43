"""Layout jobs: the plans show the pruning, and rows survive every rewrite."""

import os

from pyspark.sql import functions as F

from helpers import as_bag
from relata.operators import layout, statistics
from relata.plans import layout as plans
from relata.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clustered_files_have_disjoint_date_ranges(spark, small_dir, tmp_base):
    path = os.path.join(tmp_base, "clustered")
    orders = read_table(spark, small_dir, "customer_orders")
    layout.write_clustered(orders, path, ["order_date"], 6)
    copy = spark.read.parquet(path)
    ranges = sorted(
        (r.lo, r.hi) for r in copy.groupBy(F.col("_metadata.file_path"))
        .agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).collect() if r.lo is not None
    )
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert copy.count() == orders.count()
    month = copy.where((F.col("order_date") >= "2024-03-01") & (F.col("order_date") < "2024-04-01"))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in _plan(month)


def test_partitioned_read_touches_one_folder(spark, small_dir):
    df = plans.orders_layout_partitioned(spark, small_dir)
    plan = _plan(df)
    assert "PartitionFilters" in plan and "region" in plan
    assert df.count() > 0


def test_bucketed_join_has_no_exchange_between_the_tables(spark, small_dir):
    df = plans.assignments_bucketed_by_employee(spark, small_dir)
    df.collect()
    plan = _plan(df)
    # The only exchange left would be for the small department broadcast.
    assert "Exchange hashpartitioning(emp_id" not in plan


def test_compaction_keeps_rows_and_rebuild_leaves_one_small_file_per_writer(spark, small_dir, tmp_base):
    src = os.path.join(tmp_base, "frag")
    orders = read_table(spark, small_dir, "customer_orders")
    orders.repartition(20).write.parquet(src)
    target = 1000
    out = os.path.join(tmp_base, "rebuild")
    layout.rebuild(spark, src, out, "order_id", target)
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(orders.collect())
    per_file = layout.rows_per_file(spark, os.path.join(tmp_base, "rebuild")).collect()
    writers = max(1, orders.count() // target)
    assert sum(1 for r in per_file if r.rows < target) <= writers


def test_health_report_advice(spark, small_dir):
    rows = {r.table_name: r for r in plans.layout_health_report(spark, small_dir).collect()}
    assert rows["customer_orders"].row_count == read_table(spark, small_dir, "customer_orders").count()
    assert rows["employees"].recommendation in {"OK", "REORGANIZE", "REBUILD"}


def test_partitioned_copy_round_trips_odd_values(spark, odd_dir, tmp_base):
    stored = read_table(spark, odd_dir, "customer_orders")
    path = os.path.join(tmp_base, "by_region_status")
    layout.write_partitioned(stored, path, ["region", "status"], ["order_date"])
    back = spark.read.schema(stored.schema).parquet(path).select(*stored.columns)
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


def test_partitioned_copy_tells_empty_from_null(spark, tmp_base):
    rows = [(1, ""), (2, None), (3, " a"), (4, "A")]
    path = os.path.join(tmp_base, "by_name")
    layout.write_partitioned(spark.createDataFrame(rows, "id int, name string"), path, ["name"], ["id"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("id", "name").collect()) == rows


def test_clustered_copy_keeps_null_dates_in_files_of_their_own(spark, tmp_base):
    path = os.path.join(tmp_base, "by_day")
    rows = [(i, None if i % 4 == 0 else f"2024-01-{i:02d}") for i in range(1, 29)]
    layout.write_clustered(spark.createDataFrame(rows, "id int, day string"), path, ["day"])
    files = spark.read.parquet(path).groupBy("_metadata.file_path").agg(
        F.count("day").alias("dated"), F.count_if(F.col("day").isNull()).alias("undated")
    ).collect()
    assert all(r.dated == 0 or r.undated == 0 for r in files)
    assert sum(r.dated for r in files) == 21 and sum(r.undated for r in files) == 7


def test_reorganize_merges_small_files_and_leaves_large_ones_in_place(spark, tmp_base):
    src, out = os.path.join(tmp_base, "some files"), os.path.join(tmp_base, "out")
    spark.range(500).coalesce(1).write.parquet(src)
    large = {r.file_path for r in layout.rows_per_file(spark, src).collect()}
    spark.range(500, 590).repartition(9).write.mode("append").parquet(src)
    layout.reorganize(spark, src, out, 100)
    table = layout.read_manifest(spark, out)
    assert sorted(r.id for r in table.collect()) == list(range(590))
    files = {r.file_path for r in spark.read.parquet(f"{out}/manifest").collect()}
    assert large < files and len(files) == 2
    assert layout.rows_per_file(spark, f"{out}/merged").count() == 1


def test_statistics_read_only_new_files_and_stay_close(spark, tmp_base, monkeypatch):
    table, store, schema = os.path.join(tmp_base, "t"), os.path.join(tmp_base, "s"), "id long, name string, empty int"
    read = []
    summarise = statistics._summaries
    monkeypatch.setattr(statistics, "_summaries", lambda df: read.append(df.count()) or summarise(df))
    for start, end in ((0, 20_000), (15_000, 40_000), (0, 0)):
        rows = spark.range(start, end).selectExpr("id", "nullif(concat('n', id % 7000), 'n0') AS name", "cast(NULL AS int) AS empty")
        rows.coalesce(2).write.mode("append").parquet(table)
        merged = statistics.merged_statistics(statistics.refresh_statistics(spark, table, schema, store))
        got = {r.column_name: (r.row_count, r.null_count, r.approx_distinct) for r in merged.collect()}
        stored = spark.read.parquet(table)
        exact = stored.selectExpr("count(*) n", "count(DISTINCT id) id", "count(DISTINCT name) name", "count_if(name IS NULL) missing").first()
        assert got["empty"] == (exact.n, exact.n, 0) and got["name"][:2] == (exact.n, exact.missing) and got["id"][1] == 0
        assert abs(got["id"][2] / exact.id - 1) < 0.05 and abs(got["name"][2] / exact.name - 1) < 0.05
    assert read == [20_000, 25_000]


def test_statistics_of_an_empty_table(spark, tmp_base):
    spark.range(0).write.parquet(f"{tmp_base}/t")
    summaries = statistics.refresh_statistics(spark, f"{tmp_base}/t", "id long", f"{tmp_base}/s")
    assert [tuple(r) for r in statistics.merged_statistics(summaries).collect()] == [("id", 0, 0, 0.0)]
