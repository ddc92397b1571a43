"""Fragmentation advice thresholds and JSON export format."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from helpers import write_table
from relata.operators import layout
from relata.plans import staff
from relata.sources.tables import SCHEMAS


@pytest.mark.parametrize("small,large,advice", [(4, 6, "REBUILD"), (2, 8, "REORGANIZE"), (1, 9, "OK")])
def test_fragmentation_advice(spark, tmp_base, small, large, advice):
    path = os.path.join(tmp_base, "t")
    # Made-up files: `large` files of 50 rows and `small` files of 5 rows.
    for i in range(large):
        spark.range(50).coalesce(1).write.mode("append").parquet(path)
    for i in range(small):
        spark.range(5).coalesce(1).write.mode("append").parquet(path)
    row = layout.fragmentation(spark, "t", path, 10).first()
    assert (row.file_count, row.small_files, row.row_count) == (small + large, small, 50 * large + 5 * small)
    assert row.frag_pct == Decimal(small * 100) / (small + large)
    assert row.recommendation == advice


def test_json_export_keeps_order_nulls_and_text(spark, tmp_base):
    # Made-up staff rows with quotes, non-ASCII letters and NULLs.
    rows = [{"emp_id": 1, "first_name": 'Jo "J"', "last_name": "Ñorveth", "email": None, "phone": None,
             "job_title": None, "salary": Decimal("85000.50"), "age": None, "status": "active", "dept_id": None,
             "country_id": None, "manager_id": None, "hire_date": dt.date(2020, 1, 1),
             "created_at": dt.datetime(2020, 1, 1)}]
    write_table(spark, tmp_base, "employees", rows, SCHEMAS["employees"])
    doc = staff.employee_json_export(spark, tmp_base, os.path.join(tmp_base, "json")).first().doc
    assert doc == ('{"emp_id":1,"first_name":"Jo \\"J\\"","last_name":"Ñorveth","email":null,'
                   '"salary":85000.50,"status":"active","dept_id":null}')
    assert list(json.loads(doc)) == ["emp_id", "first_name", "last_name", "email", "salary", "status", "dept_id"]
    lines = spark.read.text(os.path.join(tmp_base, "json")).collect()
    assert [r.value for r in lines] == [doc]
