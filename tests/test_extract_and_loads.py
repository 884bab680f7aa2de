"""CSV extract parsing and the staged, all-or-nothing layer loads."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from layerhouse.plans import loads
from layerhouse.warehouse import LoadFailed, Warehouse

AT = dt.datetime(2025, 1, 1, 6, 0)


def _lines(spark, file, lines, delivery="d1"):
    rows = [(delivery, AT, file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "delivery STRING, delivered_at TIMESTAMP_NTZ, file STRING, line_no BIGINT, line STRING")


def test_failed_delivery_keeps_published_bronze(spark):
    out = loads.failed_load_keeps_data(spark, data_dir("sf0.001"))
    rows = out.collect()
    assert len(rows) == 6 and all(r.same_as_first for r in rows)


def test_failed_silver_load_keeps_previous_load(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    good = spark.createDataFrame([(1,)], "x INT")
    wh.load("silver", {"t": good})
    first = wh.current_load("silver")
    bad = spark.createDataFrame([(0,)], "x INT").select((F.lit(2147483647) + F.col("x") + 1).alias("x"))
    with pytest.raises(LoadFailed):
        wh.load("silver", {"t": good, "u": bad})
    assert wh.current_load("silver") == first
    assert [r.x for r in wh.read("silver", "t").collect()] == [1]
    failed = wh.audit_log().where(F.col("status") == "failed").collect()
    assert failed and all(r.error for r in failed)


def test_load_silver_reports_rows_and_reload_is_stable(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first = {r.table_name: (r.rows_in, r.rows_out) for r in loads.load_silver(spark, folder, scratch_dir).collect()}
    wh = Warehouse(spark, scratch_dir)
    before = wh.read("silver", "crm_prd_sales_details").collect()
    loads.load_silver(spark, folder, scratch_dir)
    after = wh.read("silver", "crm_prd_sales_details").collect()
    assert Counter(map(tuple, before)) == Counter(map(tuple, after))
    for table, (rows_in, rows_out) in first.items():
        assert rows_out == rows_in or table == "crm_cust_info"
