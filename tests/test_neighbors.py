"""Previous/next values within a key: the range-bucketed path equals the plain window."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from comparing import assert_same_rows, data_dir, rows_of_spark
from layerhouse.operators.neighbors import NEXT, PREVIOUS, with_neighbors
from layerhouse.operators.ordering import Order, complete_order, window_order

COLUMNS = {"prev_v": ("v", PREVIOUS), "next_v": ("v", NEXT), "next_d": ("d", NEXT)}


def _plain(df, keys, order_by):
    w = Window.partitionBy(*keys).orderBy(*window_order(complete_order(df, order_by)))
    return df.select("*", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
                     F.lead("d").over(w).alias("next_d"), F.row_number().over(w).cast("long").alias("pos"))


def _rows(spark):
    day = dt.date(2024, 1, 1)
    rows = [("hot", i % 37, day + dt.timedelta(days=i % 11)) for i in range(3000)]  # one hot key, many copies
    rows += [("a", 1, day), ("a", 1, day), ("a", None, None), ("b", 5, None), (None, 2, day), (None, 3, day)]
    rows += [(f"k{i}", i, day) for i in range(200)]
    return spark.createDataFrame(rows, "k STRING, v INT, d DATE")


@pytest.mark.parametrize("per_bucket", [50, 700])
def test_bucketed_path_equals_window(spark, per_bucket):
    df = _rows(spark)
    order = [Order("d", descending=True, nulls_first=True)]
    got = with_neighbors(df, ["k"], order, COLUMNS, "pos", max_group_rows=0, rows_per_bucket=per_bucket)
    want = _plain(df, ["k"], order)
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want), "neighbors")


def test_plain_path_below_bound(spark):
    df = _rows(spark)
    got = with_neighbors(df, ["k"], ["d"], COLUMNS, "pos")
    assert_same_rows(rows_of_spark(got), rows_of_spark(_plain(df, ["k"], ["d"])), "plain")


def test_bucketed_path_on_product_versions(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/crm_prd_info.parquet").withColumnRenamed(
        "prd_start_dt", "d").withColumn("v", F.col("prd_id"))
    got = with_neighbors(df, ["prd_key"], ["d", "prd_id"], COLUMNS, "pos", max_group_rows=0, rows_per_bucket=97)
    want = _plain(df, ["prd_key"], ["d", "prd_id"])
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want), "products")
