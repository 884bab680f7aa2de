"""Physical plans: the fact is read once, nothing is evaluated in Python, no task gets a whole table."""

from __future__ import annotations

import contextlib
import io

import pytest

from comparing import data_dir
from layerhouse.plans import builds, reports

FACT_FILE = "crm_prd_sales_details.parquet"


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    reports.revenue_by_country_category, reports.revenue_rollup, builds.fact_sales, reports.order_summary,
    reports.cohort_retention, reports.category_share_of_revenue, reports.approx_top_products,
])
def test_star_reads_the_fact_once_without_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if line.startswith("Location:") and FACT_FILE in line]
    # Reports that stage a small aggregate read the fact in the staging write and not again.
    assert len(scans) <= 1, plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_dimensions_are_never_moved_to_a_single_partition(spark):
    plan = _plan(builds.dim_customers(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_monthly_orders_and_buyers_are_counted_by_more_tasks_in_a_larger_fact(spark, monkeypatch):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/{FACT_FILE}").count()
    monkeypatch.setattr(reports, "LINES_PER_TASK", 10)
    plan = _plan(reports.monthly_sales_by_product_line(spark, data_dir("sf0.001")))
    assert f", {-(-lines // 10)}), REPARTITION_BY_NUM" in plan
    assert "Expand" not in plan


def test_silver_sales_has_no_shuffle(spark):
    plan = _plan(builds.silver_sales(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan


def test_shuffle_lookup_splits_a_hot_key_at_run_time(spark):
    from pyspark.sql import functions as F

    from layerhouse.operators.joins import left_lookup

    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        # A third of the base rows share one key and a fifth have no key.
        key = F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 1000)
        base = spark.range(60000).select(key.alias("k"), "id")
        look = spark.range(1000).select(F.col("id").alias("lk"), (F.col("id") * 2).alias("v"))
        out = left_lookup(base, look, "k", "lk", ["v"])
        rows = out.collect()
        assert len(rows) == 60000
        assert all(r.v == (None if r.k is None else 2 * r.k) for r in rows)
        assert "skew=true" in _plan(out)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
