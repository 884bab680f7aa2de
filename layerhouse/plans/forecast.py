"""Monthly revenue forecasts per product category from the published gold star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerhouse.plans.loads import GOLD, refresh_warehouse
from layerhouse.warehouse import Warehouse, run_folder

LEAST_MONTHS = 24


def monthly_revenue(wh: Warehouse, until: dt.date) -> DataFrame:
    """Revenue per category and order month before ``until``, read from the published star: category, month, revenue.

    The fact is summed by product and month first, so the join with the
    products handles few rows.
    """
    load_id = wh.current_load(GOLD)
    sales = wh.read(GOLD, "fact_sales", load_id).where(F.col("order_date") < F.lit(until)).groupBy(
        "product_key", F.trunc("order_date", "month").alias("month")).agg(F.sum(F.col("sales_amount").cast("long")).alias("revenue"))
    products = wh.read(GOLD, "dim_products", load_id).select("product_key", "category")
    return sales.join(products, "product_key", "left").groupBy("category", "month").agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))


def seasonal_forecast(monthly: DataFrame, year: int) -> DataFrame:
    """Forecast every month of ``year`` for every category: category, month, forecast, history_months.

    A category's history runs from its first month to the end of the year
    before; months without sales count as 0. The model has a level for each
    calendar month and one slope, fitted by least squares: within a calendar
    month, revenue and time are taken from their means, so the slope is the
    ratio of two sums and no matrix is solved. NULL is a category of its own;
    categories with fewer than ``LEAST_MONTHS`` months give no rows.
    """
    last = F.lit(dt.date(year - 1, 12, 1))
    known = monthly.select(F.struct("category").alias("c"), "month", "revenue")
    history = known.groupBy("c").agg(F.min("month").alias("first")).select(
        "c", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    t = 12.0 * (F.year("month") - year) + F.month("month")
    filled = history.join(known, ["c", "month"], "left").select(
        "c", F.month("month").alias("season"), t.alias("t"), F.coalesce("revenue", F.lit(0)).cast("double").alias("y"))
    season = Window.partitionBy("c", "season")
    apart = filled.select("*", F.avg("t").over(season).alias("mean_t"), F.avg("y").over(season).alias("mean_y"))
    across = F.col("t") - F.col("mean_t")
    slopes = apart.groupBy("c").agg(
        (F.sum(across * (F.col("y") - F.col("mean_y"))) / F.sum(across * across)).alias("slope"), F.count(F.lit(1)).cast("int").alias("history_months"))
    levels = apart.select("c", "season", "mean_t", "mean_y").distinct()
    return levels.join(slopes.where(F.col("history_months") >= LEAST_MONTHS), "c").select(
        F.col("c.category").alias("category"), F.make_date(F.lit(year), "season", F.lit(1)).alias("month"),
        (F.col("mean_y") + F.col("slope") * (F.col("season") - F.col("mean_t"))).alias("forecast"), "history_months")


def forecast_category_revenue(spark: SparkSession, folder: str, root: str | None = None, year: int = 2026) -> DataFrame:
    """Forecast each category's revenue for ``year`` from the star published under ``root``, which is filled first if it has none."""
    wh = Warehouse(spark, root or run_folder(spark, "forecast"))
    if wh.current_load(GOLD) is None:
        refresh_warehouse(spark, folder, wh.root)
    return seasonal_forecast(monthly_revenue(wh, dt.date(year, 1, 1)), year)
