"""Versioned history: type-2 customer ranges, product cost changes and as-of matching.

Previous/next versions and version numbers come from
:func:`~layerhouse.operators.neighbors.with_neighbors`, which splits an
entity with a very large number of versions across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.operators.joins import left_lookup
from layerhouse.operators.neighbors import NEXT, PREVIOUS, with_neighbors
from layerhouse.operators.ordering import Order
from layerhouse.plans.silver import build_silver, cleanse_customer_columns
from layerhouse.sources.tables import CRM_CUST_INFO, read_bronze, read_typed

CUSTOMER_VERSION_COLUMNS = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def customer_history(raw: DataFrame) -> DataFrame:
    """Every distinct dated, cleansed version of a customer with its validity range.

    The next version's create date and the version number come from
    :func:`~layerhouse.operators.neighbors.with_neighbors`, so a customer
    with a very large number of versions is split across tasks.
    """
    dated = raw.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    versions = cleanse_customer_columns(dated).dropDuplicates()
    order = [Order("cst_create_date")] + [Order(c) for c in CUSTOMER_VERSION_COLUMNS]
    ranged = with_neighbors(versions, ["cst_id"], order, {"__next": ("cst_create_date", NEXT)}, "__version")
    out = ranged.select(
        "cst_id",
        F.col("__version").cast("int").alias("version"),
        *CUSTOMER_VERSION_COLUMNS,
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.col("__next"), 1).alias("valid_to"),
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


def customer_history_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of CRM customers from the bronze customer table."""
    return customer_history(read_typed(spark, folder, CRM_CUST_INFO))


def cost_history(products: DataFrame) -> DataFrame:
    """Each product version's cost next to the previous version's cost (per product number)."""
    p = products.where(F.col("prd_key").isNotNull())
    order = [Order("prd_start_dt"), Order("prd_id"), Order("cat_id"), Order("prd_nm"),
             Order("prd_cost"), Order("prd_line"), Order("prd_end_dt")]
    prev = with_neighbors(p, ["prd_key"], order, {"previous_cost": ("prd_cost", PREVIOUS)})
    return prev.select(
        "prd_key", "prd_id", "prd_start_dt", "prd_cost", "previous_cost",
        (F.col("prd_cost") - F.col("previous_cost")).alias("cost_change"),
    )


def product_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each product's cost changed from one version to the next."""
    return cost_history(build_silver(read_bronze(spark, folder)).products)


def sales_at_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with the product version valid on its order date (as-of lookup).

    An equi-join on the product number plus a range condition on the dates:
    products have few versions per number, and hot product numbers are salted
    by :func:`~layerhouse.operators.joins.left_lookup`. Lines with no valid
    version (NULL order date included) appear once with NULL version columns.
    """
    s = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_quantity")
    versions = products.select(
        F.col("prd_key").alias("__k"), "prd_id", "cat_id", "prd_cost",
        F.col("prd_start_dt").alias("__start"), F.col("prd_end_dt").alias("__end"),
    )
    valid = (F.col("__start") <= F.col("sls_order_dt")) & (
        F.col("__end").isNull() | (F.col("__end") >= F.col("sls_order_dt"))
    )
    joined = left_lookup(s, versions, "sls_prd_key", "__k", ["prd_id", "cat_id", "prd_cost", "__start", "__end"],
                         condition=valid)
    return joined.drop("__start", "__end")


def sales_at_product_version(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed order lines matched to the product version valid on their order date."""
    silver = build_silver(read_bronze(spark, folder))
    return sales_at_version(silver.sales, silver.products)
